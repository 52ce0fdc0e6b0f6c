"""Text to typed values, with the rules of the trusted layer.

ANSI mode is on, so a bad ``cast`` would fail a job; every conversion is
guarded by a pattern first and only well-formed text reaches the cast.

Spark evaluates an expression again wherever it stands in a condition and its
branches. So functions name their cleaned text as rarely as possible, and
outer white space is trimmed without a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caixaforte.specs import DOMAINS

# Outer white space: spaces, tabs, CR, LF, no-break spaces and any other
# Unicode white space. Looking up a character's properties is slow, so patterns
# first rule out the printable ASCII characters.
_WS = r"[[^!-~]&&[\s\p{IsWhite_Space}]]"
_WS_CHARS = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Accented capitals and their plain letters, used to fold text for matching.
_ACCENTED = "ÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝ"
_PLAIN = "AAAAAAEEEEIIIIOOOOOUUUUCNY"

# Amount grammar: optional R$, one optional minus, then plain (1234.5) or
# Brazilian (1.234,56 / 1234,5) digits.
_MONEY_PLAIN = r"^-?[0-9]+(\.[0-9]{1,2})?$"
_MONEY_BR = r"^-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+),[0-9]{1,2}$"
_MONEY_MAX_INT_DIGITS = 16
# The same for amounts whose integer digits fit
_MONEY_PLAIN_FITS = rf"^-?[0-9]{{1,{_MONEY_MAX_INT_DIGITS}}}(\.[0-9]{{1,2}})?$"
_MONEY_BR_FITS = rf"^-?(?=(\.?[0-9]){{1,{_MONEY_MAX_INT_DIGITS}}},)([0-9]{{1,3}}(\.[0-9]{{3}})+|[0-9]+),[0-9]{{1,2}}$"

# Date grammar: ISO day with an optional time of day, or day-first d/M/yyyy.
_DATE_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
_DATE_BR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]+"


def strip_ws(c: Column) -> Column:
    """Remove outer white space of every kind (``trim`` only removes spaces)."""
    return F.btrim(c, F.lit(_WS_CHARS))


def blank_to_null(c: Column) -> Column:
    """Strip outer white space; empty text becomes NULL."""
    s = strip_ws(c)
    return F.when(F.length(s) > 0, s)


def collapse_ws(c: Column) -> Column:
    """Strip outer white space and collapse inner runs to one space."""
    return F.trim(F.regexp_replace(c, rf"{_WS}+", " "))


def fold_text(c: Column) -> Column:
    """Fold text for matching: collapsed white space, upper case, no accents,
    whether they are part of a letter or follow it."""
    return F.regexp_replace(F.translate(F.upper(collapse_ws(c)), _ACCENTED, _PLAIN), r"[[^\x00-\x7f]&&\p{Mn}]+", "")


def normalize_label(c: Column) -> Column:
    """Free-text label (payment method): collapsed, upper-cased; empty is NULL."""
    s = F.upper(collapse_ws(c))
    return F.when(F.length(s) > 0, s)


def standardize_enum(c: Column, domain: str | list[str]) -> Column:
    """Map a free spelling to the canonical value of ``domain``, else NULL."""
    values = DOMAINS[domain] if isinstance(domain, str) else domain
    canonical = {}
    for v in values:
        canonical.setdefault(v.upper().translate(str.maketrans(_ACCENTED, _PLAIN)), v)
    return F.try_element_at(F.create_map(*[F.lit(t) for pair in canonical.items() for t in pair]), fold_text(c))


def _money_text(c: Column) -> Column:
    s = strip_ws(c)
    return F.regexp_replace(s, r"^R\$" + _WS + "*", "")


def money_is_well_formed(c: Column) -> Column:
    """True when the text fits the amount grammar (size not checked)."""
    s = _money_text(c)
    return s.rlike(_MONEY_PLAIN) | s.rlike(_MONEY_BR)


def _money_normalized(c: Column) -> Column:
    s = _money_text(c)
    return (F.when(s.rlike(_MONEY_PLAIN), s)
            .when(s.rlike(_MONEY_BR), F.translate(F.regexp_replace(s, r"\.", ""), ",", ".")))


def money_integer_digits(c: Column) -> Column:
    """Number of integer digits of a well-formed amount."""
    return F.length(F.regexp_extract(_money_normalized(c), r"^-?([0-9]+)", 1))


def parse_money(c: Column) -> Column:
    """Amount text to ``decimal(18,2)``; ambiguous, junk or oversized text is NULL.

    Accepts ``1234.56``, ``1234.5``, ``1.234,56``, ``1234,5``, ``R$ 1.234,56``
    and a leading minus. A bare ``1.234`` is ambiguous and rejected; more than
    16 integer digits would overflow and is rejected.
    """
    s = _money_text(c)
    return (F.when(s.rlike(_MONEY_PLAIN_FITS), s)
            .when(s.rlike(_MONEY_BR_FITS), F.translate(s, ",.", "."))).cast("decimal(18,2)")


def parse_date(c: Column) -> Column:
    """ISO (optionally with a time) or day-first ``d/M/yyyy`` text to a date.

    Impossible dates (31/04, 30/02), bare years and other shapes give NULL.
    """
    s = strip_ws(c)
    return (F.when(s.rlike(_DATE_ISO), F.substring(s, 1, 10))
            .when(s.rlike(_DATE_BR), F.regexp_replace(s, _DATE_BR, "$3-$2-$1"))).try_cast("date")


def clean_description(c: Column) -> Column:
    """Printable description: control, format and white space runs become one
    space, the ends are trimmed, NULL becomes the empty string."""
    s = F.regexp_replace(F.coalesce(c, F.lit("")), r"[[^!-~]&&[\p{Cc}\p{Cf}\p{IsWhite_Space}]]+", " ")
    return F.trim(s)


def natural_key(c: Column) -> Column:
    """One text form for integer and text ids: decimal text, outer white space
    stripped, empty as NULL. Leading zeros and inner characters are kept."""
    return blank_to_null(c.cast("string"))


def normalize_document(c: Column) -> tuple[Column, Column]:
    """Tax id without mask: (documento, tipo_documento). 11 digits is CPF, 14
    is CNPJ; anything else gives two NULLs. Lost leading zeros stay lost."""
    d = F.regexp_replace(c, r"[.\-/\s\p{IsWhite_Space}]", "")
    kind = F.when(d.rlike(r"^[0-9]{11}$"), F.lit("CPF")).when(d.rlike(r"^[0-9]{14}$"), F.lit("CNPJ"))
    return F.when(kind.isNotNull(), d), kind


def split_contact(c: Column) -> tuple[Column, Column]:
    """Free-text contact to (e-mail, phone). The first address-shaped
    substring is the e-mail; the digits left after removing it are the phone
    when there are 10 or 11 of them."""
    raw_email = F.regexp_extract(c, _EMAIL, 0)
    email = F.when(F.length(raw_email) > 0, F.lower(raw_email))
    rest = F.when(F.length(raw_email) > 0, F.replace(c, raw_email, F.lit(""))).otherwise(c)
    digits = F.regexp_replace(rest, r"[^0-9]", "")
    phone = F.when(F.length(digits).isin(10, 11), digits)
    return email, phone


def split_address(c: Column) -> tuple[Column, Column, Column]:
    """'street - city/UF - country' to (cidade, estado, pais)."""
    parts = F.split(strip_ws(c), " - ")
    n = F.size(parts)
    city_uf = strip_ws(F.when(n >= 3, F.element_at(parts, n - 1)))
    pattern = r"^(.*\S)\s*/\s*([A-Za-z]{2})$"
    ok = (n >= 3) & city_uf.rlike(pattern)
    city = F.when(ok, strip_ws(F.regexp_extract(city_uf, pattern, 1)))
    state = F.when(ok, F.upper(F.regexp_extract(city_uf, pattern, 2)))
    country = F.when(ok, strip_ws(F.element_at(parts, n)))
    return city, state, country


def account_levels(c: Column) -> tuple[Column, Column, Column, Column]:
    """'4.1.02' to (classe, grupo, conta, tipo implied by the class)."""
    code = strip_ws(c)
    ok = code.rlike(r"^[0-9]\.[0-9]\.[0-9]{2}$")
    classe = F.when(ok, F.substring(code, 1, 1))
    grupo = F.when(ok, F.substring(code, 1, 3))
    conta = F.when(ok, code)
    tipo = F.when(classe == "4", F.lit("RECEITA")).when(classe.isin("2", "5"), F.lit("DESPESA"))
    return classe, grupo, conta, tipo
