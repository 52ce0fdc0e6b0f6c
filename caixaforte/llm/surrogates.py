"""Surrogates for personal data and secrets.

Detected entities are replaced by invented ones of the same type and format:
digits by digits, letters by letters of the same case, names by names of the
same gender and script. A surrogate depends on the entity and a key, so an
entity has the same one everywhere; the table of all entities is checked so
that no two share a surrogate and none gets one that exists. Everything is
built from DataFrame operations and column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caixaforte.llm.line_spread import text_key
from caixaforte.session import materialize

# Marks that may stand between the parts of a number: spaces and stray symbols.
GAP = r"[^\w\n]{0,5}"
TITLES = {"m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н"], "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа"]}
# First names by script and gender that surrogates are given.
FIRST_NAMES = {
    ("latin", "m"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Leo", "Martin", "Oscar", "Paul", "Simon", "Theo", "Victor", "Walter"],
    ("latin", "f"): ["Alice", "Bella", "Clara", "Diana", "Emma", "Flora", "Helen", "Ida", "Julia", "Laura", "Maria", "Nora", "Olga", "Rosa", "Sofia", "Vera"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Кирилл", "Лев", "Максим", "Никита", "Олег", "Павел", "Роман", "Семён", "Тимур", "Юрий"],
    ("cyrillic", "f"): ["Алла", "Белла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Зоя", "Инна", "Клара", "Лариса", "Мария", "Нина", "Ольга", "Полина", "Раиса"],
}
# Sixteen syllables of each script that surnames are built from.
SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we zi lu".split(),
             "cyrillic": "ба де фи го ка ле ми но па ре си то ва ве зи лу".split()}
NAME = r"\p{Lu}[\p{L}'’-]+"
# In order: the first pattern that matches at a place gives the entity's type.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,126}\.[A-Za-z]{2,}(?![\w])",
    "secret": r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,64}(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<!\d)\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": rf"\+\d{{1,3}}{GAP}\(?\d{{2,4}}\)?{GAP}\d{{3,4}}{GAP}\d{{3,4}}(?!\d)",
    "name_m": rf"(?<!\p{{L}})(?:{'|'.join(TITLES['m'])})\.? {NAME}(?: {NAME})?",
    "name_f": rf"(?<!\p{{L}})(?:{'|'.join(TITLES['f'])})\.? {NAME}(?: {NAME})?",
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())


HINT = "[0-9@]|" + "|".join(t for titles in TITLES.values() for t in titles)  # a quick test that every entity passes
TITLE = rf"^(?:{'|'.join(t for titles in TITLES.values() for t in titles)})\.? "
COUNTRY = r"^\+\d{1,3}"


def entity_type(entity: Column) -> Column:
    return reduce(lambda found, kind: F.when(entity.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(found), reversed(PATTERNS), F.lit(None))


def canonical(entity: Column, kind: Column) -> Column:
    """One spelling for all of an entity's: bare digits behind a phone
    number's country, names without title, everything in lower case."""
    digits = lambda text: F.regexp_replace(text, r"\D", "")
    phone = F.concat_ws(" ", F.regexp_extract(entity, COUNTRY, 0), digits(F.regexp_replace(entity, COUNTRY, "")))
    return F.when(kind == "phone", phone).when(kind.isin("card", "ssn"), digits(entity)).otherwise(F.lower(F.regexp_replace(entity, TITLE, "")))


def invent(entity: Column, kind: Column, attempt: int, key: str) -> Column:
    """A surrogate in canonical spelling, drawn by a keyed digest. Later
    attempts make names and mail addresses longer, so there are always enough."""
    draw = F.sha2(F.concat_ws("|", F.lit(key), kind, F.lit(str(attempt)), entity), 512)  # 128 hexadecimal digits
    at = lambda i: F.substring(draw, i % 128 + 1, F.lit(1))
    pick = lambda i, size: F.conv(F.substring(draw, i, 2), 16, 10).cast("int") % size
    of = lambda values, i: F.element_at(F.array(*[F.lit(v) for v in values]), pick(i, len(values)) + 1)
    digit, letter = (lambda i: F.translate(at(i), "abcdef", "273849")), (lambda i: F.translate(at(i), "0123456789abcdef", "bcdfghjklmnprstv"))
    masked = lambda text: F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike("[0-9]"), digit(i)).when(
        c.rlike(r"\p{L}"), letter(i)).otherwise(c)), "")
    phone = F.concat(F.substring_index(entity, " ", 1), F.lit(" "), masked(F.substring_index(entity, " ", -1)))
    email = F.concat(masked(F.substring_index(entity, "@", 1)), F.substring(draw, 100, attempt), F.lit("@mail.example.org"))

    def name(script: str, gender: str) -> Column:
        last = F.initcap(F.concat(*[of(SYLLABLES[script], 9 + 2 * i) for i in range(3 + attempt)]))
        return F.when(entity.contains(" "), F.concat_ws(" ", of(FIRST_NAMES[script, gender], 1), last)).otherwise(last)

    cyrillic = entity.rlike(r"\p{IsCyrillic}")
    out = F.when(kind == "ip", F.concat_ws(".", *[(pick(1 + 2 * i, 254) + 1).cast("string") for i in range(4)]))
    out = out.when(kind == "email", email).when(kind == "phone", phone).when(kind == "secret", F.substring(draw, F.lit(1), F.length(entity)))
    for gender in ("m", "f"):
        out = out.when(kind == f"name_{gender}", F.when(cyrillic, name("cyrillic", gender)).otherwise(name("latin", gender)))
    return out.otherwise(masked(entity))


def in_format_of(entity: Column, kind: Column, invented: Column) -> Column:
    """The surrogate written as the entity is: separators, capitals and title."""
    digits = F.regexp_replace(invented, r"\D", "")
    before = lambda i: F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"\D", ""))
    number = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(digits, before(i), F.lit(1))).otherwise(c)), "")
    shown = F.concat(F.regexp_extract(entity, TITLE, 0), invented)
    return F.when(kind.isin("card", "ssn", "phone"), number).when(entity == F.upper(entity), F.upper(shown)).otherwise(shown)


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(kind, canonical, invented) for distinct (kind, canonical). Of several
    entities that draw the same surrogate the first keeps it; the others, and
    those that drew an existing entity, draw again."""
    pending, settled, attempt = entities, None, 0
    while True:
        drawn = pending.withColumn("invented", invent(F.col("canonical"), F.col("kind"), attempt, key))
        taken = entities.select("kind", F.lower("canonical").alias("lowered"))
        if settled is not None:
            taken = taken.union(settled.select("kind", F.lower("invented")))
        drawn = materialize(drawn.withColumn("lowered", F.lower("invented")))
        winners = drawn.join(taken, ["kind", "lowered"], "left_anti").groupBy("kind", "lowered").agg(F.min(F.struct("canonical", "invented")).alias("won"))
        winners = materialize(winners.select("kind", "won.canonical", "won.invented"))
        settled = winners if settled is None else settled.union(winners)
        pending = materialize(drawn.join(winners, ["kind", "canonical"], "left_anti").select("kind", "canonical"))
        if pending.isEmpty():
            return settled
        attempt += 1


def replace_entities(docs: DataFrame, key: str = "caixaforte") -> DataFrame:
    """``row`` (the document with all its columns), ``text`` with surrogates
    and ``n_replaced``. Whoever knows ``key`` can tell which surrogate a
    given entity has, so real data need a secret one. Null and empty texts
    stay as they are; equal texts are treated alike."""
    text = F.col("text").cast("string")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"))
    found = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ENTITY), F.lit(False))
    hits = rows.where(found).withColumn("key", text_key(F.col("text")))
    places = materialize(hits.groupBy("key").agg(F.first("text").alias("text")).select(
        "key", F.posexplode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("at", "entity")))
    written = places.select("entity").distinct().withColumn("kind", entity_type(F.col("entity")))
    written = materialize(written.withColumn("canonical", canonical(F.col("entity"), F.col("kind"))))
    table = surrogate_table(written.select("kind", "canonical").distinct(), key)
    known = written.join(table, ["kind", "canonical"]).select("entity", in_format_of(F.col("entity"), F.col("kind"), F.col("invented")).alias("new"))
    news = places.join(known, "entity").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", "new"))).alias("news"))
    parts, new = F.split("text", ENTITY, -1), F.col("news")["new"]
    replaced = F.concat(F.array_join(F.zip_with(F.slice(parts, F.lit(1), F.size(new)), new, lambda a, b: F.concat(a, b)), ""), F.element_at(parts, -1))
    changed = hits.join(news, "key").select("row", replaced.alias("text"), F.size("news").cast("long").alias("n_replaced"))
    return changed.union(rows.where(~found).select("row", "text", F.lit(0).cast("long")))
