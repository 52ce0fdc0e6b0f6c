"""Column expressions: parsing, cleaning and hashing of raw text values.

Every function takes and returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation on the executors.
"""

from caixaforte.functions.hashing import legacy_hash, pseudonymize, tracked_fingerprint
from caixaforte.functions.text import (
    account_levels, blank_to_null, clean_description, collapse_ws, fold_text, money_integer_digits,
    money_is_well_formed, natural_key, normalize_document, normalize_label, parse_date, parse_money,
    split_address, split_contact, standardize_enum, strip_ws,
)

__all__ = [
    "blank_to_null", "clean_description", "collapse_ws", "fold_text",
    "legacy_hash", "money_integer_digits", "money_is_well_formed", "natural_key",
    "normalize_document", "normalize_label", "parse_date", "pseudonymize",
     "standardize_enum", "strip_ws", "tracked_fingerprint",
]
