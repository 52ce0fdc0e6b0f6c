"""Row fingerprints and salted pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def legacy_hash(name: Column, code: Column) -> Column:
    """The hash the source systems land: md5 of name immediately followed by
    code, no separator; NULL if either is NULL."""
    return F.md5(F.concat(name, code))


def tracked_fingerprint(*cols: Column) -> Column:
    """Null-safe fingerprint of tracked values: equal exactly when the values
    are equal (NULL differs from '' and from 'null'). The values are framed as
    a JSON array, which keeps NULL apart from text, then hashed."""
    return F.sha2(F.to_json(F.array(*[c.cast("string") for c in cols])), 256)


def pseudonymize(c: Column, salt: str) -> Column:
    """Stable salted token: hex SHA-256 of salt followed by the value."""
    return F.when(c.isNotNull(), F.sha2(F.concat(F.lit(salt), c), 256))
