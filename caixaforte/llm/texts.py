"""Helpers shared by the text operators: words, and per-text functions run over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

# A word is a run of characters other than ASCII white space; bytes.split()
# without arguments cuts UTF-8 text at exactly the same places.
WORD = r"[^\x20\x09-\x0D]+"

ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
         "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary())}

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def pack(docs: DataFrame) -> DataFrame:
    """``row`` holds all columns of ``docs``, whatever their names, beside
    its ``text``; ``select("row.*")`` gives them back."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").cast("string").alias("text"))


def per_text(packed: DataFrame, make: Callable[[], Callable[[bytes], tuple]], fields: dict[str, str]) -> DataFrame:
    """Adds ``fields`` (name to type) to the ``row`` of packed documents.
    ``make`` builds, once per task, the function from a text's UTF-8 bytes
    (empty for null) to the values."""
    schema = StructType([packed.schema["row"]] + [StructField(n, _parse_datatype_string(t)) for n, t in fields.items()])
    types = [ARROW[t] for t in fields.values()]

    def run(batches):
        of = make()
        for batch in batches:
            values = [of(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = zip(*values) if values else [[] for _ in types]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(v, t) for v, t in zip(columns, types))],
                                             names=["row", *fields])

    return packed.mapInArrow(run, schema)
