"""Constraint checks as set-based operators.

Parquet tables do not enforce NOT NULL, CHECK, UNIQUE or FOREIGN KEY, so
each rule is an operator that returns the offending rows; ``validate``
combines rules, collects every reason of a row and either fails the load or
splits the rejects off for quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationError(RuntimeError):
    """Raised by strict validation when at least one row is rejected."""


def check_not_null(df: DataFrame, cols: Sequence[str], id_col: str = "ingestion_id") -> DataFrame:
    """One row per input row and required column holding a true NULL."""
    misses = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return df.select(id_col, F.explode(misses).alias("coluna"))


def check_domain(df: DataFrame, col: str, values: Sequence[str], id_col: str = "ingestion_id") -> DataFrame:
    """Rows whose value is outside ``values``, compared exactly; NULL passes."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values)) \
        .select(id_col, F.col(col).alias("valor"))


def check_unique(batch: DataFrame, keys: Sequence[str], stored: DataFrame | None = None,
                 id_col: str = "ingestion_id") -> DataFrame:
    """Keys of a batch that repeat in it (n_lote > 1) or already exist in
    ``stored`` (n_armazenado > 0); counts are distinct ``id_col`` values."""
    keys = list(keys)
    b = batch.groupBy(*keys).agg(F.count_distinct(id_col).alias("n_lote"))
    if stored is None:
        return b.withColumn("n_armazenado", F.lit(0).cast("bigint")).filter("n_lote > 1")
    s = stored.join(b.select(*keys), keys, "left_semi").groupBy(*keys) \
        .agg(F.count_distinct(id_col).alias("n_armazenado"))
    out = b.join(s, keys, "left").withColumn("n_armazenado", F.coalesce("n_armazenado", F.lit(0)).cast("bigint"))
    return out.filter((F.col("n_lote") > 1) | (F.col("n_armazenado") > 0))


def check_foreign_key(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column,
                      id_col: str = "ingestion_id") -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row.

    Parent keys are reduced to distinct values before the anti join, so a
    parent with many rows costs one entry.
    """
    c = child.select(id_col, child_key.alias("valor")).filter(F.col("valor").isNotNull())
    p = parent.select(parent_key.alias("valor")).filter(F.col("valor").isNotNull()).distinct()
    return c.join(p, "valor", "left_anti").select(id_col, "valor")


def reasons_column(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted, distinct names of the rules a row fails (``rule`` is a Column
    that is true when the row fails)."""
    arr = F.array(*[F.when(fail, F.lit(name)) for name, fail in rules])
    return F.array_sort(F.array_distinct(F.array_compact(arr)))


def validate(df: DataFrame, rules: Sequence[tuple[str, Column]], mode: str = "split",
             reasons: str = "motivos") -> tuple[DataFrame, DataFrame]:
    """Apply all rules; returns (accepted, rejected-with-reasons).

    ``mode="strict"`` raises ``ValidationError`` when any row fails, the way
    the database would refuse the load; ``mode="split"`` quarantines instead.
    """
    fails = reduce(Column.__or__, [F.coalesce(fail, F.lit(False)) for _, fail in rules], F.lit(False))
    accepted = df.filter(~fails)
    rejected = df.filter(fails).withColumn(reasons, reasons_column(rules))  # only these rows need their reasons
    if mode == "strict" and rejected.limit(1).count() > 0:
        raise ValidationError("rows rejected; see the quarantine table for the reasons")
    if mode not in ("strict", "split"):
        raise ValueError(f"unknown validation mode {mode!r}")
    return accepted, rejected


def restrict_delete(requested: DataFrame, key: str, children: Sequence[tuple[DataFrame, str]],
                    count_name: str = "n_filhos") -> DataFrame:
    """Requested parent keys that still have children (no cascade): one row
    per key with the number of child rows referencing it."""
    keys = requested.select(key).filter(F.col(key).isNotNull()).distinct()
    counts = None
    for child, col in children:
        c = child.select(F.col(col).alias(key)).filter(F.col(key).isNotNull()) \
            .groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        counts = c if counts is None else counts.unionByName(c)
    per_key = counts.groupBy(key).agg(F.sum("_n").cast("bigint").alias(count_name))
    return keys.join(per_key, key, "inner")


def check_range(df: DataFrame, col: str, lo, hi, id_col: str) -> DataFrame:
    """Rows whose value lies outside the inclusive range [lo, hi]; NULL passes."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).between(lo, hi)).select(id_col, F.col(col).alias("valor"))
