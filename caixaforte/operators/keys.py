"""Surrogate keys that are dense, unique, reproducible and never move.

A global ``row_number`` would run in one task and ``monotonically_increasing_id``
depends on partitioning. Instead rows are split into buckets, each bucket is
numbered by a window partitioned on the bucket, and each bucket is shifted by
the number of rows in the buckets before it. Only the per-bucket counts (one
number per bucket) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caixaforte.session import materialize


# Range buckets compare each row with every boundary, so they stay few.
MAX_RANGE_BUCKETS = 1024
# The number of buckets decides which row gets which key, so it must not
# depend on the cluster.
BUCKETS = 256


def assign_surrogate_keys(df: DataFrame, order: Sequence[str], sk: str,
                          start_after: int | DataFrame = 0, range_col: str | None = None,
                          buckets: int | None = None, materialized: bool = False) -> DataFrame:
    """Add ``sk``: start_after+1, start_after+2, ... without gaps.

    With ``range_col`` (numeric) the keys increase with ``order`` across the
    whole table: buckets are value ranges cut at approximate quantiles of
    ``range_col``. Without it buckets are hash buckets of ``order``: keys are
    unique and dense but only increase within a bucket. Either way the result
    depends only on the data, not on partitioning. The input is read more than
    once (boundaries, counts, numbering), so it is materialized first unless
    ``materialized`` says it already is.
    """
    if not materialized:
        df = materialize(df)
    if isinstance(start_after, DataFrame):
        v = start_after.first()[0]
        start = int(v) if v is not None else 0
    else:
        start = int(start_after)
    n_buckets = buckets or BUCKETS
    if range_col is not None:
        n_buckets = min(n_buckets, MAX_RANGE_BUCKETS)
        qs = [i / n_buckets for i in range(1, n_buckets)]
        row = df.agg(F.percentile_approx(range_col, qs, 10000).alias("q")).first()
        bounds = sorted(set(row["q"] or []))
        if bounds:
            arr = F.array(*[F.lit(b) for b in bounds])
            bucket = F.size(F.filter(arr, lambda x: x < F.col(range_col)))
        else:
            bucket = F.lit(0)
    else:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(n_buckets))
    tagged = df.withColumn("_bucket", bucket.cast("int"))
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_bucket").count().collect())
    offsets, total = [], start
    for b, n in counts:
        offsets.append((b, total))
        total += n
    spark = df.sparkSession
    # one row per bucket: a size bound set by ``buckets``, so it is broadcast
    table = F.broadcast(spark.createDataFrame(offsets or [(0, start)], "_bucket int, _offset bigint"))
    w = Window.partitionBy("_bucket").orderBy(*order)
    numbered = tagged.withColumn("_n", F.row_number().over(w))
    return numbered.join(table, "_bucket").withColumn(sk, (F.col("_offset") + F.col("_n")).cast("bigint")) \
        .drop("_bucket", "_offset", "_n")
