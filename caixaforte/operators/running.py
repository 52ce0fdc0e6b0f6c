"""Running totals over keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: Sequence[str], day: str, order: Sequence[str | Column], value: str, total: str,
                  total_type: str = "decimal(28,2)") -> DataFrame:
    """Add ``total``: the sum of ``value`` over the key's rows up to and
    including this one, by ``day`` and then ``order``, which must tell the rows of a day apart.

    A window over a key would put all its rows into one task. Instead the
    days of a key are summed first, each day gets the total of the days
    before it, and rows are only ordered within their day. A key with a large
    part of all rows is thus spread over as many tasks as it has days."""
    block = [*keys, day]
    days = df.groupBy(*block).agg(F.sum(value).cast(total_type).alias("_day"))
    before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*block, F.coalesce(F.sum("_day").over(before), F.lit(0)).cast(total_type).alias("_before"))
    within = Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.join(days, block).withColumn(total, (F.col("_before") + F.sum(value).over(within)).cast(total_type)).drop("_before")
