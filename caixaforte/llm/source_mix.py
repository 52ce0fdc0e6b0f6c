"""Mixing sources to target weights by capped water-filling.

The budget is shared among the sources by weight, no source beyond a
maximum number of epochs; what a capped source leaves is shared again by
weight. A source's share is then met by whole repetitions of all its
documents and one more of a seeded random part of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096  # of a source, in the random order of its documents


def source_targets(sources: DataFrame, weights: tuple[float, ...], budget: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size), one per source.

    With the sources in ascending order of cap per unit of weight, the level
    that remains after capping the first k rises while capping is right and
    falls afterwards, so the greatest level is the solution."""
    everything = Window.partitionBy(F.lit(0))
    by_source = everything.orderBy(F.col("source").asc_nulls_last())
    out = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                    ((F.row_number().over(by_source) - 1) % len(weights) + 1).cast("int")))
    out = out.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    earlier = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(budget)) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    out = out.withColumn("level", left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    return out.withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything))).drop("weight", "cap", "level")


def mix(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5,
        max_epochs: int = 2, seed: int = 11) -> DataFrame:
    """``row`` (the document with all its columns), its ``size``,
    ``source_size``, ``target`` (both its source's) and ``repeats``, the
    number of times the mix holds the document.

    ``docs`` has doc_id and source; ``weights`` repeat over the sources in
    ascending order, a null source last. The part of a source that is taken
    once more is a run of its documents in an order hashed from seed and
    doc_id, so reruns agree and equal ids are told apart by size. Running
    sizes are summed per slice of that order first, so no task holds a
    source. Documents of size 0 are taken as often as the others around them."""
    shuffled = F.xxhash64(F.lit(seed), F.col("row.doc_id"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), size.cast("long").alias("size"))
    rows = rows.select("row", "size", F.col("row.source").cast("string").alias("source"), shuffled.alias("at"))
    rows = rows.withColumn("slice", F.shiftrightunsigned("at", 52).cast("int"))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_from", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    slices = slices.withColumn("source_size", F.sum("slice_size").over(Window.partitionBy("source")))
    sources = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, budget, max_epochs)
    shares = slices.join(sources.select(F.col("source").alias("s"), "target"), F.col("source").eqNullSafe(F.col("s")))
    shares = shares.select(F.col("source").alias("s"), F.col("slice").alias("l"), "slice_from", "source_size", "target")
    earlier = Window.partitionBy("source", "slice").orderBy(F.shiftleft("at", 12), "at", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("slice_before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    out = rows.join(shares, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("l")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    part = F.col("target") - whole * F.col("source_size")
    middle = F.col("slice_from") + F.col("slice_before") + F.col("size") / 2
    return out.select("row", "size", "source_size", "target", (whole + (middle < part).cast("long")).cast("long").alias("repeats"))
