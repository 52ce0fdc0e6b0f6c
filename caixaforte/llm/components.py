"""Connected components of a graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caixaforte.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b, any
    order), where component is the smallest node reachable. ``edges`` is read
    several times, so pass a written table.

    Each step first links every larger neighbour of a node to the smallest
    one, then every smaller neighbour, until all edges point at their
    component's smallest node. The number of steps grows with the logarithm
    of the graph's size, a node's neighbours are only aggregated and joined,
    never gathered, and each step is written out, which cuts the lineage."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while not all_stars(edges):
        both = edges.selectExpr("inline(array(struct(a, b), struct(b as a, a as b)))")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        linked = large.join(large.groupBy("a").agg(F.min("b").alias("m")), "a")
        edges = materialize(linked.selectExpr("inline(array(struct(a, m as b), struct(b as a, m as b)))").where("a > b").distinct())
    return edges.selectExpr("inline(array(struct(a as node, b as component), struct(b as node, b as component)))").distinct()


def all_stars(edges: DataFrame) -> bool:
    """Whether each node leads to one other at most, and that one to none."""
    ends = edges.selectExpr("inline(array(struct(a as node, b as other), struct(b as node, null as other)))")
    seen = ends.groupBy("node").agg(F.min("other").alias("low"), F.max("other").alias("high"), F.max(F.isnull("other")).alias("reached"))
    return seen.where("low < high or (reached and low is not null)").isEmpty()
