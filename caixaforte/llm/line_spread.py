"""Removal of boilerplate lines by the number of distinct sites that carry them.

HyperLogLog sketches of the sites are merged per line; lines whose estimate
lies near the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caixaforte.llm.texts import WORD

WHITE = r"[\x20\x09-\x0D]+"


def text_key(text: Column) -> Column:
    """Identifies a text by 128 bits of hash, so that equal texts are treated alike."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def line_key(line: Column) -> Column:
    """Hash of a line without regard to the white space in and around it."""
    return F.xxhash64(F.trim(F.regexp_replace(line, WHITE, " ")))


def lines_of(docs: DataFrame, site: str) -> DataFrame:
    """One row per line of three words or more, as shorter ones repeat by
    chance: the text's key, site, position and line hash."""
    lines = docs.select(text_key(F.col("text")).alias("key"), F.col(f"`{site}`").cast("string").alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("at", "line"))
    three_words = f"^(?:{WHITE}+)?(?:{WORD}+{WHITE}+){{2}}{WORD}"  # possessive and anchored, so that long words take linear time
    return lines.where(F.col("line").rlike(three_words)).select("key", "site", "at", line_key(F.col("line")).alias("hash"))


def widespread_lines(lines: DataFrame, min_sites: int, margin: float) -> DataFrame:
    """Hashes of the lines found on ``min_sites`` distinct sites or more.
    ``margin`` is several times the sketch's relative error, so estimates
    beyond it decide alone. Rows without a site count for none."""
    sketched = lines.groupBy("hash").agg(F.hll_sketch_agg("site", F.lit(12)).alias("sites"))
    sketched = sketched.select("hash", F.hll_sketch_estimate("sites").alias("n")).where(F.col("n") >= min_sites * (1 - margin))
    near = sketched.where(F.col("n") <= min_sites * (1 + margin)).select("hash")
    counted = lines.join(near, "hash", "left_semi").groupBy("hash").agg(F.countDistinct("site").alias("n"))
    return (sketched.where(F.col("n") > min_sites * (1 + margin)).select("hash")
            .union(counted.where(F.col("n") >= min_sites).select("hash")))


def drop_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10, margin: float = 0.1,
                     max_share: float = 0.5) -> DataFrame:
    """``row`` (the document with all its columns), its cleaned ``text``,
    ``n_lines`` and ``n_removed``.

    A document more than ``max_share`` of whose lines are widespread is a
    copy of a document rather than a page with boilerplate: it stays as it
    is, for near-duplicate removal to judge. Null and empty texts stay, and
    equal texts are cleaned alike."""
    lines = lines_of(docs, site)
    found = lines.join(widespread_lines(lines, min_sites, margin), "hash", "left_semi")
    cuts = found.groupBy("key").agg(F.collect_set("at").alias("cuts"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_key(F.col("text")).alias("key"),
                       F.split("text", "\n").alias("lines"))
    rows = rows.join(cuts, "key", "left")
    n = F.coalesce(F.size("lines"), F.lit(0))
    cut = F.when(F.size("cuts") <= F.greatest(n, F.lit(0)) * max_share, F.col("cuts"))
    rows = rows.select("row", "lines", F.greatest(n, F.lit(0)).alias("n_lines"), cut.alias("cuts"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cuts"), lambda i: F.get("lines", i))
    return rows.select("row", F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                       F.col("n_lines").cast("long").alias("n_lines"),
                       F.coalesce(F.when(F.col("cuts").isNotNull(), F.size("cuts")), F.lit(0)).cast("long").alias("n_removed"))
