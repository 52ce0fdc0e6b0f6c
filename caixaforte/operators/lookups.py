"""Dimension lookups: current key, key as of a date, exchange rates, departments.

Fixed-domain dimensions (departments, accounts, currencies, quotes) are
broadcast only after their row count is checked against a bound; above it
the join falls back to a shuffle join that adaptive execution may still turn
into a broadcast at run time. Partner versions grow with the business and are
never broadcast by hand: the join on partner id shuffles, and adaptive skew
handling splits the partition of a partner that holds a large share of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caixaforte.functions import fold_text
from caixaforte.operators.history import first_version_flag

# Largest dimension we broadcast by hand (bytes, as the planner estimates
# them from the files on disk); above it the join shuffles and adaptive
# execution may still broadcast it at run time from measured sizes.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes for tables
    read from storage; very large when unknown). Runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast hint only when the planner's size estimate of ``df`` is at
    most ``limit`` bytes; otherwise return it unchanged."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def with_first_flag(dim: DataFrame, key: str) -> DataFrame:
    return dim.withColumn("_first", first_version_flag(dim, key))


def lookup_key_as_of(facts: DataFrame, fact_key: Column | str, day: Column | str, dim: DataFrame,
                     dim_key: str, cols: Sequence[str], prefix: str = "", small: bool = False,
                     keep_unmatched_day: bool = False, found: str = "_found") -> DataFrame:
    """Left-join the version valid on ``day``: inicio ≤ day < fim (NULL end
    open); a day before the first version takes the first version.

    A NULL day finds nothing, unless ``keep_unmatched_day``, in which case it
    matches the first version so that the key's existence can still be told.
    Adds ``cols`` (renamed with ``prefix``) and the boolean ``found``.
    """
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    dcol = F.col(day) if isinstance(day, str) else day
    d = with_first_flag(dim, dim_key).select(
        F.col(dim_key).alias("_dk"), F.col("vigencia_inicio").alias("_vi"),
        F.col("vigencia_fim").alias("_vf"), "_first",
        *[F.col(c).alias(prefix + c) for c in cols])
    if small:
        d = broadcast_if_small(d)
    probe = F.coalesce(dcol, F.lit("0001-01-01").cast("date")) if keep_unmatched_day else dcol
    f = facts.withColumn("_probe_day", probe).withColumn("_probe_key", fk)
    cond = ((f["_probe_key"] == d["_dk"]) & f["_probe_day"].isNotNull()
            & ((f["_probe_day"] >= d["_vi"]) | d["_first"])
            & (d["_vf"].isNull() | (f["_probe_day"] < d["_vf"])))
    out = f.join(d, cond, "left")
    return out.withColumn(found, F.col("_dk").isNotNull()) \
        .drop("_dk", "_vi", "_vf", "_first", "_probe_day", "_probe_key")


def lookup_current_key(facts: DataFrame, fact_key: Column | str, dim: DataFrame, dim_key: str,
                       cols: Sequence[str], prefix: str = "", small: bool = False) -> DataFrame:
    """Left-join the current version of the key (``is_current``)."""
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    d = dim.filter("is_current").select(F.col(dim_key).alias("_dk"),
                                        *[F.col(c).alias(prefix + c) for c in cols])
    if small:
        d = broadcast_if_small(d)
    f = facts.withColumn("_probe_key", fk)
    return f.join(d, f["_probe_key"] == d["_dk"], "left").drop("_dk", "_probe_key")


def daily_rates(quotes: DataFrame) -> DataFrame:
    """Quotes to a dense (codigo_iso, dia) table carrying the last quote on or
    before each day: data_cotacao and taxa_cambio.

    A restated day keeps its latest publication (ties: greater rate). The grid
    spans each code's first to last quote day; the quote table does not grow
    with the business, so the grid is bounded by codes × days.
    """
    q = quotes.select(fold_text(F.col("codigo_iso")).alias("codigo_iso"), "data_cotacao", "taxa_brl",
                      "publicado_em")
    per_day = q.groupBy("codigo_iso", "data_cotacao").agg(
        F.max(F.struct("publicado_em", "taxa_brl")).alias("_q"))
    per_day = per_day.select("codigo_iso", "data_cotacao", F.col("_q.taxa_brl").alias("taxa"))
    span = per_day.groupBy("codigo_iso").agg(F.min("data_cotacao").alias("_a"), F.max("data_cotacao").alias("_b"))
    grid = span.select("codigo_iso", F.explode(F.sequence("_a", "_b")).alias("dia"))
    w = Window.partitionBy("codigo_iso").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(per_day.withColumnRenamed("data_cotacao", "dia"), ["codigo_iso", "dia"], "left") \
        .withColumn("data_cotacao", F.last(F.when(F.col("taxa").isNotNull(), F.col("dia")), True).over(w)) \
        .withColumn("taxa_cambio", F.last("taxa", True).over(w).cast("decimal(18,6)"))
    return filled.select("codigo_iso", "dia", "data_cotacao", "taxa_cambio")


def attach_fx_rate(tx: DataFrame, rates: DataFrame, code: str = "codigo_iso",
                   day: str = "data_transacao", base: str = "BRL", unknown: str = "XXX") -> DataFrame:
    """Add data_cotacao and taxa_cambio (BRL per unit) from the last quote on
    or before ``day``. BRL is 1 with no quote date; the unknown currency and
    days before a code's first quote get NULLs. Days after the last quote
    take the last quote.

    ``rates`` is the dense grid of ``daily_rates``. The lookup is an equi-join on (code, day clamped to the code's last quote
    day) against the dense daily grid, so each row probes one hash entry
    instead of scanning a code's whole quote history.
    """
    grid = rates
    last = grid.groupBy("codigo_iso").agg(F.max("dia").alias("_last"))
    last = broadcast_if_small(last.withColumnRenamed("codigo_iso", "_lc"))
    g = broadcast_if_small(grid.select(F.col("codigo_iso").alias("_gc"), F.col("dia").alias("_gd"),
                                       F.col("data_cotacao").alias("_qd"), F.col("taxa_cambio").alias("_qr")))
    t = tx.join(last, tx[code] == last["_lc"], "left") \
        .withColumn("_clamp", F.least(F.col(day), F.col("_last")))
    t = t.join(g, (t[code] == g["_gc"]) & (t["_clamp"] == g["_gd"]), "left")
    is_base = F.col(code) == F.lit(base)
    is_unknown = F.col(code) == F.lit(unknown)
    return (t.withColumn("data_cotacao", F.when(is_base | is_unknown, F.lit(None).cast("date")).otherwise(F.col("_qd")))
            .withColumn("taxa_cambio", F.when(is_base, F.lit(1).cast("decimal(18,6)"))
                        .when(is_unknown, F.lit(None).cast("decimal(18,6)")).otherwise(F.col("_qr")))
            .drop("_lc", "_last", "_clamp", "_gc", "_gd", "_qd", "_qr"))


def resolve_department(rows: DataFrame, text: str, areas: DataFrame) -> DataFrame:
    """Free-text department to an area natural id: by code first, then by name.

    Adds ``area_natural`` and ``metodo`` (codigo, nome, ambiguo, nenhum). The
    folded text is compared with the folded code of every area version; only
    when no code matches is it compared with the folded names. Several
    distinct areas make the match ambiguous.
    """
    codes = areas.select(fold_text(F.col("codigo_area")).alias("_t"), "id_area_natural") \
        .groupBy("_t").agg(F.array_sort(F.collect_set("id_area_natural")).alias("_by_code"))
    names = areas.select(fold_text(F.col("nome_area")).alias("_t"), "id_area_natural") \
        .groupBy("_t").agg(F.array_sort(F.collect_set("id_area_natural")).alias("_by_name"))
    codes = broadcast_if_small(codes)
    names = broadcast_if_small(names)
    r = rows.withColumn("_t", fold_text(F.col(text)))
    r = r.join(codes, "_t", "left").join(names, "_t", "left")
    matches = F.when(F.col("_by_code").isNotNull(), F.col("_by_code")).otherwise(F.col("_by_name"))
    n = F.coalesce(F.size(matches), F.lit(0))
    method = (F.when(F.col("_t").isNull() | (n == 0), F.lit("nenhum"))
              .when(n > 1, F.lit("ambiguo"))
              .when(F.col("_by_code").isNotNull(), F.lit("codigo")).otherwise(F.lit("nome")))
    return (r.withColumn("metodo", method)
            .withColumn("area_natural", F.when(F.col("metodo").isin("codigo", "nome"), matches[0]))
            .drop("_t", "_by_code", "_by_name"))
