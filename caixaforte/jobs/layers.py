"""Jobs that keep the raw, trusted and refined layers as stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixaforte.operators.calendar import build_calendar
from caixaforte.plans import publish
from caixaforte.plans.nightly import Batch
from caixaforte.plans.stored import TRUSTED_KEYS, TRUSTED_VALUES, load_trusted_layer
from caixaforte.session import run_folder
from caixaforte.sources.landing import land_delivery, landed
from caixaforte.sources.raw import RawTables
from caixaforte.specs import LINEAGE, RAW_TABLES, UNKNOWN_KEY


def incremental_trusted_layer(spark: SparkSession, root: str, second_load_from: str = "2025-07-01 00:00:00") -> DataFrame:
    """The trusted layer after two loads, the second on top of the first:
    every row with its surrogate key after each load, and whether it changed."""
    path = run_folder(spark, "trusted")
    load_trusted_layer(spark, root, path, Batch("carga-1", second_load_from), landed_before=second_load_from)
    layer = load_trusted_layer(spark, root, path, Batch("carga-2", "2026-01-01 00:00:00"))
    out = []
    for table, (sk, key) in TRUSTED_KEYS.items():
        now, before = layer.table(table, 2), layer.table(table, 1)
        now = now if table == "moedas" else now.where(F.col(sk) != UNKNOWN_KEY)
        values = F.struct(*TRUSTED_VALUES[table])
        before = before.select(*key, F.col(sk).alias("sk_carga_1"), values.alias("_antes"))
        natural = next(c for c in key if c not in ("source_system", "vigencia_inicio"))
        shown = {c: F.col(c) if c in key else F.lit(None).cast(t) for c, t in (("source_system", "string"), ("vigencia_inicio", "date"))}
        stored = F.col("sk_carga_1").isNotNull()
        out.append(now.join(before, key, "left").select(
            F.lit(table).alias("tabela"), shown["source_system"].alias("source_system"), F.col(natural).alias("chave"),
            shown["vigencia_inicio"].alias("vigencia_inicio"), F.when(stored, 1).otherwise(2).alias("carga_criacao"),
            (stored & ~values.eqNullSafe(F.col("_antes"))).alias("alterada"), F.col(sk).alias("sk"), "sk_carga_1"))
    return reduce(DataFrame.union, out)


def publish_refined_layer(spark: SparkSession, root: str) -> DataFrame:
    """Control totals of the refined layer, published from a load of the trusted one."""
    path, batch = run_folder(spark, "refined"), Batch("carga-1", "2026-01-01 00:00:00")
    trusted = load_trusted_layer(spark, root, f"{path}/trusted", batch)
    calendar = build_calendar(spark, "2021-01-01", "2026-12-31", RawTables(spark, root).table("feriados"))
    return publish.control_totals(publish.publish_refined_layer(spark, trusted, calendar, f"{path}/refined", batch))


def land_raw_layer(spark: SparkSession, root: str, second_delivery_from: str = "2025-01-01 00:00:00") -> DataFrame:
    """All raw tables landed in two deliveries, of which the second repeats the first."""
    path = run_folder(spark, "raw")
    for number, before in enumerate((second_delivery_from, None), 1):
        raw = RawTables(spark, root, before)
        layer = land_delivery(spark, {t: raw.table(t) for t in RAW_TABLES}, path, Batch(f"entrega-{number}", "2026-01-01 00:00:00"))
    lineage = [c for c in LINEAGE if c not in ("ingestion_id", "ingestion_ts")]
    return reduce(DataFrame.union, [landed(layer, t).select(F.lit(t).alias("tabela"), "ingestion_id", "entrega", "data_ingestao", "ingestion_ts", *lineage) for t in RAW_TABLES])
