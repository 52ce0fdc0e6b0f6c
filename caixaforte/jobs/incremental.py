"""Incremental jobs: each computes a first state from the rows landed
before a point in time, stores it, applies what landed later touching only
what changed, and returns the stored result read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixaforte.functions import natural_key
from caixaforte.operators.history import scd2_merge
from caixaforte.operators.lookups import lookup_key_as_of
from caixaforte.plans import balances, incremental, reports
from caixaforte.plans.warehouse import PARTNER_TRACKED, Warehouse
from caixaforte.session import materialize, run_folder
from caixaforte.sources.layers import claim_table, write_layer
from caixaforte.sources.raw import RawTables
from caixaforte.jobs.trusted import RAW_PARTNER_TRACKED

AREA_TRACKED = ["codigo_area", "nome_area", "gestor_responsavel", "email_gestor"]


def incremental_scan(spark: SparkSession, root: str, after: str = "2024-01-01 00:00:00",
                     until: str = "2024-04-01 00:00:00", source: str = "ERP_ORION") -> DataFrame:
    """Raw transaction rows of one load window and one source system, all
    columns, duplicates kept. The window filter reaches the Parquet scan
    (and prunes landing-date partitions when the raw table is partitioned)."""
    r = RawTables(spark, root).table("raw_transacoes")
    cond = (F.col("ingestion_ts") >= F.lit(after).cast("timestamp_ntz")) & \
        (F.col("ingestion_ts") < F.lit(until).cast("timestamp_ntz")) & (F.col("source_system") == source)
    if "data_ingestao" in r.columns:
        cond = cond & F.col("data_ingestao").between(F.lit(after[:10]), F.lit(until[:10]))
    return r.filter(cond)


def write_partitioned_layer(spark: SparkSession, root: str, second_batch_from: str = "2025-07-01") -> DataFrame:
    """Trusted transactions laid out by month of the transaction date,
    sorted by area and date; a second batch (the rows landed from
    ``second_batch_from``) overwrites only the months it holds."""
    tx = Warehouse(spark, root).transactions.withColumn("ano_mes", F.date_format("data_transacao", "yyyy-MM"))
    cols = ["source_system", "id_transacao_natural", "ano_mes", "data_transacao", "valor_liquido", "id_area_natural"]
    path = f"{run_folder(spark, 'trusted-transacoes')}/transacoes"
    write_layer(tx.select(*cols), path, partition_by=["ano_mes"], sort_by=["id_area_natural", "data_transacao"])
    second = tx.filter(F.col("ingestion_ts") >= F.lit(second_batch_from).cast("timestamp_ntz")).select("ano_mes")
    batch = tx.join(second.distinct(), "ano_mes", "left_semi").select(*cols)
    write_layer(batch, path, partition_by=["ano_mes"], sort_by=["id_area_natural", "data_transacao"])
    return spark.read.parquet(path).select("source_system", "id_transacao_natural", "ano_mes", "data_transacao",
                                           "valor_liquido")


def refresh_income_statement(spark: SparkSession, root: str, stored_before: str = "2025-07-01") -> DataFrame:
    """Monthly income statement kept current: the statement of the rows
    landed before ``stored_before`` is stored by month, and only the accrual
    months touched by later rows are recomputed and rewritten."""
    old = Warehouse(spark, root, landed_before=stored_before)
    new = Warehouse(spark, root)
    path = f"{run_folder(spark, 'dre')}/dre"
    token = uuid.uuid4().hex
    write_layer(reports.income_statement(old.transactions), path, partition_by=["ano_mes"])
    claim_table(spark, path, token)
    late = new.raw.table("raw_transacoes").filter(F.col("ingestion_ts") >= F.lit(stored_before).cast("timestamp_ntz")) \
        .select("source_system", natural_key(F.col("id_transacao_raw")).alias("id_transacao_natural"))
    touched = materialize(incremental.touched_accrual_months(old.transactions, new.transactions, late))
    incremental.refresh_partitions(spark, path, reports.income_statement(new.transactions), touched, "ano_mes",
                                   token)
    return spark.read.parquet(path).select("ano_mes", "id_area_natural", "codigo_iso", "receita", "despesa",
                                           "resultado", "deducoes")


def restate_balances(spark: SparkSession, root: str, stored_before: str = "2025-07-01",
                     stored_end: str = "2025-06-30") -> DataFrame:
    """Daily balances restated after late movements: the first state (rows
    landed before ``stored_before``, through ``stored_end``) is stored; each
    touched series is recomputed from its first back-dated day, seeded by
    the stored closing of the day before; untouched stored rows are kept."""
    old_flows = materialize(balances.daily_flows(Warehouse(spark, root, landed_before=stored_before).cash_movements))
    new_flows = materialize(balances.daily_flows(Warehouse(spark, root).cash_movements))
    path = f"{run_folder(spark, 'saldos')}/saldos"
    balances.daily_balances(old_flows, end=stored_end).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    out = balances.restate_balances(stored, old_flows, new_flows)
    return out.select("id_area_natural", "codigo_iso", "data", "saldo_inicial", "entradas", "saidas", "saldo_final")


def _raw_partners(raw: RawTables) -> DataFrame:
    return raw.distinct_rows("raw_parceiros").filter(F.col("id_fornecedor_raw").isNotNull()) \
        .withColumn("id_parceiro_natural", natural_key(F.col("id_fornecedor_raw")))


def scd2_merge_late_changes(spark: SparkSession, root: str, stored_before: str = "2024-01-01") -> DataFrame:
    """Partner history built from rows landed before ``stored_before``, then
    merged with the later rows (some dated earlier than stored versions)."""
    rows = _raw_partners(RawTables(spark, root))
    cut = F.lit(stored_before).cast("timestamp_ntz")
    log = rows.filter(F.col("ingestion_ts") < cut)
    batch = rows.filter(F.col("ingestion_ts") >= cut)
    from caixaforte.operators.history import scd2_history
    path = f"{run_folder(spark, 'parceiros-hist')}"
    scd2_history(log, "id_parceiro_natural", RAW_PARTNER_TRACKED).write.mode("overwrite").parquet(f"{path}/v1")
    stored = spark.read.parquet(f"{path}/v1")
    merged = scd2_merge(stored, log, batch, "id_parceiro_natural", RAW_PARTNER_TRACKED)
    merged.write.mode("overwrite").parquet(f"{path}/v2")
    return spark.read.parquet(f"{path}/v2").select("id_parceiro_natural", "nome_fornecedor", "contato", "endereco",
                                                   "vigencia_inicio", "vigencia_fim", "is_current")


def replay_monthly_batches(spark: SparkSession, root: str) -> DataFrame:
    """Trusted partner history rebuilt by applying landing months one after
    another, resumable after the last applied month."""
    w = Warehouse(spark, root)
    accepted = w._partners_checked[0].withColumn("_lote", F.date_format("ingestion_ts", "yyyy-MM"))
    state = run_folder(spark, "replay-parceiros")
    hist = incremental.merge_history_batches(spark, accepted, "id_parceiro_natural", PARTNER_TRACKED, state)
    return hist.select("id_parceiro_natural", "nome_fornecedor", "tipo_fornecedor", "documento", "vigencia_inicio",
                       "vigencia_fim", "is_current")


SETTLEMENT_IDS = {"pagamento": "id_pagamento_natural", "recebimento": "id_recebimento_natural"}


def orphan_settlement_retry(spark: SparkSession, root: str, first_before: str = "2025-07-01") -> DataFrame:
    """Settlements held as orphans by the load of the rows landed before
    ``first_before`` and linked by the load over all rows, with the time
    their parent first landed."""
    first = Warehouse(spark, root, landed_before=first_before)
    full = Warehouse(spark, root)
    store = f"{run_folder(spark, 'orfaos')}/orfaos"
    held = None
    for kind, nat in SETTLEMENT_IDS.items():
        o = first.settlement_orphans(kind).select(F.lit(kind).alias("kind"), "source_system",
                                                   F.col(nat).alias("id_liquidacao"))
        held = o if held is None else held.unionByName(o)
    held.write.mode("overwrite").parquet(store)
    held = spark.read.parquet(store)
    accepted = None
    for kind, nat in SETTLEMENT_IDS.items():
        a = full.settlements(kind).select(F.lit(kind).alias("kind"), "source_system", F.col(nat).alias("id_liquidacao"),
                                          "id_transacao_natural", "source_system_pai")
        accepted = a if accepted is None else accepted.unionByName(a)
    linked = materialize(accepted.join(held, ["kind", "source_system", "id_liquidacao"], "left_semi"))
    arrivals = full.raw.table("raw_transacoes").select(
        F.col("source_system").alias("source_system_pai"),
        natural_key(F.col("id_transacao_raw")).alias("id_transacao_natural"), "ingestion_ts") \
        .groupBy("source_system_pai", "id_transacao_natural").agg(F.min("ingestion_ts").alias("data_chegada_pai"))
    out = linked.join(arrivals, ["source_system_pai", "id_transacao_natural"], "left")
    remaining = held.join(linked.select("kind", "source_system", "id_liquidacao"),
                          ["kind", "source_system", "id_liquidacao"], "left_anti")
    remaining.write.mode("overwrite").parquet(store + "_v2")
    return out.select("kind", "source_system", "id_liquidacao", "id_transacao_natural", "data_chegada_pai")


def late_area_change_relookup(spark: SparkSession, root: str, old_before: str = "2023-01-01") -> DataFrame:
    """Accepted transactions whose department version (valid on the
    transaction date) changes once department changes landed from
    ``old_before`` are merged: their fact keys must be refreshed."""
    old_areas = Warehouse(spark, root, landed_before=old_before).areas
    w = Warehouse(spark, root)
    tx = w.transactions.select("source_system", "id_transacao_natural", "id_area_natural", "data_transacao")
    j = lookup_key_as_of(tx, "id_area_natural", "data_transacao", old_areas, "id_area_natural",
                         ["vigencia_inicio", *AREA_TRACKED], prefix="_o_", small=True).drop("_found")
    j = lookup_key_as_of(j, "id_area_natural", "data_transacao", w.areas, "id_area_natural",
                         ["vigencia_inicio", *AREA_TRACKED], prefix="_n_", small=True).drop("_found")
    same = F.col("_o_vigencia_inicio").eqNullSafe(F.col("_n_vigencia_inicio"))
    for c in AREA_TRACKED:
        same = same & F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    return j.filter(~same).select("source_system", "id_transacao_natural", "id_area_natural",
                                  F.col("_o_vigencia_inicio").alias("inicio_antigo"),
                                  F.col("_n_vigencia_inicio").alias("inicio_novo"),
                                  F.col("_n_gestor_responsavel").alias("gestor_novo"))
