"""Late, moved, repaired and null rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from caixaforte.operators.history import scd2_history
from caixaforte.operators.keys import assign_surrogate_keys
from caixaforte.plans import incremental, reports
from caixaforte.session import run_folder

FLOWS = "id_area_natural string, codigo_iso string, data date, entradas decimal(18,2), saidas decimal(18,2)"


def day(n):
    return dt.date(2024, 1, n)


def flows(spark, rows):
    return spark.createDataFrame([(a, "BRL", day(n), Decimal(i), Decimal(o)) for a, n, i, o in rows], FLOWS)


def closings(df):
    return {(r["id_area_natural"], r["data"].day): r["saldo_final"] for r in df.collect()}


def test_keys_do_not_depend_on_partitions(spark):
    rows = spark.range(200).select(F.col("id").cast("string").alias("k"))
    keys = lambda df: {r["k"]: r["sk"] for r in assign_surrogate_keys(df, ["k"], "sk").collect()}
    first = keys(rows.repartition(3))
    assert sorted(first.values()) == list(range(1, 201)) and keys(rows.repartition(7)) == first


def test_settlement_delay_keeps_small_ratios(spark):
    rows = spark.createDataFrame([("1", "recebimento", "BRL", day(2), day(1), Decimal("1.00")), ("1", "recebimento", "BRL", day(1), day(1), Decimal("299999.00"))],
                                 "id_parceiro_natural string, kind string, codigo_iso string, data date, data_transacao date, valor decimal(18,2)")
    got = reports.settlement_profile(rows, by="partner").first()["dias_ponderados"]
    assert abs(got - 1 / 300000) < 1e-12


def test_replay_resumes_with_rows_that_joined_the_last_month(spark):
    schema = "k string, v string, ingestion_ts timestamp_ntz, row_seq long, ingestion_id string, _lote string"
    row = lambda k, v, d, month: (k, v, dt.datetime(2024, month, d), d, f"{k}{v}{d}", f"2024-{month:02d}")
    first = [row("a", "x", 1, 1), row("a", "y", 3, 2)]
    later = [row("b", "z", 2, 2), row("a", "w", 2, 2), row("a", "u", 1, 3)]
    state = run_folder(spark, "replay-test")
    incremental.merge_history_batches(spark, spark.createDataFrame(first, schema), "k", ["v"], state)
    everything = spark.createDataFrame(first + later, schema)
    got = incremental.merge_history_batches(spark, everything, "k", ["v"], state)
    want = scd2_history(everything.drop("_lote"), "k", ["v"])
    columns = ["k", "v", "vigencia_inicio", "vigencia_fim", "is_current"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))
