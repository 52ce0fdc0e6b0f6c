"""Stored layers: landing, repeated trusted loads and publishing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caixaforte.jobs import trusted as jobs
from caixaforte.operators.calendar import build_calendar
from caixaforte.operators.quality import ValidationError
from caixaforte.plans.nightly import Batch
from caixaforte.plans.publish import control_totals, publish_refined_layer
from caixaforte.plans.stored import TRUSTED_KEYS, StoredLayer, keep_audit, load_trusted_layer
from caixaforte.sources.landing import land_delivery, landed

CUT = "2025-07-01 00:00:00"


@pytest.fixture(scope="module")
def layer(spark, sf_small, tmp_path_factory):
    """The trusted layer after a load of what landed before July 2025, one of everything, and the same again."""
    path = str(tmp_path_factory.mktemp("trusted"))
    load_trusted_layer(spark, sf_small, path, Batch("a", "2025-07-01 00:00:00"), landed_before=CUT)
    load_trusted_layer(spark, sf_small, path, Batch("b", "2026-01-01 00:00:00"))
    return load_trusted_layer(spark, sf_small, path, Batch("c", "2026-02-01 00:00:00"))


def test_stored_keys_and_times_never_move(layer):
    for table, (sk, key) in TRUSTED_KEYS.items():
        first, second = layer.table(table, 1), layer.table(table, 2)
        both = second.alias("n").join(first.alias("o"), key)
        assert both.count() > 0
        assert both.where(f"n.{sk} <> o.{sk} or n.criado_em <> o.criado_em").count() == 0
        assert second.groupBy(sk).count().where("count > 1").count() == 0
        if table != "moedas":
            new = second.join(first, key, "left_anti")
            assert new.where("criado_em <> timestamp_ntz'2026-01-01 00:00:00' or atualizado_em <> criado_em").count() == 0


def test_time_of_change_moves_with_values_only(spark):
    """Made-up rows: the same again under a new ingestion id, a changed value, a value that became null, and a new row."""
    schema, ddl = "sk long, valor string, ingestion_id string", "sk BIGINT NOT NULL, valor STRING"
    first, second = Batch("1", "2025-01-01 00:00:00"), Batch("2", "2025-02-01 00:00:00")
    stored = keep_audit(spark.createDataFrame([(1, "a", "i"), (2, "b", "i"), (3, "c", "i"), (4, None, "i")], schema), None, "sk", ddl, first)
    now = spark.createDataFrame([(1, "a", "j"), (2, "B", "j"), (3, None, "j"), (4, None, "j"), (5, "e", "j")], schema)
    rows = keep_audit(now, stored, "sk", ddl, second).orderBy("sk").collect()
    assert [(r.sk, r.criado_em.month, r.atualizado_em.month, r.etl_batch_id, r.ingestion_id) for r in rows] == [
        (1, 1, 1, "1", "j"), (2, 1, 2, "2", "j"), (3, 1, 2, "2", "j"), (4, 1, 1, "1", "j"), (5, 2, 2, "2", "j")]


def test_repeating_a_load_changes_nothing(layer):
    for table in TRUSTED_KEYS:
        again, before = layer.table(table, 3), layer.table(table, 2)
        assert again.exceptAll(before).count() == before.exceptAll(again).count() == 0


def test_current_load_commits_once(spark, sf_small, layer):
    assert len(load_trusted_layer(spark, sf_small, layer.path, Batch("c", "2027-01-01 00:00:00")).loads) == 3


@pytest.mark.parametrize("table, job", [("fornecedores_clientes", jobs.load_trusted_partners), ("funcionarios", jobs.load_trusted_employees),
                                        ("transacoes_financeiras", jobs.load_trusted_transactions), ("pagamentos", jobs.load_trusted_payments)])
def test_two_loads_equal_one(spark, sf_small, layer, table, job):
    sk = TRUSTED_KEYS[table][0]
    whole = job(spark, sf_small).drop(sk)
    stored = layer.table(table).where(F.col(sk) != -1).select(whole.columns)
    assert stored.exceptAll(whole).count() == whole.exceptAll(stored).count() == 0


class Without(StoredLayer):
    """A layer whose partners were lost."""

    def table(self, name, load=-1):
        found = super().table(name, load)
        return found.limit(0) if name == "fornecedores_clientes" else found


def test_publishing_is_all_or_nothing(spark, sf_small, layer, tmp_path):
    calendar = build_calendar(spark, "2021-01-01", "2026-12-31", spark.read.parquet(f"{sf_small}/feriados.parquet"))
    path, batch = str(tmp_path), Batch("p", "2026-01-01 00:00:00")
    with pytest.raises(ValidationError, match="parceiro_sk sem dim_fornecedor_cliente"):
        publish_refined_layer(spark, Without(spark, layer.path), calendar, path, batch)
    assert StoredLayer(spark, path).loads == []
    published = publish_refined_layer(spark, layer, calendar, path, batch)
    totals = {r.tabela: r.v for r in control_totals(published).groupBy("tabela").agg(F.sum("valor").alias("v")).collect()}
    paid = layer.table("pagamentos").where("data_pagamento between '2021-01-01' and '2026-12-31'").agg(F.sum("valor_pago")).first()[0]
    assert totals["fact_pagamentos"] == paid
    assert totals["fact_saldos_diarios"] == totals["fact_recebimentos"] - paid


def test_deliveries_land_once(spark, tmp_path):
    """Made-up rows: a copy within a delivery, one from an earlier delivery, and an id that differs in case."""
    schema = "valor string, ingestion_id string, ingestion_ts timestamp_ntz"
    day = dt.datetime(2024, 1, 2, 3)
    first = spark.createDataFrame([("x", "a", day), ("x", "a", day), (None, "b", day)], schema)
    second = spark.createDataFrame([("x", "a", day), ("x", "A", day), (" y ", "c", dt.datetime(2023, 5, 6))], schema)
    path = str(tmp_path)
    for name, rows in (("1", first), ("2", second), ("3", second), ("4", second.limit(0))):
        layer = land_delivery(spark, {"raw_areas": rows}, path, Batch(name, "2026-01-01 00:00:00"))
    rows = sorted((r.ingestion_id, r.valor, r.entrega, str(r.data_ingestao)) for r in landed(layer, "raw_areas").collect())
    assert rows == [("A", "x", 2, "2024-01-02"), ("a", "x", 1, "2024-01-02"), ("b", None, 1, "2024-01-02"), ("c", " y ", 2, "2023-05-06")]
