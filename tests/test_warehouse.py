"""Invariants of the trusted layer and the cash jobs on the given tables
(smallest scale and the odd copy with nulls, repeats and repeated keys)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caixaforte.jobs import incremental, trusted
from caixaforte.plans import reports
from caixaforte.plans.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(request, spark, data_dir):
    return Warehouse(spark, f"{data_dir}/{request.param}")


def test_accepted_plus_rejected_is_deduplicated_input(wh):
    keys = ["source_system", "id_transacao_natural"]
    n_in = wh.transactions_latest.count()
    acc = wh.transactions.select(*keys)
    rej = wh.transaction_rejects.select(*keys)
    assert acc.count() + rej.count() == n_in
    assert acc.join(rej, keys).count() == 0
    assert acc.distinct().count() == acc.count()


def test_one_current_version_per_key_and_no_gaps(wh):
    for dim, key in ((wh.areas, "id_area_natural"), (wh.partners, "id_parceiro_natural"),
                     (wh.categories, "id_categoria_natural"), (wh.employees, "id_funcionario_natural")):
        cur = dim.groupBy(key).agg(F.count_if("is_current").alias("n"))
        assert cur.filter("n != 1").count() == 0
        from caixaforte.operators.history import scd2_audit
        assert scd2_audit(dim, key).count() == 0
        sk = [c for c in dim.columns if c.endswith("_sk")][0]
        assert dim.select(sk).distinct().count() == dim.count()


def test_lookups_keep_row_count(spark, data_dir):
    root = f"{data_dir}/odd"
    n = trusted.dedupe_latest_transactions(spark, root).count()
    assert trusted.lookup_key_as_of(spark, root).count() == n
    assert trusted.lookup_current_key(spark, root).count() == n


def test_refreshed_statement_equals_full(spark, data_dir):
    root = f"{data_dir}/odd"
    full = reports.income_statement(Warehouse(spark, root).transactions)
    ref = incremental.refresh_income_statement(spark, root)
    assert full.exceptAll(ref.select(*full.columns)).count() == 0
    assert ref.select(*full.columns).exceptAll(full).count() == 0


def test_merge_and_replay_equal_full_history(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    full = trusted.scd2_history_partners(spark, root).select("id_parceiro_natural", "nome_fornecedor", "contato",
                                                             "endereco", "vigencia_inicio", "vigencia_fim",
                                                             "is_current")
    merged = incremental.scd2_merge_late_changes(spark, root)
    assert full.exceptAll(merged).count() == 0 and merged.exceptAll(full).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    a = reports.reconcile_settlements(Warehouse(spark, root).transactions,
                                      reports.settlement_amounts(Warehouse(spark, root).payments,
                                                                 Warehouse(spark, root).receipts))
    rows_a = sorted(map(tuple, a.drop("situacao").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        w = Warehouse(spark, root)
        b = reports.reconcile_settlements(w.transactions, reports.settlement_amounts(w.payments, w.receipts))
        rows_b = sorted(map(tuple, b.drop("situacao").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert rows_a == rows_b


def test_cube_and_rollup_add_up(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    r = reports.account_rollup(Warehouse(spark, root).transactions, Warehouse(spark, root).categories)
    acc = r.filter("nivel = 'conta'").groupBy("codigo_iso", "grupo").agg(F.sum("valor").alias("s"))
    grp = r.filter("nivel = 'grupo'").select("codigo_iso", "grupo", "valor")
    assert acc.join(grp, ["codigo_iso", "grupo"]).filter("s != valor").count() == 0
    c = reports.finance_cube(Warehouse(spark, root).transactions)
    assert set(r[0] for r in c.select("nivel").distinct().collect()) <= set(range(8))


def test_settlements_are_linked_once(spark, sf_small):
    w = Warehouse(spark, sf_small)
    for rows in (w.payments, w.receipts):  # read by several reports at a time
        assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_raw_rows_are_checked_once(spark, sf_small):
    """Accepted, held and rejected rows are parts of one stored table, so none of them goes back to the raw rows."""
    w = Warehouse(spark, sf_small)
    parts = [w.transaction_rejects, w.transaction_keys, w.settlements("pagamento"), w.settlement_orphans("pagamento"), w.settlement_rejects("recebimento")]
    assert [f for part in parts for f in part.inputFiles() if "/raw_" in f] == []
