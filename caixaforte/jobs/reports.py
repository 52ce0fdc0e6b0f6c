"""Finance report jobs over the trusted layer."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixaforte.plans import balances, collections, forecast, provision, reports, statement
from caixaforte.plans.warehouse import Warehouse
from caixaforte.session import materialize
from caixaforte.sources.raw import RawTables
from caixaforte.specs import RAW_TABLES


def income_statement(spark: SparkSession, root: str, basis: str = "competencia", grain: str = "month") -> DataFrame:
    """Monthly revenue, expense, result and deductions per area and currency."""
    return reports.income_statement(Warehouse(spark, root).transactions, basis, grain)


def account_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Net amounts by account class, group and account, with totals, per currency."""
    w = Warehouse(spark, root)
    return reports.account_rollup(w.transactions, w.categories)


def finance_cube(spark: SparkSession, root: str) -> DataFrame:
    """Net amounts by month, area and type with every subtotal, per currency."""
    return reports.finance_cube(Warehouse(spark, root).transactions)


def _settlements(w: Warehouse) -> DataFrame:
    return reports.settlement_amounts(w.payments, w.receipts)


def reconcile_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Settled and open amount per transaction with its situation."""
    w = Warehouse(spark, root)
    return reports.reconcile_settlements(w.transactions, _settlements(w))


def _open_items(w: Warehouse, day: str) -> DataFrame:
    return reports.open_items(w.transactions, _settlements(w), w.partners, day)


def open_item_aging(spark: SparkSession, root: str, day: str = "2025-06-30") -> DataFrame:
    """Open receivables and payables on ``day`` by age bucket past due."""
    w = Warehouse(spark, root)
    return reports.open_item_aging(_open_items(w, day))


def credit_exposure(spark: SparkSession, root: str, day: str = "2025-06-30") -> DataFrame:
    """Open receivables on ``day`` by the partner's rating, sector and state."""
    w = Warehouse(spark, root)
    return reports.credit_exposure(_open_items(w, day), w.partners)


def settlement_profile(spark: SparkSession, root: str, by: str = "partner") -> DataFrame:
    """Count, value and value-weighted days to settle per partner."""
    w = Warehouse(spark, root)
    return reports.settlement_profile(_settlements(w), by)


def workforce_summary(spark: SparkSession, root: str, day: str = "2025-06-30") -> DataFrame:
    """Headcount and payroll by area and contract type on ``day``."""
    w = Warehouse(spark, root)
    return reports.workforce_summary(w.employees, w.raw.table("raw_funcionarios"), day)


def top_partners(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten customers with the largest receipts in reais per year."""
    w = Warehouse(spark, root)
    r = w.receipts.filter(F.col("taxa_cambio").isNotNull()).select(
        "id_parceiro_natural", F.col("data_recebimento").alias("data"),
        F.round(F.col("valor_recebido") * F.col("taxa_cambio"), 2).cast("decimal(18,2)").alias("valor_brl"))
    return reports.top_partners(r, k)


def approx_distinct_partners(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct partners per month and area."""
    return reports.approx_distinct_partners(Warehouse(spark, root).transactions)


def approx_settlement_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of days from transaction to settlement
    per ledger kind (entrada / saida) and method."""
    return reports.approx_delay_quantiles(Warehouse(spark, root).cash_movements)


def ingestion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, keys, duplicates, replays and landing span per raw table and source."""
    raw = RawTables(spark, root)
    out = None
    for table, key in RAW_TABLES.items():
        part = reports.ingestion_audit(raw.table(table), table, key)
        out = part if out is None else out.unionByName(part)
    return out


def layer_diff(spark: SparkSession, root: str) -> DataFrame:
    """Transaction keys kept, lost (with reasons) and added between raw and trusted."""
    w = Warehouse(spark, root)
    keys = ["source_system", "id_transacao_natural"]
    left = w.transactions_latest.select(*keys)
    return reports.layer_diff(left, w.transactions.select(*keys), keys, w.transaction_rejects)


def monthly_close_pack(spark: SparkSession, root: str, month: str = "2025-06") -> DataFrame:
    """Month-end close of one month as one long table of (secao, chave,
    codigo_iso, medida, valor): the income statement, the period-end cash
    positions, the reconciliation situation of the month's transactions and
    the aging of open items at month end."""
    from caixaforte.plans import balances

    w = Warehouse(spark, root)
    year, mon = (int(x) for x in month.split("-"))
    day = dt.date(year, mon, calendar.monthrange(year, mon)[1]).isoformat()
    inc = reports.income_statement(w.transactions).filter(F.col("ano_mes") == month)
    inc = inc.select(F.lit("resultado").alias("secao"), F.col("id_area_natural").alias("chave"), "codigo_iso",
                     F.explode(F.create_map(*[x for m in ("receita", "despesa", "resultado", "deducoes")
                                              for x in (F.lit(m), F.col(m))])).alias("medida", "valor"))
    flows = balances.daily_flows(w.cash_movements)
    bal = balances.period_end_balances(balances.daily_balances(flows, end=day)).filter(F.col("ano_mes") == month)
    bal = bal.select(F.lit("caixa").alias("secao"), F.col("id_area_natural").alias("chave"), "codigo_iso",
                     F.explode(F.create_map(*[x for m in ("saldo_abertura", "entradas", "saidas", "saldo_fechamento")
                                              for x in (F.lit(m), F.col(m).cast("decimal(28,2)"))]))
                     .alias("medida", "valor"))
    month_tx = w.transactions.filter(F.date_format("data_transacao", "yyyy-MM") == month)
    rec = reports.reconcile_settlements(month_tx, _settlements(w)).groupBy("situacao", "codigo_iso").agg(
        F.sum("aberto").cast("decimal(28,2)").alias("valor"))
    rec = rec.select(F.lit("conciliacao").alias("secao"), F.col("situacao").alias("chave"), "codigo_iso",
                     F.lit("aberto").alias("medida"), "valor")
    aging = reports.open_item_aging(_open_items(w, day))
    aging = aging.select(F.lit("aging").alias("secao"), F.concat_ws(":", "tipo_transacao", "faixa").alias("chave"),
                         "codigo_iso", F.lit("valor_aberto").alias("medida"), "valor_aberto")
    aging = aging.withColumnRenamed("valor_aberto", "valor")
    out = inc.unionByName(bal).unionByName(rec).unionByName(aging)
    return out.withColumn("ano_mes", F.lit(month)).withColumn("valor", F.col("valor").cast("decimal(28,2)"))


def partner_statement(spark: SparkSession, root: str) -> DataFrame:
    """Postings and settlements of every partner with the running balance."""
    w = Warehouse(spark, root)
    return statement.partner_statement(statement.partner_entries(w.transactions, w.receipts, w.payments))


def cash_forecast(spark: SparkSession, root: str, day: str = "2025-06-30") -> DataFrame:
    """Expected cash per area and currency for the thirteen weeks after ``day``."""
    w = Warehouse(spark, root)
    return forecast.cash_forecast(_open_items(w, day), balances.daily_balances(materialize(balances.daily_flows(w.cash_movements))), day)


def credit_loss_provision(spark: SparkSession, root: str, day: str = "2025-06-30") -> DataFrame:
    """Expected loss on open receivables by credit rating, in the base currency."""
    w = Warehouse(spark, root)
    return provision.credit_loss_provision(w.transactions, w.receipts, _open_items(w, day), w.partners, day)


def collection_curves(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's receivables collected after 0 to 360 days, by the customer's rating at issue."""
    w = Warehouse(spark, root)
    return collections.collection_curves(w.transactions, w.receipts, w.partners)
