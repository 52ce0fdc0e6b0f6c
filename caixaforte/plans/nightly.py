"""The nightly load: every layer in dependency order.

Order follows the foreign keys: areas, partners, categories, currencies,
then employees, transactions, settlements; then the calendar, published
dimensions, facts and daily balances. Each table is written once to its
own folder (parents before children) with the batch's audit columns; rows
that fail validation go to quarantine tables with their reasons.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixaforte.operators.calendar import build_calendar, calendar_range_violations
from caixaforte.operators.keys import assign_surrogate_keys
from caixaforte.operators.quality import check_unique
from caixaforte.plans import balances, refined
from caixaforte.plans.warehouse import Warehouse
from caixaforte.sources.layers import write_layer
from caixaforte.specs import UNKNOWN_KEY


@dataclass(frozen=True)
class Batch:
    """Context of one load: no operator reads the wall clock."""

    batch_id: str
    clock: str
    source: str = "SISTEMA"


def with_audit(df: DataFrame, batch: Batch) -> DataFrame:
    """Fill the audit block with the batch's values (absent columns only)."""
    values = {"etl_batch_id": F.lit(batch.batch_id), "criado_em": F.lit(batch.clock).cast("timestamp_ntz"),
              "atualizado_em": F.lit(batch.clock).cast("timestamp_ntz")}
    out = df
    for name, v in values.items():
        if name not in df.columns:
            out = out.withColumn(name, v)
    if "source_system" not in df.columns:
        out = out.withColumn("source_system", F.lit(batch.source))
    return out


def unknown_area(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(UNKNOWN_KEY, "-1", "N/D", "Desconhecida", None, None, "1900-01-01", None, True)],
        "area_sk bigint, id_area_natural string, codigo_area string, nome_area string, gestor_responsavel string, "
        "email_gestor string, vigencia_inicio string, vigencia_fim date, is_current boolean") \
        .withColumn("vigencia_inicio", F.col("vigencia_inicio").cast("date"))


def unknown_employee(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(UNKNOWN_KEY, "-1", "Desconhecido", "00000000000", "N/D", "-1", UNKNOWN_KEY, None, None, "INATIVO", "CLT",
          None, None, True)],
        "funcionario_sk bigint, id_funcionario_natural string, nome string, cpf string, cargo string, "
        "area_natural string, area_sk bigint, data_admissao date, data_demissao date, status_funcionario string, "
        "tipo_contrato string, vigencia_inicio date, vigencia_fim date, is_current boolean") \
        .withColumn("data_admissao", F.lit("1900-01-01").cast("date")) \
        .withColumn("vigencia_inicio", F.lit("1900-01-01").cast("date"))


def nightly_load(spark: SparkSession, root: str, target: str, batch: Batch,
                 calendar_start: str = "2021-01-01", calendar_end: str = "2026-12-31") -> DataFrame:
    """Run the whole load from ``root`` into ``target``; returns one row per
    written table with its row count, read back from storage."""
    w = Warehouse(spark, root)
    written: list[tuple[str, str]] = []

    def put(layer: str, name: str, df: DataFrame, partition_by=(), sort_by=()):
        path = f"{target}/{layer}/{name}"
        write_layer(with_audit(df, batch), path, partition_by=partition_by, sort_by=sort_by)
        written.append((f"{layer}.{name}", path))

    areas = w.areas.unionByName(unknown_area(spark))
    put("trusted", "areas", areas)
    partners = w.partners
    dup = check_unique(partners.withColumn("_id", F.concat_ws("|", "id_parceiro_natural", "vigencia_inicio")),
                       ["id_parceiro_natural", "vigencia_inicio"], id_col="_id")
    if dup.limit(1).count() > 0:
        raise RuntimeError("partner versions are not unique on (id_parceiro_natural, vigencia_inicio)")
    put("trusted", "fornecedores_clientes", partners)
    put("trusted", "categorias_contabeis", w.categories)
    put("trusted", "moedas", w.currencies)
    put("trusted", "funcionarios", w.employees.unionByName(unknown_employee(spark)))
    put("trusted", "transacoes_financeiras", w.transactions.withColumn(
        "ano_mes", F.date_format("data_transacao", "yyyy-MM")), partition_by=["ano_mes"],
        sort_by=["id_area_natural", "data_transacao"])
    put("trusted", "pagamentos", w.payments)
    put("trusted", "recebimentos", w.receipts)
    put("quarentena", "areas", w.area_rejects)
    put("quarentena", "fornecedores_clientes", w.partner_rejects)
    put("quarentena", "categorias_contabeis", w.category_rejects)
    put("quarentena", "funcionarios", w.employee_rejects)
    put("quarentena", "transacoes_financeiras", w.transaction_rejects)
    for kind in ("pagamento", "recebimento"):
        put("quarentena", f"{kind}s", w.settlement_rejects(kind))
        put("retentativa", f"{kind}s_orfaos", w.settlement_orphans(kind))

    cal = build_calendar(spark, calendar_start, calendar_end, w.raw.table("feriados"))
    if calendar_range_violations(cal).limit(1).count() > 0:
        raise RuntimeError("calendar numbers out of range")
    put("refined", "dim_tempo", cal.withColumn("source_system", F.lit("SISTEMA")))
    put("refined", "dim_area", refined.publish_dimension(areas, "areas"))
    put("refined", "dim_fornecedor_cliente", refined.publish_dimension(partners, "fornecedores_clientes"))
    put("refined", "dim_categoria_contabil", w.categories)
    put("refined", "dim_moeda", w.currencies)
    put("refined", "dim_funcionario", w.employees.unionByName(unknown_employee(spark)))
    put("refined", "fact_transacoes_financeiras", refined.fact_transactions(w.transactions, cal),
        partition_by=["ano_mes"])
    for kind, rows in (("pagamento", w.payments), ("recebimento", w.receipts)):
        fact, outside = refined.fact_settlements(rows, kind, cal)
        put("refined", f"fact_{kind}s", fact)
        put("quarentena", f"fact_{kind}s_fora_calendario", outside)
    bal = refined.balances_fact(balances.daily_balances(balances.daily_flows(w.cash_movements)), w.areas,
                                w.currencies)
    bal = assign_surrogate_keys(bal, ["id_area_natural", "codigo_iso", "data"], "saldo_sk")
    put("refined", "fact_saldos_diarios", bal)

    counts = None
    for name, path in written:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("linhas")) \
            .select(F.lit(name).alias("tabela"), F.lit(path).alias("caminho"), "linhas")
        counts = c if counts is None else counts.unionByName(c)
    return counts
