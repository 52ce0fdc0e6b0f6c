"""Jobs of the refined star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixaforte.operators.calendar import build_calendar as calendar_days
from caixaforte.plans import refined
from caixaforte.plans.warehouse import Warehouse

CALENDAR_START = "2021-01-01"
CALENDAR_END = "2026-12-31"


def calendar_of(spark: SparkSession, root: str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    return calendar_days(spark, start, end, spark.read.parquet(f"{root}/feriados.parquet"))


def build_calendar(spark: SparkSession, root: str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The day calendar with Portuguese names, ISO weeks and national holidays."""
    return calendar_of(spark, root, start, end)


def publish_partner_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Trusted partners published as refined.dim_fornecedor_cliente."""
    p = refined.publish_dimension(Warehouse(spark, root).partners, "fornecedores_clientes")
    return p.select("parceiro_sk", "id_parceiro_natural", "nome_parceiro", "tipo_parceiro", "documento",
                    "rating_credito", "prazo_medio", "vigencia_inicio", "vigencia_fim", "is_current")


def load_fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transaction fact, one row per accepted posting."""
    w = Warehouse(spark, root)
    f = refined.fact_transactions(w.transactions, calendar_of(spark, root))
    return f.select("source_system", "id_transacao_natural", "tempo_sk", "codigo_iso", "valor_bruto",
                    "valor_liquido", "taxa_cambio", "tipo_transacao", "forma_pagamento", "status_pagamento",
                    "numero_documento")


def load_fact_settlements(spark: SparkSession, root: str) -> DataFrame:
    """The payment and receipt facts, with the parent's partner, employee and currency."""
    w = Warehouse(spark, root)
    cal = calendar_of(spark, root)
    pay, _ = refined.fact_settlements(w.payments, "pagamento", cal)
    rec, _ = refined.fact_settlements(w.receipts, "recebimento", cal)
    cols = ["kind", "source_system", "id_liquidacao", "tempo_sk", "id_transacao_natural", "id_parceiro_natural",
            "funcionario_sk", "codigo_iso", "valor", "metodo", "comprovante"]
    return pay.select(*cols).unionByName(rec.select(*cols))


def star_join_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transaction fact denormalized with its dimension versions."""
    w = Warehouse(spark, root)
    cal = calendar_of(spark, root)
    fact = refined.fact_transactions(w.transactions, cal)
    s = refined.star_join(fact, cal, w.areas, w.partners, w.categories, w.currencies)
    return s.select("source_system", "id_transacao_natural", F.col("ano").cast("int"), F.col("mes").cast("int"),
                    "nome_mes", "codigo_area", "nome_area", "nome_parceiro", "tipo_parceiro", "rating_credito",
                    "codigo_contabil", "nome_categoria", "codigo_iso", "valor_liquido")
