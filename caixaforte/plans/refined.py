"""The refined star schema: published dimensions, facts and balances.

Facts keep the surrogate keys the trusted layer resolved on the event date,
so publishing is a projection plus a calendar check; the calendar, areas,
accounts and currencies are fixed-size and broadcast after a size check,
while partners are joined by key and left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caixaforte.operators.lookups import broadcast_if_small, lookup_key_as_of

def day_key(col: str):
    """yyyyMMdd of a date column as a bigint calendar key."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("bigint")


def publish_dimension(trusted: DataFrame, table: str) -> DataFrame:
    """Trusted to refined for one dimension; partners rename name and type."""
    if table in ("fornecedores_clientes", "partners"):
        return trusted.withColumnsRenamed({"nome_fornecedor": "nome_parceiro", "tipo_fornecedor": "tipo_parceiro"})
    return trusted


def in_calendar(df: DataFrame, date_col: str, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows whose date has a calendar day (adding tempo_sk) from those
    outside it."""
    cal = broadcast_if_small(calendar.select(F.col("tempo_sk").alias("_t")))
    t = df.withColumn("tempo_sk", day_key(date_col))
    inside = t.join(cal, t["tempo_sk"] == cal["_t"], "left_semi")
    outside = t.join(cal, t["tempo_sk"] == cal["_t"], "left_anti")
    return inside, outside


def fact_transactions(tx: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per posting, cancelled ones included; accrual date, accounting
    status and description are not carried."""
    inside, _ = in_calendar(tx, "data_transacao", calendar)
    return inside.select(
        "transacao_sk", "tempo_sk", "area_sk", "parceiro_sk", "categoria_sk", "funcionario_sk", "moeda_sk",
        "source_system", "id_transacao_natural", "id_area_natural", "id_parceiro_natural", "id_categoria_natural",
        "codigo_iso", "valor_bruto", "valor_liquido", "taxa_cambio", "tipo_transacao", "forma_pagamento",
        "status_pagamento", "numero_documento", F.date_format("data_transacao", "yyyy-MM").alias("ano_mes"))


def fact_settlements(settlements: DataFrame, kind: str, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payments or receipts with their own date key and the parent's partner,
    employee and currency; rows dated outside the calendar are returned as
    rejects."""
    date = {"pagamento": "data_pagamento", "recebimento": "data_recebimento"}[kind]
    nat = {"pagamento": "id_pagamento_natural", "recebimento": "id_recebimento_natural"}[kind]
    value = {"pagamento": "valor_pago", "recebimento": "valor_recebido"}[kind]
    method = {"pagamento": "metodo_pagamento", "recebimento": "metodo_recebimento"}[kind]
    sk = {"pagamento": "pagamento_sk", "recebimento": "recebimento_sk"}[kind]
    inside, outside = in_calendar(settlements, date, calendar)
    out = inside.select(
        F.lit(kind).alias("kind"), sk, "tempo_sk", "transacao_sk", "funcionario_sk", "moeda_sk", "source_system",
        F.col(nat).alias("id_liquidacao"), "id_transacao_natural", "id_parceiro_natural", "codigo_iso",
        F.col(value).alias("valor"), F.col(method).alias("metodo"), "comprovante")
    return out, outside


def star_join(fact: DataFrame, calendar: DataFrame, areas: DataFrame, partners: DataFrame,
              categories: DataFrame, currencies: DataFrame) -> DataFrame:
    """The transaction fact with calendar, area, partner, category and
    currency attributes, each from the version the fact points to.

    Every join is a left join on a unique surrogate key, so no fact row is
    lost or repeated. Written fact-first: the fact is the large side.
    """
    cal = broadcast_if_small(calendar.select("tempo_sk", "ano", "mes", "nome_mes"))
    ar = broadcast_if_small(areas.select("area_sk", "codigo_area", "nome_area"))
    ca = broadcast_if_small(categories.select("categoria_sk", "codigo_contabil", "nome_categoria"))
    cu = broadcast_if_small(currencies.select("moeda_sk", F.col("nome_moeda")))
    pa = partners.select("parceiro_sk", F.col("nome_fornecedor").alias("nome_parceiro"),
                         F.col("tipo_fornecedor").alias("tipo_parceiro"), "rating_credito")
    return (fact.join(cal, "tempo_sk", "left").join(ar, "area_sk", "left").join(pa, "parceiro_sk", "left")
            .join(ca, "categoria_sk", "left").join(cu, "moeda_sk", "left"))


def balances_fact(balances: DataFrame, areas: DataFrame, currencies: DataFrame) -> DataFrame:
    """Daily balances keyed for refined.fact_saldos_diarios: tempo_sk, the
    area version valid that day and moeda_sk. The series itself runs on the
    area's natural key, so a new area version never resets a balance."""
    b = balances.withColumn("tempo_sk", day_key("data"))
    b = lookup_key_as_of(b, "id_area_natural", "data", areas, "id_area_natural", ["area_sk"], small=True) \
        .drop("_found")
    cu = broadcast_if_small(currencies.select(F.col("codigo_iso").alias("_c"), "moeda_sk"))
    b = b.join(cu, b["codigo_iso"] == cu["_c"], "left").drop("_c")
    return b.select("tempo_sk", "area_sk", "moeda_sk", "id_area_natural", "codigo_iso", "data", "saldo_inicial",
                    "entradas", "saidas", "saldo_final")
