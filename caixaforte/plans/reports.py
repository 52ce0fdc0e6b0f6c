"""Finance reports over the trusted layer.

Money is always grouped by currency unless converted to reais, and
cancelled transactions are left out of totals. Every report is a grouped
aggregate, so Spark combines partial sums before the shuffle; reports that
need settlements aggregate them per transaction first, so a join never fans
out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caixaforte.functions import account_levels, natural_key, parse_money
from caixaforte.operators.lookups import lookup_current_key, lookup_key_as_of
from caixaforte.specs import AGING_BUCKETS, CENT_TOLERANCE, DEFAULT_TERM_DAYS, LATEST_ORDER, LINEAGE



def _tol():
    return F.lit(CENT_TOLERANCE).cast("decimal(18,2)")


def not_cancelled(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("status_pagamento") != "Cancelado")


def slice_transactions(tx: DataFrame, basis: str, start: str, end: str, kind: str | None = None) -> DataFrame:
    """Transactions whose accrual ('competencia') or transaction ('transacao')
    date lies in [start, end), optionally of one type."""
    col = {"competencia": "data_competencia", "transacao": "data_transacao"}[basis]
    out = tx.filter((F.col(col) >= F.lit(start).cast("date")) & (F.col(col) < F.lit(end).cast("date")))
    return out if kind is None else out.filter(F.col("tipo_transacao") == kind)


def income_statement(tx: DataFrame, basis: str = "competencia", grain: str = "month") -> DataFrame:
    """Revenue, expense, result and gross-to-net deductions per period, area
    and currency. Reversals (negative amounts) are summed as they are."""
    col = {"competencia": "data_competencia", "transacao": "data_transacao"}[basis]
    fmt = {"month": "yyyy-MM", "quarter": None, "year": "yyyy"}[grain]
    period = F.date_format(col, fmt) if fmt else F.concat(F.year(col), F.lit("-Q"), F.quarter(col))
    rec = F.col("tipo_transacao") == "RECEITA"
    des = F.col("tipo_transacao") == "DESPESA"
    dec = "decimal(28,2)"
    g = not_cancelled(tx).withColumn("ano_mes", period).groupBy("ano_mes", "id_area_natural", "codigo_iso").agg(
        F.coalesce(F.sum(F.when(rec, F.col("valor_liquido"))), F.lit(0)).cast(dec).alias("receita"),
        F.coalesce(F.sum(F.when(des, F.col("valor_liquido"))), F.lit(0)).cast(dec).alias("despesa"),
        F.coalesce(F.sum(F.when(rec, F.col("valor_bruto") - F.col("valor_liquido"))), F.lit(0)).cast(dec)
        .alias("deducoes"))
    return g.select("ano_mes", "id_area_natural", "codigo_iso", "receita", "despesa",
                    (F.col("receita") - F.col("despesa")).cast(dec).alias("resultado"), "deducoes")


def account_rollup(tx: DataFrame, categories: DataFrame) -> DataFrame:
    """Net amounts subtotalled by account class, group and account, with a
    grand total, per currency (grouping sets)."""
    t = lookup_key_as_of(not_cancelled(tx), "id_categoria_natural", "data_transacao", categories,
                         "id_categoria_natural", ["codigo_contabil"], small=True)
    classe, grupo, conta, _ = account_levels(F.col("codigo_contabil"))
    t = t.select("codigo_iso", classe.alias("classe"), grupo.alias("grupo"), conta.alias("conta"),
                 "valor_liquido")
    g = t.groupBy("codigo_iso", "classe", "grupo", "conta").agg(
        F.sum("valor_liquido").alias("valor"), F.count(F.lit(1)).alias("n"))
    r = g.rollup("codigo_iso", "classe", "grupo", "conta").agg(
        (F.grouping_id() % 8).alias("_gid"), F.grouping("codigo_iso").alias("_g_iso"),
        F.sum("valor").cast("decimal(28,2)").alias("valor"), F.sum("n").cast("bigint").alias("n"))
    nivel = (F.when(F.col("_gid") == 0, "conta").when(F.col("_gid") == 1, "grupo")
             .when(F.col("_gid") == 3, "classe").otherwise("total"))
    return r.filter(F.col("_g_iso") == 0).select("codigo_iso", nivel.alias("nivel"), "classe", "grupo", "conta",
                                                 "valor", "n")


def finance_cube(tx: DataFrame) -> DataFrame:
    """Net amounts by month, area and type with every subtotal and the grand
    total, per currency. nivel is 4·(month rolled up) + 2·(area) + 1·(type)."""
    t = not_cancelled(tx).select(F.date_format("data_transacao", "yyyy-MM").alias("ano_mes"), "id_area_natural",
                                 "tipo_transacao", "codigo_iso", "valor_liquido")
    leaves = t.groupBy("codigo_iso", "ano_mes", "id_area_natural", "tipo_transacao").agg(
        F.sum("valor_liquido").alias("valor"), F.count(F.lit(1)).alias("n"))
    cube = leaves.cube("ano_mes", "id_area_natural", "tipo_transacao", "codigo_iso").agg(
        F.shiftright(F.grouping_id(), 1).alias("nivel"),
        F.grouping("codigo_iso").alias("_g_iso"),
        F.sum("valor").cast("decimal(28,2)").alias("valor"), F.sum("n").cast("bigint").alias("n"))
    return cube.filter(F.col("_g_iso") == 0).select(
        "codigo_iso", F.col("nivel").cast("int").alias("nivel"), "ano_mes", "id_area_natural", "tipo_transacao",
        "valor", "n")


def settled_per_transaction(settlements: DataFrame, until=None, date_col: str = "data",
                            amount: str = "valor") -> DataFrame:
    """Settled amount and count per parent natural id (optionally only
    settlements dated on or before ``until``)."""
    s = settlements if until is None else settlements.filter(F.col(date_col) <= F.lit(until).cast("date"))
    return s.groupBy("id_transacao_natural").agg(F.sum(amount).alias("liquidado"),
                                                 F.count(F.lit(1)).alias("n_liquidacoes"))


def settlement_amounts(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments and receipts as one frame of (kind, id, parent, data, valor, metodo) with positive amounts."""
    p = payments.select(F.lit("pagamento").alias("kind"), "source_system",
                        F.col("id_pagamento_natural").alias("id_liquidacao"), "id_transacao_natural",
                        F.col("data_pagamento").alias("data"), F.col("valor_pago").alias("valor"),
                        F.col("metodo_pagamento").alias("metodo"), "codigo_iso", "id_parceiro_natural",
                        "data_transacao", "taxa_cambio")
    r = receipts.select(F.lit("recebimento").alias("kind"), "source_system",
                        F.col("id_recebimento_natural").alias("id_liquidacao"), "id_transacao_natural",
                        F.col("data_recebimento").alias("data"), F.col("valor_recebido").alias("valor"),
                        F.col("metodo_recebimento").alias("metodo"), "codigo_iso", "id_parceiro_natural",
                        "data_transacao", "taxa_cambio")
    return p.unionByName(r)


def reconcile_settlements(tx: DataFrame, settlements: DataFrame) -> DataFrame:
    """Settled and open amount per transaction with its situation: quitada,
    excedente, aberta or parcial; divergente when the status disagrees."""
    items = not_cancelled(tx).filter(F.col("valor_liquido") > 0)
    per = settled_per_transaction(settlements)
    j = items.join(per, "id_transacao_natural", "left")
    liq = F.coalesce(F.col("liquidado"), F.lit(0)).cast("decimal(28,2)")
    j = j.withColumn("liquidado", liq) \
        .withColumn("n_liquidacoes", F.coalesce("n_liquidacoes", F.lit(0)).cast("bigint")) \
        .withColumn("aberto", (F.col("valor_liquido") - F.col("liquidado")).cast("decimal(28,2)"))
    tol = _tol()
    sit = (F.when(F.abs("aberto") <= tol, "quitada").when(F.col("aberto") < -tol, "excedente")
           .when(F.col("n_liquidacoes") == 0, "aberta").otherwise("parcial"))
    j = j.withColumn("situacao", sit)
    div = ((F.col("status_pagamento") == "Pago") & F.col("situacao").isin("aberta", "parcial")) | \
          ((F.col("status_pagamento") == "Pendente") & (F.col("situacao") == "quitada"))
    return j.select("source_system", "id_transacao_natural", "codigo_iso", "valor_liquido", "liquidado",
                    "n_liquidacoes", "aberto", "situacao", div.alias("divergente"))


def open_items(tx: DataFrame, settlements: DataFrame, partners: DataFrame, day: str) -> DataFrame:
    """Open amounts on ``day``: non-cancelled positive transactions dated on
    or before it minus their settlements dated on or before it, with the due
    date from the partner's term valid on the transaction date."""
    d = F.lit(day).cast("date")
    items = not_cancelled(tx).filter((F.col("valor_liquido") > 0) & (F.col("data_transacao") <= d))
    per = settled_per_transaction(settlements, until=day)
    j = items.join(per, "id_transacao_natural", "left") \
        .withColumn("valor_aberto", (F.col("valor_liquido") - F.coalesce("liquidado", F.lit(0))).cast("decimal(28,2)")) \
        .filter(F.col("valor_aberto") > _tol())
    j = lookup_key_as_of(j, "id_parceiro_natural", "data_transacao", partners, "id_parceiro_natural",
                         ["prazo_medio"], prefix="_p_")
    due = F.date_add("data_transacao", F.coalesce(F.col("_p_prazo_medio"), F.lit(DEFAULT_TERM_DAYS)))
    return j.withColumn("vencimento", due).withColumn("dias", F.datediff(d, F.col("vencimento"))) \
        .drop("_p_prazo_medio", "_found")


def age_bucket(days):
    expr = None
    for lo, hi, name in AGING_BUCKETS:
        cond = (days <= hi) if lo is None else ((days >= lo) if hi is None else days.between(lo, hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def open_item_aging(items: DataFrame) -> DataFrame:
    """Open items per type, currency and age bucket past due."""
    return items.withColumn("faixa", age_bucket(F.col("dias"))).groupBy("tipo_transacao", "codigo_iso", "faixa") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("valor_aberto").cast("decimal(28,2)").alias("valor_aberto"))


def credit_exposure(items: DataFrame, partners: DataFrame) -> DataFrame:
    """Open receivables by the partner's current rating, sector and state."""
    r = items.filter(F.col("tipo_transacao") == "RECEITA")
    r = lookup_current_key(r, "id_parceiro_natural", partners, "id_parceiro_natural",
                           ["rating_credito", "setor_atuacao", "estado"])
    return r.groupBy("rating_credito", "setor_atuacao", "estado", "codigo_iso").agg(
        F.count_distinct("id_parceiro_natural").alias("n_parceiros"), F.count(F.lit(1)).alias("n_itens"),
        F.sum("valor_aberto").cast("decimal(28,2)").alias("valor_aberto"))


def settlement_profile(settlements: DataFrame, by: str = "partner") -> DataFrame:
    """Count, value and value-weighted days to settle per partner (or method),
    kind and currency."""
    key = {"partner": "id_parceiro_natural", "method": "metodo"}[by]
    days = F.datediff("data", "data_transacao")
    g = settlements.groupBy(key, "kind", "codigo_iso").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").cast("decimal(28,2)").alias("valor"),
        F.sum(days * F.col("valor")).alias("_dv"))
    return g.select(key, "kind", "codigo_iso", "n", "valor",
                    F.when(F.col("valor") != 0, F.col("_dv").cast("double") / F.col("valor").cast("double"))
                    .alias("dias_ponderados"))


def workforce_summary(employees: DataFrame, raw_employees: DataFrame, day: str) -> DataFrame:
    """Headcount and payroll by area and contract type on ``day``; salary
    from the employee's latest raw row landed on or before the day."""
    d = F.lit(day).cast("date")
    valid = employees.filter((F.col("vigencia_inicio") <= d) & (F.col("vigencia_fim").isNull() | (d < F.col("vigencia_fim")))
                             & (F.col("data_admissao") <= d))
    raw = raw_employees.withColumn("id_funcionario_natural", natural_key(F.col("id_funcionario_raw"))) \
        .filter(F.col("id_funcionario_natural").isNotNull() & (F.to_date("ingestion_ts") <= d))
    latest = raw.groupBy("id_funcionario_natural").agg(
        F.max(F.struct(*[F.col(c) for c in LATEST_ORDER], F.col("salario"))).alias("_l"))
    latest = latest.select("id_funcionario_natural", parse_money(F.col("_l.salario")).alias("_sal"))
    j = valid.join(latest, "id_funcionario_natural", "left")
    return j.groupBy("area_natural", "tipo_contrato").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.coalesce(F.sum("_sal"), F.lit(0)).cast("decimal(28,2)").alias("folha"),
        F.count_if(F.col("_sal").isNull()).alias("sem_salario"))


def to_base_currency(df: DataFrame, amounts: list[str], rate: str = "taxa_cambio", suffix: str = "_brl") -> DataFrame:
    """Amounts times the rate, exact, rounded once to cents half away from zero."""
    out = df
    for a in amounts:
        out = out.withColumn(a + suffix, F.round(F.col(a) * F.col(rate), 2).cast("decimal(18,2)"))
    return out


def top_partners(receipts_brl: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The k customers with the largest receipts in reais per year; ties go
    to the smaller natural id (as text).

    Two-stage top-k: rank inside (year, hash bucket of partner) first and keep
    k per bucket, then rank the survivors per year. The result is exact, and
    no task ever holds more than one bucket of one year.
    """
    totals = receipts_brl.groupBy(F.year("data").alias("ano"), "id_parceiro_natural") \
        .agg(F.sum("valor_brl").cast("decimal(28,2)").alias("total_brl"))
    order = [F.col("total_brl").desc(), F.col("id_parceiro_natural").asc()]
    bucket = F.pmod(F.xxhash64("id_parceiro_natural"), F.lit(salt_buckets))
    local = totals.withColumn("_b", bucket) \
        .withColumn("_r", F.row_number().over(Window.partitionBy("ano", "_b").orderBy(*order))) \
        .filter(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("ano").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(F.col("ano").cast("int"), F.col("rank").cast("int"),
                                                    "id_parceiro_natural", "total_brl")


def approx_distinct_partners(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct partners per month and area (HyperLogLog++)."""
    return not_cancelled(tx).groupBy(F.date_format("data_transacao", "yyyy-MM").alias("ano_mes"), "id_area_natural") \
        .agg(F.approx_count_distinct("id_parceiro_natural", rsd).cast("bigint").alias("parceiros_aprox"))


def approx_delay_quantiles(moves: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of days from transaction to settlement
    per kind and method, with the exact count."""
    days = F.datediff("data", "data_transacao")
    g = moves.groupBy("kind", "metodo").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("kind", "metodo", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def ingestion_audit(raw: DataFrame, table: str, key_col: str) -> DataFrame:
    """Rows, distinct keys, exact duplicates, replays and landing span per
    source system of one raw table."""
    business = [c for c in raw.columns if c not in LINEAGE]
    key = natural_key(F.col(key_col))
    r = raw.withColumn("_key", key)
    per_id = r.select("source_system", "ingestion_id").distinct().groupBy("source_system") \
        .agg(F.count(F.lit(1)).alias("_ids"))
    per_content = r.select("source_system", "_key", *[F.col(c) for c in business if c != key_col]).distinct() \
        .groupBy("source_system").agg(F.count(F.lit(1)).alias("_contents"))
    base = r.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct("_key").alias("chaves"),
        F.count_if(F.col("_key").isNull()).alias("chave_nula"),
        F.min("ingestion_ts").alias("primeiro"), F.max("ingestion_ts").alias("ultimo"))
    j = base.join(per_id, "source_system").join(per_content, "source_system")
    return j.select(F.lit(table).alias("tabela"), "source_system", "linhas", "chaves",
                    (F.col("linhas") - F.col("_ids")).alias("duplicadas"),
                    (F.col("_ids") - F.col("_contents")).alias("replays"),
                    "chave_nula", "primeiro", "ultimo")


def layer_diff(left: DataFrame, right: DataFrame, keys: list[str], reasons: DataFrame | None = None) -> DataFrame:
    """Keys kept (both sides), lost (left only) and added (right only);
    lost keys carry the reasons of ``reasons`` (keys + motivos)."""
    l_ = left.select(*keys).distinct().withColumn("_l", F.lit(True))
    r_ = right.select(*keys).distinct().withColumn("_r", F.lit(True))
    j = l_.join(r_, keys, "full_outer")
    estado = F.when(F.col("_l") & F.col("_r"), "mantida").when(F.col("_l"), "perdida").otherwise("adicionada")
    j = j.withColumn("estado", estado)
    empty = F.array().cast("array<string>")
    if reasons is not None:
        j = j.join(reasons.select(*keys, F.col("motivos").alias("_m")), keys, "left")
        motivos = F.when(F.col("estado") == "perdida", F.coalesce("_m", empty)).otherwise(empty)
    else:
        motivos = empty
    return j.select(*keys, "estado", motivos.alias("motivos"))
