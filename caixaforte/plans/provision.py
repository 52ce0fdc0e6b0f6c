"""Expected credit losses from past ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caixaforte.operators.lookups import lookup_key_as_of
from caixaforte.plans.reports import not_cancelled
from caixaforte.specs import CENT_TOLERANCE, DEFAULT_TERM_DAYS

LOSS_AFTER = 90  # days past due after which what is still open counts as lost
HISTORY = 365  # days of due dates that loss rates are measured on


def _partner_as_of(items: DataFrame, partners: DataFrame, day: str) -> DataFrame:
    return lookup_key_as_of(items, "id_parceiro_natural", day, partners, "id_parceiro_natural", ["rating_credito", "prazo_medio"], prefix="_p_").drop("_found")


def credit_loss_provision(tx: DataFrame, receipts: DataFrame, open_items: DataFrame, partners: DataFrame, day: str) -> DataFrame:
    """Per credit rating: the share of receivables lost in the last year that
    can be judged, and what it makes of today's ``open_items``. All amounts
    are in the base currency; receivables without a rate are left out. A
    rating without history has no loss rate."""
    today = F.lit(day).cast("date")
    due = F.date_add("data_transacao", F.coalesce("_p_prazo_medio", F.lit(DEFAULT_TERM_DAYS)))
    issued = not_cancelled(tx).where("tipo_transacao = 'RECEITA' and valor_liquido > 0 and taxa_cambio is not null")
    issued = _partner_as_of(issued, partners, "data_transacao").withColumn("vencimento", due)
    past = issued.where((F.col("vencimento") <= F.date_sub(today, LOSS_AFTER)) & (F.col("vencimento") > F.date_sub(today, LOSS_AFTER + HISTORY)))
    past = past.select("id_transacao_natural", "valor_liquido", "taxa_cambio", "vencimento", F.col("_p_rating_credito").alias("rating_credito"))
    paid = receipts.select("id_transacao_natural", "data_recebimento", "valor_recebido").join(past.select("id_transacao_natural", "vencimento"), "id_transacao_natural")
    paid = paid.where(F.col("data_recebimento") <= F.date_add("vencimento", LOSS_AFTER)).groupBy("id_transacao_natural").agg(F.sum("valor_recebido").alias("recebido"))
    lost = F.col("valor_liquido") - F.coalesce("recebido", F.lit(0))
    in_base = lambda amount: F.sum(amount.cast("decimal(18,2)") * F.col("taxa_cambio"))
    history = past.join(paid, "id_transacao_natural", "left").groupBy("rating_credito").agg(
        in_base(F.col("valor_liquido")).alias("base"), in_base(F.when(lost > F.lit(CENT_TOLERANCE).cast("decimal(4,2)"), lost)).alias("perda"))

    exposed = open_items.where("tipo_transacao = 'RECEITA' and taxa_cambio is not null").withColumn("_dia", today)
    exposed = _partner_as_of(exposed, partners, "_dia").groupBy(F.col("_p_rating_credito").alias("rating_credito")).agg(in_base(F.col("valor_aberto")).alias("exposicao"))
    both = history.alias("h").join(exposed.alias("e"), F.expr("h.rating_credito <=> e.rating_credito"), "full_outer")
    amount = lambda c: F.coalesce(c, F.lit(0))
    both = both.select(F.coalesce("h.rating_credito", "e.rating_credito").alias("rating_credito"), *[amount(c).alias(c) for c in ("base", "perda", "exposicao")])
    rate = F.when(F.col("base") != 0, F.col("perda").cast("double") / F.col("base").cast("double"))
    rounded = lambda c: F.round(c, 2).cast("decimal(28,2)").alias(c)
    return both.select("rating_credito", rounded("base"), rounded("perda"), rate.alias("taxa_perda"), rounded("exposicao"),
                       (F.col("exposicao").cast("double") * rate).alias("provisao"))
