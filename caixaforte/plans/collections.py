"""How fast receivables are collected, by month of issue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caixaforte.operators.lookups import lookup_key_as_of
from caixaforte.plans.reports import not_cancelled

AGES = (0, 30, 60, 90, 180, 360)


def collection_curves(tx: DataFrame, receipts: DataFrame, partners: DataFrame, ages: Sequence[int] = AGES) -> DataFrame:
    """Per month of issue, credit rating at issue, currency and age in days:
    the receivables issued and what was received on them by that age.

    A point is left out as long as receipts are not known up to the day on
    which the month's last receivable reaches the age: it would still rise.
    Issued and received amounts are summed in one grouping, so receivables
    without a receipt count too and no receipt repeats an issued amount."""
    issued = not_cancelled(tx).where("tipo_transacao = 'RECEITA' and valor_liquido > 0")
    issued = lookup_key_as_of(issued, "id_parceiro_natural", "data_transacao", partners, "id_parceiro_natural", ["rating_credito"])
    group = ["safra", "rating_credito", "codigo_iso"]
    issued = issued.select("source_system", "id_transacao_natural", F.date_format("data_transacao", "yyyy-MM").alias("safra"), "rating_credito", "codigo_iso",
                           "data_transacao", "valor_liquido")
    paid = receipts.select(F.col("source_system_pai").alias("source_system"), "id_transacao_natural", "data_recebimento", "valor_recebido")
    paid = paid.join(issued.drop("valor_liquido"), ["source_system", "id_transacao_natural"])
    nothing = F.lit(0).cast("decimal(18,2)")
    by_age = [F.when(F.datediff("data_recebimento", "data_transacao") <= age, F.col("valor_recebido")).otherwise(nothing).alias(f"ate_{age}") for age in ages]
    amounts = issued.select(*group, F.lit(1).alias("n"), "valor_liquido", *[nothing.alias(f"ate_{age}") for age in ages]).unionByName(
        paid.select(*group, F.lit(0).alias("n"), nothing.alias("valor_liquido"), *by_age))
    summed = amounts.groupBy(*group).agg(F.sum("n").alias("n"), F.sum("valor_liquido").cast("decimal(28,2)").alias("emitido"), *[F.sum(f"ate_{age}").alias(f"ate_{age}") for age in ages])
    points = F.array(*[F.struct(F.lit(age).alias("dias"), F.col(f"ate_{age}").cast("decimal(28,2)").alias("recebido")) for age in ages])
    known_until = receipts.agg(F.max("data_recebimento")).first()[0]
    complete = F.date_add(F.last_day(F.to_date(F.concat("safra", F.lit("-01")))), F.col("dias")) <= F.lit(known_until).cast("date")
    return summed.select(*group, "n", "emitido", F.inline(points)).where(complete).select(
        *group, "dias", "n", "emitido", "recebido", (F.col("recebido").cast("double") / F.col("emitido").cast("double")).alias("fracao"))
