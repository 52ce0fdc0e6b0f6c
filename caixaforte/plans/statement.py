"""Account statements of customers and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caixaforte.operators.running import running_total

# Entries of one day in the order in which a statement shows them.
ORIGINS = ["transacao", "recebimento", "pagamento"]


def partner_entries(transactions: DataFrame, receipts: DataFrame, payments: DataFrame) -> DataFrame:
    """What changes a partner's debt to the company: postings that aren't
    cancelled, and all money received or paid. Revenue and payments raise it,
    expenses and receipts lower it."""
    def entries(df: DataFrame, origin: str, natural: str, day: str, value) -> DataFrame:
        return df.select("id_parceiro_natural", "codigo_iso", F.col(day).alias("data"), F.lit(origin).alias("origem"), "source_system",
                         F.col(natural).alias("id_lancamento"), value.cast("decimal(18,2)").alias("valor"))

    posted = F.when(F.col("tipo_transacao") == "RECEITA", F.col("valor_liquido")).otherwise(-F.col("valor_liquido"))
    return (entries(transactions.where("status_pagamento <> 'Cancelado'"), "transacao", "id_transacao_natural", "data_transacao", posted)
            .union(entries(receipts, "recebimento", "id_recebimento_natural", "data_recebimento", -F.col("valor_recebido")))
            .union(entries(payments, "pagamento", "id_pagamento_natural", "data_pagamento", F.col("valor_pago"))))


def partner_statement(entries: DataFrame) -> DataFrame:
    """The entries with ``saldo``, the partner's balance in that currency after each."""
    place = F.array_position(F.array(*[F.lit(o) for o in ORIGINS]), F.col("origem"))
    return running_total(entries, ["id_parceiro_natural", "codigo_iso"], "data", [place, "source_system", "id_lancamento"], "valor", "saldo")
