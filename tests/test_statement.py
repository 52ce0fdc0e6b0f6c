"""Running totals and account statements on made-up entries."""

import datetime as dt
import random
from decimal import Decimal

from caixaforte.functions import standardize_enum
from caixaforte.operators.running import running_total
from caixaforte.plans.statement import partner_entries, partner_statement
from pyspark.sql import functions as F


def test_running_total_equals_a_plain_loop(spark):
    draw = random.Random(1)
    rows = [(draw.choice("aaab"), dt.date(2024, 1, draw.randint(1, 9)), i, Decimal(draw.randint(-999, 999)) / 100) for i in range(300)]
    found = running_total(spark.createDataFrame(rows, "k string, d date, i int, v decimal(18,2)"), ["k"], "d", ["i"], "v", "t")
    totals = {"a": Decimal(0), "b": Decimal(0)}
    expected = {}
    for k, _, i, v in sorted(rows):
        totals[k] += v
        expected[i] = totals[k]
    assert {r.i: r.t for r in found.collect()} == expected


def test_statement_of_one_partner(spark):
    day = dt.date(2024, 5, 1)
    posted = spark.createDataFrame(
        [("p", "BRL", day, "s", "10", "RECEITA", Decimal("100.00"), "Pendente"), ("p", "BRL", day, "s", "9", "DESPESA", Decimal("30.00"), "Pago"),
         ("p", "BRL", day, "s", "8", "RECEITA", Decimal("7.00"), "Cancelado"), ("p", "USD", day, "s", "7", "RECEITA", Decimal("-5.00"), "Pago")],
        "id_parceiro_natural string, codigo_iso string, data_transacao date, source_system string, id_transacao_natural string, tipo_transacao string, "
        "valor_liquido decimal(18,2), status_pagamento string")
    settled = "id_parceiro_natural string, codigo_iso string, data_{0} date, source_system string, id_{0}_natural string, valor_{1} decimal(18,2)"
    received = spark.createDataFrame([("p", "BRL", day, "s", "1", Decimal("60.00"))], settled.format("recebimento", "recebido"))
    paid = spark.createDataFrame([("p", "BRL", dt.date(2024, 4, 30), "s", "1", Decimal("20.00"))], settled.format("pagamento", "pago"))
    rows = partner_statement(partner_entries(posted, received, paid)).orderBy("codigo_iso", "data").collect()
    found = {(r.codigo_iso, r.origem, r.id_lancamento): (str(r.valor), str(r.saldo)) for r in rows}
    assert found == {("BRL", "pagamento", "1"): ("20.00", "20.00"), ("BRL", "transacao", "10"): ("100.00", "120.00"), ("BRL", "transacao", "9"): ("-30.00", "90.00"),
                     ("BRL", "recebimento", "1"): ("-60.00", "30.00"), ("USD", "transacao", "7"): ("-5.00", "-5.00")}


def test_accents_that_follow_their_letter(spark):
    words = spark.createDataFrame([("estágio",), ("ESTÁGIO",), ("Estagio",)], "t string")
    assert {r[0] for r in words.select(standardize_enum(F.col("t"), "tipo_contrato")).collect()} == {"ESTÁGIO"}
