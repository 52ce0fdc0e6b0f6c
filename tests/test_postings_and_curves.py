"""Collection curves, posting details and CSV files, on made-up rows."""

import datetime as dt
from decimal import Decimal

from caixaforte.plans.collections import collection_curves
from caixaforte.plans.postings import complete_postings
from caixaforte.sources.csv import read_csv, write_csv
from pyspark.sql import functions as F

DAY = dt.date


def test_curves_leave_out_incomplete_points(spark):
    tx = spark.createDataFrame(
        [("s", "1", "p", "BRL", DAY(2024, 1, 10), Decimal(100), "RECEITA", "Pago"), ("s", "2", "p", "BRL", DAY(2024, 1, 31), Decimal(300), "RECEITA", "Pendente"),
         ("s", "3", "p", "BRL", DAY(2024, 1, 5), Decimal(50), "RECEITA", "Cancelado"), ("s", "4", "q", "BRL", DAY(2024, 1, 5), Decimal(10), "RECEITA", "Pago")],
        "source_system string, id_transacao_natural string, id_parceiro_natural string, codigo_iso string, data_transacao date, valor_liquido decimal(18,2), "
        "tipo_transacao string, status_pagamento string")
    partners = spark.createDataFrame([("p", "A", DAY(2024, 1, 20), DAY(2024, 2, 1)), ("p", "B", DAY(2024, 2, 1), None), ("q", None, DAY(2020, 1, 1), None)],
                                     "id_parceiro_natural string, rating_credito string, vigencia_inicio date, vigencia_fim date")
    receipts = spark.createDataFrame([("s", "1", DAY(2024, 1, 9), Decimal(40)), ("s", "1", DAY(2024, 2, 9), Decimal(60)), ("s", "1", DAY(2024, 3, 1), Decimal(5))],
                                     "source_system_pai string, id_transacao_natural string, data_recebimento date, valor_recebido decimal(18,2)")
    found = {(r.rating_credito, r.dias): (r.n, int(r.emitido), int(r.recebido), r.fracao) for r in collection_curves(tx, receipts, partners).collect()}
    # receipts are known until 1 March: 30 days after 31 January, not 60
    assert found == {("A", 0): (2, 400, 40, 0.1), ("A", 30): (2, 400, 100, 0.25), (None, 0): (1, 10, 0, 0.0), (None, 30): (1, 10, 0, 0.0)}


def test_details_of_postings(spark):
    tx = spark.createDataFrame([(str(i), d, -1, None) for i, d in enumerate([DAY(2024, 1, 1), DAY(2024, 6, 1), DAY(2024, 6, 2), DAY(2024, 6, 2), DAY(2024, 6, 2)])],
                               "id_transacao_natural string, data_transacao date, funcionario_sk long, numero_documento string")
    at = lambda h: dt.datetime(2024, 1, 1, h)
    documents = spark.createDataFrame([(0, 7, " NF  1 ", at(1)), (1, 8, "old", at(1)), (1, 7, "", at(2)), (2, 7, "NF 2", at(1)), (3, 9, "NF 3", at(1)), (4, 8, None, at(1))],
                                      "id_transacao_raw long, id_funcionario_raw long, numero_documento string, registrado_em timestamp_ntz")
    notices = spark.createDataFrame([(7, DAY(2023, 1, 1), at(1)), (7, DAY(2024, 6, 1), at(2)), (8, DAY(2024, 2, 1), at(1)), (8, None, at(2))],
                                    "id_funcionario_raw long, data_demissao date, registrado_em timestamp_ntz")
    employees = spark.createDataFrame([("7", 1, DAY(2024, 2, 1), DAY(2024, 6, 2), False, DAY(2020, 1, 1)), ("7", 2, DAY(2024, 6, 2), None, True, DAY(2020, 1, 1)),
                                       ("8", 3, DAY(2024, 1, 1), None, True, DAY(2020, 1, 1))],
                                      "id_funcionario_natural string, funcionario_sk long, vigencia_inicio date, vigencia_fim date, is_current boolean, data_admissao date")
    found = complete_postings(tx, documents, notices, employees).orderBy("id_transacao_natural").collect()
    assert [(r.funcionario_sk, r.status_funcionario, r.numero_documento) for r in found] == [
        (1, "ATIVO", "NF 1"), (1, "ATIVO", None), (2, "INATIVO", "NF 2"), (-1, "INATIVO", "NF 3"), (3, "ATIVO", None)]
    assert [r.data_demissao for r in found] == [DAY(2024, 6, 1)] * 3 + [None] * 2


def test_csv_gives_back_every_text(spark, tmp_path):
    texts = [None, "", " ", " a ", 'say "hi"', '"', '""', "a,b", "a\\", "\\\"", "\\N", "null", "one\ntwo", "one\r\ntwo", "one\rtwo", "\n", "ação", "#x", "\t", "a\\,b"]
    rows = [(i, t, t, Decimal("0.100000"), DAY(2024, 1, 1), "2024-01") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, a string, b string, v decimal(18,6), d date, mes string")
    write_csv(df, str(tmp_path / "csv"), "mes")
    back = read_csv(spark, str(tmp_path / "csv"), df.drop("mes").schema)
    assert {r.i: (r.a, r.b, r.v, r.d) for r in back.collect()} == {r[0]: r[1:5] for r in rows}
    assert back.where(F.col("a").isNull()).count() == 1
