"""Column functions on hand-made values, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from caixaforte import functions as fx


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_parse_money(spark):
    values = ["1.234,56", "R$ 10,00", "1234.5", "1.234", "abc", "12345678901234567.00", " \t 1234.56\t",
              "-1.234,56", "R$ -999,99", "1234,5", "1.234.567,89", "12.34.56", "", None, "--", "9999999999999999.99",
              "100", " 1234.56 "]
    got = one_col(spark, values, fx.parse_money)
    assert got == [Decimal("1234.56"), Decimal("10.00"), Decimal("1234.50"), None, None, None, Decimal("1234.56"),
                   Decimal("-1234.56"), Decimal("-999.99"), Decimal("1234.50"), Decimal("1234567.89"), None, None,
                   None, None, Decimal("9999999999999999.99"), Decimal("100.00"), Decimal("1234.56")]


def test_parse_date(spark):
    values = ["2024-02-29", "1/2/2025", "31/02/2025", "2025", "  2024-03-01 ", "2023-05-06 10:11:12",
              "2023-05-06T10:11:12", "31/04/2024", "30/02/2023", "2024/01/01", "", None, "01/12/2024"]
    got = one_col(spark, values, fx.parse_date)
    assert got == [dt.date(2024, 2, 29), dt.date(2025, 2, 1), None, None, dt.date(2024, 3, 1),
                   dt.date(2023, 5, 6), dt.date(2023, 5, 6), None, None, None, None, None, dt.date(2024, 12, 1)]


def test_standardize_enum(spark):
    assert one_col(spark, [" estagio ", "CLT", "pj", "outro", None], lambda c: fx.standardize_enum(c, "tipo_contrato")) \
        == ["ESTÁGIO", "CLT", "PJ", None, None]
    assert one_col(spark, ["PAGO", " Pendente  ", "cancelado", "OUTRO"],
                   lambda c: fx.standardize_enum(c, "status_pagamento")) == ["Pago", "Pendente", "Cancelado", None]
    assert one_col(spark, ["lancado", "LANÇADO", "apurado"], lambda c: fx.standardize_enum(c, "status_contabil")) \
        == ["Lançado", "Lançado", "Apurado"]


def test_clean_description(spark):
    # made-up descriptions with control, zero-width and no-break characters
    values = ["a\tb\r\nc", "  ", None, "x​y", "pré venda  ok", "\u0007bell", "Ação – 100%"]
    assert one_col(spark, values, fx.clean_description) == ["a b c", "", "", "x y", "pré venda ok", "bell",
                                                            "Ação – 100%"]


def test_normalize_document(spark):
    # made-up tax ids
    values = ["123.456.789-09", "12.345.678/0001-95", "ISENTO", "1234567890", None, " 12345678909 "]
    docs = one_col(spark, values, lambda c: fx.normalize_document(c)[0])
    kinds = one_col(spark, values, lambda c: fx.normalize_document(c)[1])
    assert docs == ["12345678909", "12345678000195", None, None, None, "12345678909"]
    assert kinds == ["CPF", "CNPJ", None, None, None, "CPF"]


def test_split_contact(spark):
    # invented contacts
    values = ["Tel: (12) 96515-9571 / E-mail: Jatoba77@Parceiro.example", "a.b@x.example | (22) 93785-5217",
              "(17) 94581-8559", "only text", None, "x@y.example 123"]
    emails = one_col(spark, values, lambda c: fx.split_contact(c)[0])
    phones = one_col(spark, values, lambda c: fx.split_contact(c)[1])
    assert emails == ["jatoba77@parceiro.example", "a.b@x.example", None, None, None, "x@y.example"]
    assert phones == ["12965159571", "22937855217", "17945818559", None, None, None]


def test_split_address(spark):
    values = ["Alameda Norte, 1142 - Campinas/SP - Brasil", "Rua A - São Paulo/sp - Brasil ", "Rua B - Brasil",
              "Rua C - Cidade/XYZ - Brasil", None, "Rua - X - Mossoró/RN - Brasil"]
    got = [tuple(r) for r in spark.createDataFrame([(v,) for v in values], "v string")
           .select(*fx.split_address(F.col("v"))).collect()]
    assert got == [("Campinas", "SP", "Brasil"), ("São Paulo", "SP", "Brasil"), (None, None, None),
                   (None, None, None), (None, None, None), ("Mossoró", "RN", "Brasil")]


def test_natural_key(spark):
    assert one_col(spark, ["  12 ", "007", "", None, "A1"], fx.natural_key) == ["12", "007", None, None, "A1"]
    assert one_col(spark, [12, None], fx.natural_key, "bigint") == ["12", None]


def test_account_levels(spark):
    df = spark.createDataFrame([("4.1.02",), (" 2.3.01 ",), ("4.1",), ("x",), (None,), ("6.1.01",)], "v string")
    got = [tuple(r) for r in df.select(*fx.account_levels(F.col("v"))).collect()]
    assert got == [("4", "4.1", "4.1.02", "RECEITA"), ("2", "2.3", "2.3.01", "DESPESA"), (None,) * 4, (None,) * 4,
                   (None,) * 4, ("6", "6.1", "6.1.01", None)]


def test_hashes(spark):
    df = spark.createDataFrame([("Tesouraria", "TES", None), ("Tesouraria", "TES", ""), ("Tesouraria", "TES", "null"),
                                ("Tesouraria", None, None)], "n string, c string, g string")
    rows = df.select(fx.legacy_hash(F.col("n"), F.col("c")).alias("h"),
                     fx.tracked_fingerprint(F.col("n"), F.col("c"), F.col("g")).alias("t")).collect()
    import hashlib
    assert rows[0]["h"] == hashlib.md5("TesourariaTES".encode()).hexdigest()
    assert rows[3]["h"] is None
    assert len({r["t"] for r in rows}) == 4


def test_pseudonymize(spark):
    import hashlib
    got = one_col(spark, ["Ana", None], lambda c: fx.pseudonymize(c, "sal"))
    assert got == [hashlib.sha256("salAna".encode()).hexdigest(), None]


def test_parsing_cleans_a_text_few_times(spark):
    df = spark.createDataFrame([("x",)], "v string")
    for parsed, most in ((fx.parse_money(F.col("v")), 6), (fx.parse_date(F.col("v")), 3), (fx.standardize_enum(F.col("v"), "status_pagamento"), 2)):
        plan = df.select(parsed.alias("o"))._jdf.queryExecution().analyzed().toString().lower()
        assert plan.count("regexp_") + plan.count("rlike") <= most


def test_amounts_at_the_digit_limit(spark):
    texts = ["1234567890123456", "12345678901234567", "1.234.567.890.123.456,78", "12.345.678.901.234.567,8", "00000000000000001,5"]
    assert one_col(spark, texts, fx.parse_money) == [Decimal("1234567890123456.00"), None, Decimal("1234567890123456.78"), None, None]
