"""As-of and current lookups, exchange rates and department resolution."""

import datetime as dt
from decimal import Decimal

from caixaforte.operators.lookups import (
    attach_fx_rate, daily_rates, lookup_current_key, lookup_key_as_of, resolve_department,
)

D = dt.date.fromisoformat


def dim(spark):
    rows = [("7", "Ana", D("2024-01-01"), D("2024-03-01"), False),
            ("7", "Bia", D("2024-03-01"), None, True),
            ("8", "Caio", D("2024-02-01"), None, True)]
    return spark.createDataFrame(rows, "id string, gestor string, vigencia_inicio date, vigencia_fim date, "
                                       "is_current boolean")


def test_as_of_rules(spark):
    facts = spark.createDataFrame([("a", "7", D("2024-03-01")), ("b", "7", D("2023-06-01")), ("c", "7", D("2024-02-29")),
                                   ("d", "9", D("2024-02-01")), ("e", "7", None), ("f", None, D("2024-05-01"))],
                                  "t string, k string, d date")
    out = {r.t: (r.gestor, r.ok) for r in
           lookup_key_as_of(facts, "k", "d", dim(spark), "id", ["gestor"], found="ok").collect()}
    assert out == {"a": ("Bia", True), "b": ("Ana", True), "c": ("Ana", True), "d": (None, False),
                   "e": (None, False), "f": (None, False)}
    keep = {r.t: r.ok for r in lookup_key_as_of(facts, "k", "d", dim(spark), "id", ["gestor"], found="ok",
                                                keep_unmatched_day=True).collect()}
    assert keep["e"] is True and keep["d"] is False
    assert lookup_key_as_of(facts, "k", "d", dim(spark), "id", ["gestor"]).count() == facts.count()


def test_current_key(spark):
    facts = spark.createDataFrame([("a", "7"), ("b", "9")], "t string, k string")
    out = {r.t: r.gestor for r in lookup_current_key(facts, "k", dim(spark), "id", ["gestor"]).collect()}
    assert out == {"a": "Bia", "b": None}


def test_fx_rate_as_of(spark):
    quotes = spark.createDataFrame([
        ("USD", D("2024-01-05"), Decimal("4.900000"), dt.datetime(2024, 1, 5, 18)),   # Friday
        ("USD", D("2024-01-05"), Decimal("4.950000"), dt.datetime(2024, 1, 6, 9)),    # restated later
        (" usd", D("2024-01-08"), Decimal("5.000000"), dt.datetime(2024, 1, 8, 18)),
        ("EUR", D("2024-01-08"), Decimal("5.400000"), dt.datetime(2024, 1, 8, 18))],
        "codigo_iso string, data_cotacao date, taxa_brl decimal(18,6), publicado_em timestamp_ntz")
    tx = spark.createDataFrame([("sat", "USD", D("2024-01-06")), ("mon", "USD", D("2024-01-08")),
                                ("late", "USD", D("2024-03-01")), ("early", "USD", D("2024-01-01")),
                                ("brl", "BRL", D("2024-01-06")), ("unk", "XXX", D("2024-01-06")),
                                ("eur", "EUR", D("2024-01-07"))],
                               "t string, codigo_iso string, data_transacao date")
    out = {r.t: (r.data_cotacao, r.taxa_cambio) for r in attach_fx_rate(tx, daily_rates(quotes)).collect()}
    assert out == {"sat": (D("2024-01-05"), Decimal("4.950000")), "mon": (D("2024-01-08"), Decimal("5.000000")),
                   "late": (D("2024-01-08"), Decimal("5.000000")), "early": (None, None),
                   "brl": (None, Decimal("1.000000")), "unk": (None, None), "eur": (None, None)}


def test_resolve_department(spark):
    areas = spark.createDataFrame([("1", "TES", "Tesouraria"), ("2", "FIN", "Finanças"), ("3", "FIS", "Finanças"),
                                   ("4", "fin2", "Crédito")], "id_area_natural string, codigo_area string, nome_area string")
    emp = spark.createDataFrame([("a", " tes "), ("b", "tesouraria"), ("c", "FINANCAS"), ("d", "Extinto"), ("e", None),
                                 ("f", "credito")], "i string, departamento string")
    out = {r.i: (r.area_natural, r.metodo) for r in resolve_department(emp, "departamento", areas).collect()}
    assert out == {"a": ("1", "codigo"), "b": ("1", "nome"), "c": (None, "ambiguo"), "d": (None, "nenhum"),
                   "e": (None, "nenhum"), "f": ("4", "nome")}
