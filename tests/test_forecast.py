"""A cash forecast and a loss provision worked out by hand."""

import datetime as dt
from decimal import Decimal

from caixaforte.plans.forecast import cash_forecast
from caixaforte.plans.provision import credit_loss_provision


def test_weeks_and_overdue_items(spark):
    day = dt.date(2025, 6, 30)
    items = [("a", 0, "RECEITA", "10.00"), ("a", 1, "RECEITA", "1.00"), ("a", 7, "DESPESA", "4.00"), ("a", 8, "RECEITA", "2.00"), ("a", 91, "RECEITA", "5.00"),
             ("a", 92, "RECEITA", "6.00"), ("a", 900, "DESPESA", "1.00"), (None, -3, "DESPESA", "9.00")]
    items = spark.createDataFrame([(a, "BRL", day + dt.timedelta(n), kind, Decimal(v)) for a, n, kind, v in items],
                                  "id_area_natural string, codigo_iso string, vencimento date, tipo_transacao string, valor_aberto decimal(28,2)")
    balances = spark.createDataFrame([("a", "BRL", day, Decimal("100.00")), ("a", "BRL", dt.date(2025, 6, 29), Decimal("1.00")), ("b", "USD", day, Decimal("-3.00"))],
                                     "id_area_natural string, codigo_iso string, data date, saldo_final decimal(18,2)")
    rows = {(r.id_area_natural, r.semana): (str(r.inicio), float(r.entradas), float(r.saidas), float(r.saldo_previsto))
            for r in cash_forecast(items, balances, "2025-06-30").collect()}
    assert len(rows) == 45
    assert rows["a", 0] == ("None", 10.0, 0.0, 100.0)
    assert rows["a", 1] == ("2025-07-01", 1.0, 4.0, 97.0)
    assert rows["a", 2] == ("2025-07-08", 2.0, 0.0, 99.0)
    assert rows["a", 13] == ("2025-09-23", 5.0, 0.0, 104.0)
    assert rows["a", 14] == ("2025-09-30", 6.0, 1.0, 109.0)
    assert rows[None, 0] == ("None", 0.0, 9.0, 0.0) and rows[None, 14][3] == 0.0
    assert rows["b", 14][3] == -3.0


def test_loss_rates_and_provision(spark):
    """One rating with a loss, one without history, and partners without a rating."""
    def table(rows, schema):
        return spark.createDataFrame([tuple(Decimal(v) if isinstance(v, float) else dt.date.fromisoformat(v) if isinstance(v, str) and v[4:5] == "-" else v
                                            for v in r) for r in rows], schema)

    partners = table([("p", "A", 10, "2020-01-01", None, True), ("q", "B", 10, "2020-01-01", None, True), ("r", None, None, "2020-01-01", None, True)],
                     "id_parceiro_natural string, rating_credito string, prazo_medio int, vigencia_inicio date, vigencia_fim date, is_current boolean")
    schema = ("id_transacao_natural string, id_parceiro_natural string, data_transacao date, tipo_transacao string, status_pagamento string, "
              "valor_liquido decimal(18,2), taxa_cambio decimal(18,6)")
    tx = table([("1", "p", "2025-01-01", "RECEITA", "Pago", 100.0, 2.0), ("2", "p", "2025-01-01", "RECEITA", "Pago", 300.0, 1.0),
                ("3", "p", "2025-06-01", "RECEITA", "Pendente", 50.0, 1.0), ("4", "r", "2023-12-01", "RECEITA", "Pago", 7.0, 1.0),
                ("5", "p", "2025-01-01", "RECEITA", "Cancelado", 9.0, 1.0), ("6", "q", "2025-01-01", "RECEITA", "Pago", 9.0, None)], schema)
    receipts = table([("1", "2025-02-01", 60.0), ("1", "2025-06-01", 40.0), ("2", "2025-04-11", 300.0)],
                     "id_transacao_natural string, data_recebimento date, valor_recebido decimal(18,2)")
    still = table([("3", "p", "RECEITA", 50.0, 1.0), ("7", "q", "RECEITA", 10.0, 3.0), ("8", "q", "DESPESA", 10.0, 3.0), ("9", "r", "RECEITA", 1.0, 1.0)],
                  "id_transacao_natural string, id_parceiro_natural string, tipo_transacao string, valor_aberto decimal(28,2), taxa_cambio decimal(18,6)")
    found = {r.rating_credito: tuple(None if v is None else float(v) for v in r[1:])
             for r in credit_loss_provision(tx, receipts, still, partners, "2025-06-30").collect()}
    assert found == {"A": (500.0, 80.0, 0.16, 50.0, 8.0), "B": (0.0, 0.0, None, 30.0, None), None: (0.0, 0.0, None, 1.0, None)}
