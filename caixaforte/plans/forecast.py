"""Cash forecasts from balances and open items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["id_area_natural", "codigo_iso"]
LATER = 14  # the week that takes all items due after thirteen weeks


def cash_forecast(items: DataFrame, balances: DataFrame, day: str) -> DataFrame:
    """Expected balance at the end of each week after ``day``, per area and currency.

    ``items`` are the open items of that day with their due date
    (``vencimento``), ``balances`` the daily balances. Overdue items stand in
    week 0 and never enter the balance: when they will be paid is unknown."""
    today = F.lit(day).cast("date")
    week = F.greatest(F.lit(0), F.least(F.lit(LATER), F.ceil(F.datediff("vencimento", today) / 7))).cast("int")
    amount = lambda kind: F.coalesce(F.sum(F.when(F.col("tipo_transacao") == kind, F.col("valor_aberto"))), F.lit(0)).cast("decimal(28,2)")
    due = items.groupBy(*SERIES, week.alias("semana")).agg(amount("RECEITA").alias("entradas"), amount("DESPESA").alias("saidas"))
    start = balances.where(F.col("data") == today).select(*SERIES, "saldo_final")
    # rows of a series are its weeks, so a series never has more than fifteen
    series = due.select(*SERIES).union(start.select(*SERIES)).distinct()
    grid = series.select(*SERIES, F.explode(F.sequence(F.lit(0), F.lit(LATER))).alias("semana"))
    same = lambda left, right, names: [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in names]
    rows = grid.alias("g").join(due.alias("d"), same("g", "d", [*SERIES, "semana"]), "left").join(start.alias("s"), same("g", "s", SERIES), "left")
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)")
    rows = rows.select(*[F.col(f"g.{c}") for c in [*SERIES, "semana"]], money("entradas").alias("entradas"), money("saidas").alias("saidas"), money("saldo_final").alias("saldo"))
    until = Window.partitionBy(*SERIES).orderBy("semana")
    flow = F.sum(F.when(F.col("semana") > 0, F.col("entradas") - F.col("saidas")).otherwise(0)).over(until)
    begins = F.when(F.col("semana") > 0, F.date_add(today, F.col("semana") * 7 - 6))
    return rows.select(*SERIES, "semana", begins.alias("inicio"), "entradas", "saidas", (F.col("saldo") + flow).cast("decimal(28,2)").alias("saldo_previsto"))
