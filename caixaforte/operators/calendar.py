"""Calendar dimension: one row per day with Portuguese names and ISO weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixaforte.functions import fold_text
from caixaforte.specs import MONTH_NAMES, WEEKDAY_NAMES


def build_calendar(spark: SparkSession, start: str, end: str, holidays: DataFrame | None = None) -> DataFrame:
    """Days from ``start`` to ``end``, both included.

    Monday is weekday 1; semana_ano is the ISO-8601 week while ano stays the
    calendar year (2021-01-01 is week 53 of ano 2021); tempo_sk is yyyyMMdd.
    eh_feriado is true on national holidays of ``holidays``.
    """
    d0 = dt.date.fromisoformat(start)
    n = (dt.date.fromisoformat(end) - d0).days + 1
    days = spark.range(n).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("data"))
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    weekdays = F.array(*[F.lit(w) for w in WEEKDAY_NAMES])
    cal = days.select(
        (F.year("data") * 10000 + F.month("data") * 100 + F.dayofmonth("data")).cast("bigint").alias("tempo_sk"),
        "data",
        F.year("data").alias("ano"),
        F.when(F.month("data") <= 6, 1).otherwise(2).alias("semestre"),
        F.quarter("data").alias("trimestre"),
        F.month("data").alias("mes"),
        F.element_at(months, F.month("data")).alias("nome_mes"),
        F.dayofmonth("data").alias("dia"),
        (F.weekday("data") + 1).alias("dia_semana"),
        F.element_at(weekdays, F.weekday("data") + 1).alias("nome_dia_semana"),
        F.weekofyear("data").alias("semana_ano"))
    return mark_holidays(cal, holidays)


def mark_holidays(calendar: DataFrame, holidays: DataFrame | None) -> DataFrame:
    """Set eh_feriado from national holiday rows; repeated rows count once."""
    if holidays is None:
        return calendar.withColumn("eh_feriado", F.lit(False))
    national = holidays.filter(fold_text(F.col("abrangencia")) == "NACIONAL") \
        .select(F.col("data_feriado").alias("data")).distinct().withColumn("_h", F.lit(True))
    return calendar.join(F.broadcast(national), "data", "left") \
        .withColumn("eh_feriado", F.coalesce(F.col("_h"), F.lit(False))).drop("_h") \
        .select(*calendar.columns, "eh_feriado")


def calendar_range_violations(calendar: DataFrame) -> DataFrame:
    """Calendar rows whose numbers leave their declared ranges."""
    bad = ~F.col("semestre").between(1, 2) | ~F.col("trimestre").between(1, 4) | ~F.col("mes").between(1, 12) \
        | ~F.col("dia").between(1, 31) | ~F.col("dia_semana").between(1, 7) | ~F.col("semana_ano").between(1, 53)
    return calendar.filter(bad)
