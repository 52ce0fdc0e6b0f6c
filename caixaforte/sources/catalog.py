"""Catalog: the three layer namespaces, their tables and comments.

Parquet tables in Spark's catalog do not enforce keys or CHECK rules (the
operators in ``caixaforte.operators.quality`` do); the catalog holds
names, types, locations and comments. The session catalog may live in
memory, so ``create_layers`` is repeatable and re-registers existing
locations in each new session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caixaforte.specs import LAYER_COMMENTS, LAYERS


def _q(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _with_comments(cols: str, comments: dict[str, str]) -> str:
    out = []
    for col in cols.split(", "):
        name = col.split(" ")[0]
        out.append(f"{col} COMMENT '{_q(comments[name])}'" if name in comments else col)
    return ", ".join(out)


def create_layers(spark: SparkSession, root: str, prefix: str = "", comments: dict[str, str] | None = None) -> list[str]:
    """Create the three namespaces and every declared table under ``root``
    (``CREATE ... IF NOT EXISTS``, so a rerun changes nothing), with table
    comments and the given column comments. Returns the qualified names."""
    names = []
    for layer, tables in LAYERS.items():
        db = prefix + layer
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} COMMENT '{_q(LAYER_COMMENTS[layer])}' "
                  f"LOCATION '{root}/{layer}'")
        for table, (comment, cols) in tables.items():
            spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{table} ({_with_comments(cols, comments or {})}) USING parquet "
                      f"LOCATION '{root}/{layer}/{table}' COMMENT '{_q(comment)}'")
            names.append(f"{db}.{table}")
    return names


def set_column_comments(spark: SparkSession, table: str, comments: dict[str, str]) -> None:
    for col, text in comments.items():
        spark.sql(f"ALTER TABLE {table} ALTER COLUMN {col} COMMENT '{_q(text)}'")


def data_dictionary(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Schema, table and column comments of the warehouse as one table
    (catalog metadata: bounded by the number of declared columns)."""
    rows = []
    for layer in LAYERS:
        db = prefix + layer
        db_comment = spark.catalog.getDatabase(db).description
        for t in spark.catalog.listTables(db):
            table_comment = t.description
            for c in spark.catalog.listColumns(f"{db}.{t.name}"):
                rows.append((layer, db_comment, t.name, table_comment, c.name, c.dataType, c.nullable,
                             c.description))
    schema = ("camada string, comentario_camada string, tabela string, comentario_tabela string, coluna string, "
              "tipo string, anulavel boolean, comentario_coluna string")
    return spark.createDataFrame(rows, schema)
