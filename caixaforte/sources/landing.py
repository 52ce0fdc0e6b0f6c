"""Landing of raw deliveries, each row once.

A delivery may repeat what landed before, whole or in part. Copies of a row
carry its ingestion id and time, so only the landing dates that a delivery
holds are searched for its ids. Every delivery is written apart and becomes
visible at once with its commit; landed files are never touched again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixaforte.plans.nightly import Batch
from caixaforte.plans.stored import StoredLayer
from caixaforte.sources.layers import write_layer


def landed(layer: StoredLayer, table: str) -> DataFrame | None:
    """All landed rows of a raw table, with ``data_ingestao`` (a partition) and the number of the delivery, ``entrega``."""
    if not layer.loads:
        return None
    folders = [f"{layer.path}/{table}/carga={load['pasta']}" for load in layer.loads]
    rows = layer.spark.read.option("basePath", f"{layer.path}/{table}").parquet(*folders)
    return rows.withColumn("entrega", F.split("carga", "-")[0].cast("int")).drop("carga").withColumn("data_ingestao", F.col("data_ingestao").cast("date"))


def land_delivery(spark: SparkSession, tables: Mapping[str, DataFrame], path: str, batch: Batch) -> StoredLayer:
    """Append the rows of a delivery (raw table name to rows, values as
    received) whose ingestion id the table doesn't hold yet. Every delivery
    must hold the same tables."""
    layer = StoredLayer(spark, path)
    name = f"{len(layer.loads) + 1:08d}-{uuid.uuid4().hex}"

    def land(table: str) -> None:
        rows = tables[table].withColumn("data_ingestao", F.to_date("ingestion_ts")).dropDuplicates(["data_ingestao", "ingestion_id"])
        before = landed(layer, table)
        if before is not None:
            days = rows.agg(F.min("data_ingestao"), F.max("data_ingestao")).first()
            before = before.where(F.col("data_ingestao").between(*days)).select("data_ingestao", "ingestion_id")
            rows = rows.join(before, ["data_ingestao", "ingestion_id"], "left_anti")
        write_layer(rows, f"{layer.path}/{table}/carga={name}", partition_by=["data_ingestao"])

    # tables are independent, and most of the time goes into writing many small files
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(land, tables))
    layer.commit(name, batch)
    return layer
