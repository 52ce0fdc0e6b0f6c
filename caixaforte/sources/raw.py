"""Reading the landed raw tables and feeds of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RawTables:
    """Raw tables and feeds stored as ``{root}/{name}.parquet``.

    ``landed_before`` restricts every ``raw_*`` table to rows whose
    ``ingestion_ts`` is earlier (the state of the warehouse at that time);
    the filter is pushed into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str, landed_before: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed_before = landed_before

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        if self.landed_before and name.startswith("raw_"):
            df = df.filter(F.col("ingestion_ts") < F.lit(self.landed_before).cast("timestamp_ntz"))
        return df

    def distinct_rows(self, name: str) -> DataFrame:
        """One row per ``ingestion_id``: rows equal in it are copies."""
        return self.table(name).dropDuplicates(["ingestion_id"])
