"""CSV files that give back exactly what was written.

An empty text is written as ``""`` and a null as nothing at all; quotes are
doubled, as spreadsheets expect. Spark's reader takes both for null unless the
null mark differs from the empty text, so each read invents a mark of its own,
which no field can hold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMAT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
          "dateFormat": "yyyy-MM-dd"}


def write_csv(df: DataFrame, path: str, partition_by: str) -> None:
    """Write ``df`` to the new folder ``path``, apart by a column that is not among the files' own."""
    df.hint("rebalance", partition_by).write.partitionBy(partition_by).options(**FORMAT, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of ``write_csv``; fields that don't fit ``schema`` raise an error."""
    return spark.read.schema(schema).options(**FORMAT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex, emptyValue="").csv(path).select(*schema.names)
