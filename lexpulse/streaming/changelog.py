"""Append-only change logs written one micro-batch per folder.

A batch writes ``<root>/batch_id=<n>`` with overwrite, so replaying a batch
after a restart rewrites the same folder instead of adding rows twice.
Readers fold the whole log with an order-independent aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_batch(df: DataFrame, root: str, batch_id: int | str) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_log(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every row of the log (without the batch id); empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def folded(spark: SparkSession, root: str, schema: StructType, key: str) -> DataFrame:
    """(key, kept) with the winner of all logged winners per key."""
    return read_log(spark, root, schema).groupBy(key).agg(F.min("kept").alias("kept"))
