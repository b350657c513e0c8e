"""Load CSV exports of the source tables into stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lexpulse.sources.readers import read_table
from lexpulse.sources.schemas import TABLE_SCHEMAS
from lexpulse.sources.store import TableStore, new_version


def column_report(name: str, table: DataFrame) -> DataFrame:
    """Per column of a table: rows, nulls, distinct values and, for text, characters in all."""
    spark = table.sparkSession
    kinds = [(name, f.name, isinstance(f.dataType, StringType)) for f in table.schema.fields]
    columns = spark.createDataFrame(kinds, "table_name string, column_name string, is_text boolean")
    # Equal values are counted within tasks first, so a value that fills a column is no hot spot.
    cells = table.select(*(F.col(c).cast("string").alias(c) for c in table.columns))
    values = cells.unpivot([], table.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    sums = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct"),
        F.sum(F.length("value") * F.col("n")).alias("characters"),
    )
    count = lambda column: F.coalesce(F.col(column), F.lit(0).cast("bigint"))
    return columns.join(sums, "column_name", "left").select(
        "table_name",
        "column_name",
        count("rows").alias("row_count"),
        count("nulls").alias("null_count"),
        count("distinct").alias("distinct_count"),
        F.when(F.col("is_text"), count("characters")).alias("character_count"),
    )


def import_csv(spark: SparkSession, csv_dir: str, store_root: str) -> DataFrame:
    """Store the four tables of ``csv_dir`` (``<table>.csv``, each a file or a folder) and report every column.

    Values are matched by header name. A missing column or a value of the wrong type
    fails the load and leaves the tables stored before as they are.
    """
    store, version = TableStore(spark, store_root), new_version()
    store.write({name: read_table(spark, csv_dir, name, fmt="csv") for name in TABLE_SCHEMAS}, version)
    return reduce(DataFrame.unionByName, [column_report(name, store.read(name, version)) for name in TABLE_SCHEMAS])
