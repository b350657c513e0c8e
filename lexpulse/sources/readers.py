"""Readers for the raw tables (Parquet by default, headed CSV as an alternative)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lexpulse.sources.schemas import TABLE_SCHEMAS
from lexpulse.sources.session import pin_utc


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read ``<data_dir>/<name>.<fmt>`` with an explicit schema.

    For CSV the file must have a header; an empty field reads as null.
    """
    pin_utc(spark)
    schema = schema or TABLE_SCHEMAS[name]
    reader = spark.read.schema(schema)
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return load_csv(spark, path, schema)
    return reader.format(fmt).load(path)


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV files with the columns and types of ``schema``, matched by name; empty fields are null.

    Columns may come in any order and others are ignored. Quoted values may hold line
    breaks, so a file is read by one task: export large tables as many files. Raises if a
    column is missing, if files differ in their headers, or if a value has the wrong type.
    """
    pin_utc(spark)
    reader = spark.read.options(header=True, multiLine=True, escape='"', enforceSchema=False, mode="FAILFAST")
    header = reader.csv(path).columns
    if missing := [name for name in schema.fieldNames() if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    kinds = {f.name: f.dataType for f in schema.fields}
    found = StructType([StructField(name, kinds.get(name, StringType()), True) for name in header])
    text = {name for name, kind in kinds.items() if isinstance(kind, StringType)}
    columns = [F.nullif(F.col(name), F.lit("")).alias(name) if name in text else F.col(name) for name in schema.fieldNames()]
    return reader.schema(found).csv(path).select(*columns)


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs, exactly as delivered."""

    events: DataFrame
    feedback: DataFrame
    users: DataFrame
    workspaces: DataFrame


def load_raw(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> RawTables:
    """Load answer_events, answer_feedback, workspace_users and workspaces from one folder."""
    return RawTables(
        events=read_table(spark, data_dir, "answer_events", fmt=fmt),
        feedback=read_table(spark, data_dir, "answer_feedback", fmt=fmt),
        users=read_table(spark, data_dir, "workspace_users", fmt=fmt),
        workspaces=read_table(spark, data_dir, "workspaces", fmt=fmt),
    )
