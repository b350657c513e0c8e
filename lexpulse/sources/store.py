"""Versioned stored tables under a root folder.

Tables are written to fresh version folders ``<root>/<table>/v=<version>``. Only when
all tables of a version are complete does one file in the commit log ``<root>/_commits``
name them. Readers open the newest committed version, so a job stopped mid-write leaves
them the previous version of every table, never a mixture, and a rerun of the same
version rewrites the same folders. Old versions are kept; removing them is a retention
decision for the operator.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from lexpulse.sources.session import shared_dir

COMMIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("version", StringType(), False),
        StructField("committed_at", TimestampType(), True),
        StructField("schema_json", StringType(), True),
    ]
)

#: Codec of all stored tables: about a quarter smaller than Spark's default.
CODEC = "zstd"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result as Parquet under the shared folder and read it back.

    The result has no lineage, so a lost executor costs later steps only their own tasks,
    and each later read takes only the columns it needs.
    """
    path = f"{shared_dir(df.sparkSession)}/lexpulse-store/_intermediate/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version() -> str:
    """A version id that sorts by creation time and is unique across writers."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Stored tables whose versions become current together, by one commit record."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/_commits"

    def _path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def write(
        self, tables: Mapping[str, DataFrame], version: str, partition_by: Mapping[str, Sequence[str]] | None = None
    ) -> None:
        """Write all ``tables`` as ``version``, then make them current in one step.

        ``partition_by`` names the folder columns of a table. Its rows are not moved for
        them: each task writes one file to every folder that it has rows for.
        """
        for name, df in tables.items():
            self.put(name, df, version, (partition_by or {}).get(name, ()))
        self.commit({name: df.schema for name, df in tables.items()}, version)

    def put(self, name: str, df: DataFrame, version: str, folders: Sequence[str] = ()) -> DataFrame:
        """Write one table of ``version`` and read it back; others see it only after ``commit``."""
        path = self._path(name, version)
        df.write.mode("overwrite").option("compression", CODEC).parquet(path, partitionBy=list(folders) or None)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def commit(self, schemas: Mapping[str, StructType], version: str) -> None:
        """Make the tables of ``version`` that were ``put`` current in one step."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        records = [(name, version, now, schema.json()) for name, schema in schemas.items()]
        self.spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self._log)

    def _commit(self, name: str, version: str | None):
        """The commit record of a table's version (the newest when version is None), or None."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(self._log)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        log = log.filter(F.col("table_name") == name)
        if version is not None:
            log = log.filter(F.col("version") == version)
        return log.orderBy(F.col("version").desc()).limit(1).first()

    def latest_version(self, name: str) -> str | None:
        """Newest committed version of a table, or None when it was never committed."""
        record = self._commit(name, None)
        return record["version"] if record else None

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The newest committed version of a table (or a named version), with its written schema."""
        record = self._commit(name, version)
        if record is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        schema = StructType.fromJson(json.loads(record["schema_json"]))
        df = self.spark.read.schema(schema).parquet(self._path(name, record["version"]))
        return df.select(*schema.fieldNames())
