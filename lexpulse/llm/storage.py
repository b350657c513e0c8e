"""Intermediate tables kept in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lexpulse.sources.session import shared_dir


def stored(df: DataFrame, name: str, folders: str | None = None, codec: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    The result has no lineage, so a lost executor costs the later steps only
    their own tasks, and every later read skips the columns it does not need.
    With ``folders``, each value of that column has its own folder, and reads
    that ask for one value skip the others.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", codec).parquet(path, partitionBy=folders)
    return df.sparkSession.read.schema(df.schema).parquet(path)
