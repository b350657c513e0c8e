"""Session settings the computations rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Dates and weeks are UTC calendar days; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, stream progress and lineage cuts go here, never to a
    machine-local folder. Raises if the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stored tables and checkpoints"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")
