"""Alerts on a feed that goes quiet, from event-time windows over the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexpulse.sources.schemas import RAW_EVENTS
from lexpulse.streaming.jobs import raw_stream

#: A day is quiet with less than this share of what is usual for its weekday.
QUIET_SHARE = 0.5
USUAL_DAYS = (7, 14, 21, 28)
_COUNTS = "day date, received bigint"


def count_arrivals(spark: SparkSession, source: str, store_root: str, lateness: str = "1 hour", schema: StructType = RAW_EVENTS) -> None:
    """Count what arrives per day of arrival, and store a day once its window is closed.

    A day closes when the newest arrival is more than ``lateness`` past its end; state holds open days only. A restarted job
    goes on after its last complete batch.
    """
    days = raw_stream(spark, source, schema).select("ingested_at").withWatermark("ingested_at", lateness)
    counts = days.groupBy(F.window("ingested_at", "1 day").alias("w")).agg(F.count("*").alias("received"))
    query = (
        counts.select(F.to_date("w.start").alias("day"), "received")
        .writeStream.format("parquet")
        .option("path", f"{store_root}/daily_arrivals")
        .option("checkpointLocation", f"{store_root}/_progress/daily_arrivals")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def volume_alerts(counts: DataFrame, quiet_share: float = QUIET_SHARE) -> DataFrame:
    """Closed days with far fewer arrivals than is usual for their weekday: what came and what was usual.

    Usual is the mean of the same weekday in the four weeks before, as far as there are any. Days on which nothing
    arrived have no window, so they are filled in with 0. The first seven days are never alerts.
    """
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
    every = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(counts, "day", "left").fillna(0, ["received"])
    # One row a day.
    before = F.array_compact(F.array(*(F.lag("received", days).over(Window.orderBy("day")) for days in USUAL_DAYS)))
    usual = every.withColumn("before", before).withColumn("usual", F.expr("try_divide(aggregate(before, 0D, (sum, n) -> sum + n), size(before))"))
    return usual.filter(F.col("received") < quiet_share * F.col("usual")).drop("before")


def stream_volume_alerts(spark: SparkSession, source: str, store_root: str, **kwargs) -> DataFrame:
    """Count what has arrived, then return the alerts."""
    count_arrivals(spark, source, store_root, **kwargs)
    return volume_alerts(spark.read.schema(_COUNTS).parquet(f"{store_root}/daily_arrivals"))
