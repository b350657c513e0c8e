"""Daily volume of each feed against what that weekday usually brings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEEDS = ("answers", "ratings")
USUAL_DAYS = (7, 14, 21, 28)


def feed_volume_watch(staged_events: DataFrame, staged_feedback: DataFrame, window: DataFrame) -> DataFrame:
    """Per feed and day of the trailing eight weeks: records, the usual count and their ratio.

    ``window`` is the one-row result of ``snapshot_window``. The usual count is the mean of
    the same weekday in the four weeks before. Days without records count as 0; records
    without a time count nowhere. The ratio is null where nothing is usual.
    """
    answers = staged_events.select(F.lit(FEEDS[0]).alias("feed"), F.col("event_date").alias("day"))
    ratings = staged_feedback.select(F.lit(FEEDS[1]).alias("feed"), F.to_date("created_at").alias("day"))
    daily = answers.unionByName(ratings).filter("day is not null").groupBy("feed", "day").agg(F.count("*").alias("records"))

    lag = F.col("lag")
    later = F.explode(F.array(*(F.lit(days) for days in (0, *USUAL_DAYS))))
    volumes = daily.withColumn("lag", later).groupBy("feed", F.date_add("day", lag).alias("day")).agg(
        F.sum(F.when(lag == 0, F.col("records"))).alias("record_count"),
        (F.sum(F.when(lag > 0, F.col("records"))) / len(USUAL_DAYS)).alias("usual_count"),
    )
    days = F.sequence(F.date_add("anchor_week_start", -49), F.col("dataset_anchor_date"))
    calendar = window.select(F.explode(days).alias("day")).select(
        F.explode(F.array(*(F.lit(feed) for feed in FEEDS))).alias("feed"), "day"
    )
    usual = F.coalesce("usual_count", F.lit(0.0))
    count = F.coalesce("record_count", F.lit(0).cast("bigint"))
    return calendar.join(volumes, ["feed", "day"], "left").select(
        "feed",
        "day",
        count.alias("record_count"),
        usual.alias("usual_count"),
        F.when(usual > 0, count / usual).alias("volume_ratio"),
    )
