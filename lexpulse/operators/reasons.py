"""Why answers are rated down: the reason-tag mix per module and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexpulse.functions.rates import ratio
from lexpulse.operators.windows import Snapshot


def feedback_reason_mix(staged_feedback: DataFrame, staged_events: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Per event week, module and reason over the trailing window: valid ratings, down-votes, share of down-votes.

    Ratings count in the week of the answer they rate; orphan ratings and
    ratings with invalid thumbs are left out; a missing reason is its own group.
    """
    events = staged_events.select("event_id", F.trunc("event_date", "week").alias("week_start"), "module_tag")
    rated = staged_feedback.filter(F.col("thumbs").isNotNull()).select("event_id", "thumbs", "reason_tag")
    joined = rated.join(events, "event_id", "inner").filter(snapshot.in_window())
    mix = joined.groupBy("week_start", "module_tag", "reason_tag").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count_if(F.col("thumbs") == -1).alias("negative_count"),
    )
    # The window runs over the small aggregated table, partitioned by week and module.
    group_negative = F.sum("negative_count").over(Window.partitionBy("week_start", "module_tag"))
    return mix.withColumn("negative_share", ratio(F.col("negative_count"), group_negative))
