"""Ratings of unknown answers, matched to the answer that their user saw last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def orphan_rating_match(staged_events: DataFrame, staged_feedback: DataFrame) -> DataFrame:
    """Per valid rating whose event is unknown: its user's last answer up to then, and how long ago that was.

    The answer's columns are null where the user had none before. Of several answers at one time the one
    with the largest id counts. Ratings without a user or time cannot be matched and are left out.
    """
    rated = staged_feedback.filter("thumbs is not null and user_id is not null and created_at is not null")
    orphans = rated.join(staged_events.select("event_id"), "event_id", "left_anti")
    orphans = orphans.select("user_id", "created_at", "feedback_id", "thumbs", F.col("event_id").alias("unknown_event_id"))
    answers = staged_events.filter("user_id is not null and created_at is not null").join(orphans.select("user_id").distinct(), "user_id", "left_semi")
    answers = answers.select("user_id", "created_at", F.struct("event_id", "module_tag", "created_at").alias("answer"))
    # One pass over each user's answers and ratings in order of time, instead of a join on a range.
    both = orphans.unionByName(answers, allowMissingColumns=True)
    so_far = Window.partitionBy("user_id").orderBy("created_at", F.col("feedback_id").isNotNull(), "answer.event_id")
    seen = F.last("answer", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    return (
        both.withColumn("seen", seen)
        .filter("feedback_id is not null")
        .select(
            "feedback_id",
            "user_id",
            "thumbs",
            "unknown_event_id",
            F.col("seen.event_id").alias("matched_event_id"),
            F.col("seen.module_tag").alias("module_tag"),
            (F.unix_micros("created_at") - F.unix_micros("seen.created_at")).alias("micros_since_answer"),
        )
        .withColumn("seconds_since_answer", F.expr("micros_since_answer div 1000000"))
        .drop("micros_since_answer")
    )
