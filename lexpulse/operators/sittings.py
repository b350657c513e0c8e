"""Questions that a user asks in one go, and whether they end in a down-vote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A pause of this length ends a sitting.
PAUSE = "30 minutes"


def question_sittings(staged_events: DataFrame, staged_feedback: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Per user and sitting: its first and last question, how many there were, and how it was rated.

    A sitting goes on while the next question comes less than ``pause`` after the last. ``ended_in_down_vote``
    says that the last question has a down-vote (of several at that time, any), so the user probably left without an answer.
    """
    votes = staged_feedback.filter("thumbs = -1").select("event_id").distinct().withColumn("down", F.lit(True))
    asked = staged_events.filter("user_id is not null and created_at is not null").select("event_id", "user_id", "module_tag", "created_at")
    asked = asked.join(votes, "event_id", "left").withColumn("down", F.coalesce("down", F.lit(False)))
    last = F.max(F.struct("created_at", "down"))
    sittings = asked.groupBy("user_id", F.session_window("created_at", pause).alias("sitting")).agg(
        F.count("*").alias("question_count"),
        F.count_distinct("module_tag").alias("module_count"),
        F.count_if("down").alias("down_voted_count"),
        last.alias("last"),
    )
    return sittings.select(
        "user_id",
        F.col("sitting.start").alias("first_question_at"),
        F.col("last.created_at").alias("last_question_at"),
        "question_count",
        "module_count",
        "down_voted_count",
        F.col("last.down").alias("ended_in_down_vote"),
    )
