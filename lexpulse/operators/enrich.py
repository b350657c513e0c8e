"""Enrichment: attach feedback counts, user and workspace context to events.

Feedback is aggregated to one row per event *before* the join, so the join
cannot multiply events; both sides are hash-partitioned on event_id by their
own stage, which lets the join reuse that partitioning instead of shuffling
events again. Users and workspaces are left-joined as dimensions; adaptive
execution broadcasts them if they are small and splits skewed keys if not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.functions.labels import CRITICAL_REASONS

FEEDBACK_COUNT_COLUMNS = (
    "feedback_record_count",
    "valid_feedback_count",
    "positive_feedback_count",
    "negative_feedback_count",
    "critical_issue_count",
    "wrong_answer_count",
    "hallucination_count",
)


def feedback_count_aggregates() -> list:
    """The seven per-event feedback counts as aggregate expressions over staged feedback."""
    thumbs = F.col("thumbs")
    reason = F.col("reason_tag")
    rated = thumbs.isNotNull()
    return [
        F.count(F.lit(1)).alias("feedback_record_count"),
        F.count(thumbs).alias("valid_feedback_count"),
        F.count_if(thumbs == 1).alias("positive_feedback_count"),
        F.count_if(thumbs == -1).alias("negative_feedback_count"),
        F.count_if(rated & reason.isin(*CRITICAL_REASONS)).alias("critical_issue_count"),
        F.count_if(rated & (reason == "wrong_answer")).alias("wrong_answer_count"),
        F.count_if(rated & (reason == "hallucination")).alias("hallucination_count"),
    ]


def feedback_by_event(staged_feedback: DataFrame) -> DataFrame:
    """One row per event_id with feedback: records, valid, positive, negative, critical, wrong answer, hallucination."""
    return staged_feedback.groupBy("event_id").agg(*feedback_count_aggregates())


def enrich_events(
    staged_events: DataFrame,
    staged_feedback: DataFrame,
    staged_users: DataFrame,
    staged_workspaces: DataFrame,
) -> DataFrame:
    """Staged events with week, feedback counts, user and workspace context and integrity flags.

    The grain is one row per event and matching user and workspace row: a
    repeated dimension key multiplies its events, an unmatched event keeps one
    row. Free text and orphan feedback drop out.
    """
    return enrich_with_counts(
        staged_events, feedback_by_event(staged_feedback), staged_users, staged_workspaces
    )


def with_feedback_counts(staged_events: DataFrame, counts: DataFrame) -> DataFrame:
    """Staged events with their feedback counts, 0 without feedback; ``counts`` has one row per event."""
    return staged_events.join(counts, "event_id", "left").select(
        *staged_events.columns, *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in FEEDBACK_COUNT_COLUMNS]
    )


def enrich_with_counts(
    staged_events: DataFrame,
    counts: DataFrame,
    staged_users: DataFrame,
    staged_workspaces: DataFrame,
) -> DataFrame:
    """Enriched events from staged events and precomputed per-event feedback counts."""
    return with_context(with_feedback_counts(staged_events, counts), staged_users, staged_workspaces)


def with_context(
    counted_events: DataFrame, staged_users: DataFrame, staged_workspaces: DataFrame, by_pair: bool = False,
    pairs_from: DataFrame | None = None,
) -> DataFrame:
    """Enriched events from staged events that carry their feedback counts.

    ``by_pair`` first looks up each pair of user and workspace once, so that large users and
    workspaces tables cost one shuffle of whole events instead of two. It reads the events
    twice, which pays if they are stored. If they are not, ``pairs_from`` names rows that are cheaper
    to read and hold every pair of the events, such as the raw ones.
    """
    users = (
        staged_users.select(
            F.col("user_id").alias("_u_id"),
            "user_role",
            F.col("created_at").alias("user_created_at"),
            F.col("is_deleted").alias("is_deleted_user"),
            F.lit(True).alias("_u_hit"),
        )
    )
    workspaces = (
        staged_workspaces.select(
            F.col("workspace_id").alias("_w_id"),
            "country",
            "plan",
            "firm_size_bucket",
            "signup_date",
            F.lit(True).alias("_w_hit"),
        )
    )
    looked_up = (pairs_from or counted_events).select("user_id", "workspace_id").distinct() if by_pair else counted_events
    joined = (
        looked_up.join(users, F.col("user_id") == F.col("_u_id"), "left")
        .join(workspaces, F.col("workspace_id") == F.col("_w_id"), "left")
    )
    if by_pair:
        context = joined.withColumnsRenamed({"user_id": "_p_user", "workspace_id": "_p_workspace"})
        same_pair = F.col("user_id").eqNullSafe(F.col("_p_user")) & F.col("workspace_id").eqNullSafe(F.col("_p_workspace"))
        joined = counted_events.join(context, same_pair)
    return joined.select(
        *[c for c in counted_events.columns if c not in FEEDBACK_COUNT_COLUMNS],
        F.trunc("event_date", "week").alias("week_start"),
        *FEEDBACK_COUNT_COLUMNS,
        "user_role",
        "user_created_at",
        "is_deleted_user",
        "country",
        "plan",
        "firm_size_bucket",
        "signup_date",
        F.col("_u_hit").isNull().alias("is_missing_user"),
        F.col("_w_hit").isNull().alias("is_missing_workspace"),
        (F.col("created_at") < F.col("user_created_at")).alias("is_before_user_created_at"),
        (F.col("event_date") < F.col("signup_date")).alias("is_before_workspace_signup"),
    )


#: The columns of enriched events that the marts and period comparisons read.
MART_COLUMNS = (
    "workspace_id", "module_tag", "response_latency_ms", "retrieved_chunks", "is_cached", "week_start", *FEEDBACK_COUNT_COLUMNS,
)


def repeated_ids(dimension: DataFrame, key: str) -> DataFrame:
    """The ids that several rows of a dimension share, once per row."""
    counted = dimension.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("_n")).filter("_n > 1")
    return counted.select(key, F.explode(F.array_repeat(F.lit(True), F.col("_n"))).alias("_row"))


def for_marts(counted_events: DataFrame, repeated_users: DataFrame, repeated_workspaces: DataFrame) -> DataFrame:
    """Enriched events with ``MART_COLUMNS`` alone.

    These hold nothing of the user or workspace, which then matter only where ``repeated_ids``
    of them multiply events. Those ids are few as a rule, and events need not be moved to meet them.
    """
    joined = counted_events.join(repeated_users.select("user_id"), "user_id", "left")
    joined = joined.join(repeated_workspaces.select("workspace_id"), "workspace_id", "left")
    return joined.withColumn("week_start", F.trunc("event_date", "week")).select(*MART_COLUMNS)
