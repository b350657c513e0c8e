"""Workspace health as it stood at the end of every past week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.operators.backfill import HORIZON_DAYS, as_of_weeks
from lexpulse.operators.marts import LATENCY_SLO_MS, health_measures
from lexpulse.operators.windows import PERIOD_WEEKS

COLUMNS = (
    "recent_event_count",
    "previous_event_count",
    "recent_valid_feedback_count",
    "previous_valid_feedback_count",
    "satisfaction_deterioration",
    "performance_deterioration",
    "relative_engagement_deterioration",
    "available_risk_components",
    "risk_score",
    "risk_confidence",
)
_COUNTS = ("events", "latencies", "fast", "valid", "positive")


def workspace_health_history(
    enriched: DataFrame, staged_feedback: DataFrame, staged_workspaces: DataFrame, slo_ms: int = LATENCY_SLO_MS
) -> DataFrame:
    """Per past week and workspace: activity, deterioration, risk score and confidence known by its Sunday.

    Events and ratings are first counted by workspace and week. Each count is then added to
    the at most eight later weeks whose periods show it, so no week is computed by itself.
    Ratings count from the week in which they were given; undated rows never count.
    """
    dated = enriched.filter("event_date is not null")
    latency, zero = F.col("response_latency_ms"), F.lit(0).cast("bigint")
    asked = dated.groupBy("workspace_id", "week_start", F.col("week_start").alias("known_from")).agg(
        F.count("*").alias("events"),
        F.count(latency).alias("latencies"),
        F.count_if(latency <= slo_ms).alias("fast"),
        zero.alias("valid"),
        zero.alias("positive"),
    )
    copies = dated.groupBy("event_id", "workspace_id", "week_start").agg(F.count("*").alias("copies"))
    given = staged_feedback.filter("created_at is not null and thumbs is not null").select(
        "event_id", "thumbs", F.trunc(F.to_date("created_at"), "week").alias("given_week")
    )
    rated = (
        given.join(copies, "event_id")
        .filter(F.col("given_week") <= F.date_add("week_start", HORIZON_DAYS))
        .groupBy("workspace_id", "week_start", F.greatest("week_start", "given_week").alias("known_from"))
        .agg(
            zero.alias("events"),
            zero.alias("latencies"),
            zero.alias("fast"),
            F.sum("copies").alias("valid"),
            F.sum(F.when(F.col("thumbs") == 1, F.col("copies")).otherwise(zero)).alias("positive"),
        )
    )
    weeks = dated.select(F.col("week_start").alias("as_of_week")).distinct()
    shown = asked.unionByName(rated).select(
        as_of_weeks(F.col("known_from"), F.date_add("week_start", HORIZON_DAYS)).alias("as_of_week"),
        "workspace_id",
        (F.date_diff("as_of_week", "week_start") < 7 * PERIOD_WEEKS).alias("is_recent"),
        *_COUNTS,
    )
    sums = []
    for period, inside in (("recent", F.col("is_recent")), ("previous", ~F.col("is_recent"))):
        for count, name in zip(_COUNTS, ("event_count", "latency", "slo", "valid", "positive")):
            prefix = "" if count == "events" else "_"
            sums.append(F.sum(F.when(inside, F.col(count)).otherwise(zero)).alias(f"{prefix}{period}_{name}"))
    periods = shown.groupBy("as_of_week", "workspace_id").agg(*sums)
    totals = periods.groupBy("as_of_week").agg(
        F.sum("recent_event_count").alias("_recent_total"), F.sum("previous_event_count").alias("_previous_total")
    )
    # One row per calendar week, so small whatever the number of events.
    calendar = F.broadcast(weeks.join(totals, "as_of_week"))
    base = staged_workspaces.select("workspace_id").crossJoin(calendar).join(periods, ["as_of_week", "workspace_id"], "left")
    measures = health_measures()
    return base.select("as_of_week", "workspace_id", *(measures[name].alias(name) for name in COLUMNS))
