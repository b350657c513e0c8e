"""Quality history: the weekly score as it would have been published at each past week's end.

For an as-of week W (a Monday holding an event), the data is cut at
C = W + 6: events dated on or before C and feedback given on or before C.
Because W itself holds events, the latest event date of the cut lies in W,
so its anchor week is W and its trailing window is [W - 49, W]. An event of
week w therefore matters to at most eight as-of weeks (w, w + 7, ..., w + 49),
and a feedback record only to those of them at or after the week it was given.

Instead of recomputing the mart once per week, each event-week aggregate and
each feedback record is spread over the as-of weeks it belongs to (at most
eight rows each), pre-aggregated, and grouped once by (as-of week, week).
Work is linear in the data, and no loop runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.functions.rates import ratio
from lexpulse.functions.labels import CRITICAL_REASONS
from lexpulse.operators.marts import LATENCY_SLO_MS, quality_score
from lexpulse.operators.windows import WINDOW_WEEKS

HORIZON_DAYS = 7 * (WINDOW_WEEKS - 1)


def as_of_weeks(first: F.Column, last: F.Column) -> F.Column:
    """Mondays from first to last inclusive, as an exploded column."""
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))


def quality_history_backfill(enriched: DataFrame, staged_feedback: DataFrame, slo_ms: int = LATENCY_SLO_MS) -> DataFrame:
    """(as_of_week, week_start, quality_score, event_count, valid_feedback_count, is_calendar_complete_week)."""
    dated = enriched.filter(F.col("event_date").isNotNull())
    latency = F.col("response_latency_ms")
    weekly = dated.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count(latency).alias("valid_latency_count"),
        F.count_if(latency <= slo_ms).alias("latency_slo_event_count"),
        F.max("event_date").alias("latest_date"),
    )
    as_of = weekly.select(F.col("week_start").alias("as_of_week"), F.col("latest_date").alias("dataset_anchor_date"))
    event_side = weekly.select(
        as_of_weeks(F.col("week_start"), F.date_add("week_start", HORIZON_DAYS)).alias("as_of_week"),
        "week_start",
        "event_count",
        "valid_latency_count",
        "latency_slo_event_count",
    ).join(F.broadcast(as_of.select("as_of_week")), "as_of_week", "left_semi")

    # Rows per event in the enriched grain, so repeated users count as they do in the mart.
    rows_per_event = dated.groupBy("event_id", "week_start").agg(F.count(F.lit(1)).alias("rows"))
    given = staged_feedback.filter(F.col("created_at").isNotNull()).select(
        "event_id", "thumbs", "reason_tag", F.trunc(F.to_date("created_at"), "week").alias("given_week")
    )
    rated = F.col("thumbs").isNotNull()
    critical = rated & F.col("reason_tag").isin(*CRITICAL_REASONS)
    feedback_side = (
        given.join(rows_per_event, "event_id", "inner")
        # Later feedback comes after the last as-of week that still shows its event's week.
        .filter(F.col("given_week") <= F.date_add("week_start", HORIZON_DAYS))
        .select(
            as_of_weeks(F.greatest("week_start", "given_week"), F.date_add("week_start", HORIZON_DAYS)).alias("as_of_week"),
            "week_start",
            (F.col("rows") * rated.cast("long")).alias("valid"),
            (F.col("rows") * (F.col("thumbs") == 1).cast("long")).alias("positive"),
            (F.col("rows") * critical.cast("long")).alias("critical"),
        )
        .groupBy("as_of_week", "week_start")
        .agg(
            F.sum("valid").alias("valid_feedback_count"),
            F.sum("positive").alias("positive_feedback_count"),
            F.sum("critical").alias("critical_issue_count"),
        )
    )
    zero = F.lit(0).cast("bigint")
    merged = event_side.join(feedback_side, ["as_of_week", "week_start"], "left").join(
        F.broadcast(as_of), "as_of_week", "inner"
    )
    valid = F.coalesce(F.col("valid_feedback_count"), zero)
    positive = ratio(F.coalesce(F.col("positive_feedback_count"), zero), valid)
    avoidance = F.lit(1.0) - ratio(F.coalesce(F.col("critical_issue_count"), zero), valid)
    slo = ratio(F.col("latency_slo_event_count"), F.col("valid_latency_count"))
    return merged.select(
        "as_of_week",
        "week_start",
        quality_score(positive, avoidance, slo).alias("quality_score"),
        "event_count",
        valid.alias("valid_feedback_count"),
        (F.date_add("week_start", 6) <= F.col("dataset_anchor_date")).alias("is_calendar_complete_week"),
    )
