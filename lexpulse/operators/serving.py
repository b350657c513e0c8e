"""Serving queries over the published marts: sorted reads, top-k, reshaping, rollups.

These read only the marts, which are small (one row per week, module-week or
workspace), so a sort here is cheap; top-k still goes through a distributed
``orderBy().limit()`` so that only k rows per task reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Labels of the quality-score components, as shown to readers.
SCORE_COMPONENTS = (
    ("Positive feedback", "positive_feedback_rate"),
    ("Critical issue avoidance", "critical_issue_avoidance_rate"),
    ("Latency within 5s", "latency_slo_rate"),
)

RISK_QUEUE_COLUMNS = (
    "workspace_id",
    "risk_score",
    "risk_confidence",
    "plan",
    "country",
    "firm_size_bucket",
    "recent_event_count",
    "previous_event_count",
    "recent_valid_feedback_count",
    "satisfaction_deterioration",
    "performance_deterioration",
    "relative_engagement_deterioration",
)


def product_quality(module_weekly: DataFrame) -> DataFrame:
    """The whole module-week mart, by module (null last) then week."""
    return module_weekly.orderBy(F.col("module_tag").asc_nulls_last(), F.col("week_start").asc())


def workspace_risk(health: DataFrame) -> DataFrame:
    """Scored workspaces with their components, riskiest first; silent workspaces have no score."""
    return (
        health.filter(F.col("risk_score").isNotNull())
        .select(
            "workspace_id",
            "risk_score",
            "risk_confidence",
            "satisfaction_deterioration",
            "performance_deterioration",
            "relative_engagement_deterioration",
            "plan",
            "country",
        )
        .orderBy(F.col("risk_score").desc(), F.col("risk_confidence").asc(), F.col("workspace_id").asc())
    )


def north_star(quality: DataFrame) -> DataFrame:
    """Weekly quality score with its components and sample sizes, by week."""
    return quality.select(
        "week_start",
        "quality_score",
        "event_count",
        "valid_feedback_count",
        "feedback_coverage",
        "positive_feedback_rate",
        "critical_issue_avoidance_rate",
        "latency_slo_rate",
    ).orderBy("week_start")


def top_risk_signals(health: DataFrame, k: int = 12) -> DataFrame:
    """The k highest risk scores (ties by workspace id) with the evidence counts behind them."""
    order = [F.col("risk_score").desc(), F.col("workspace_id").asc()]
    top = health.filter(F.col("risk_score").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "rank",
        "workspace_id",
        "risk_score",
        "risk_confidence",
        "recent_event_count",
        "previous_event_count",
        "recent_valid_feedback_count",
        "previous_valid_feedback_count",
        "satisfaction_deterioration",
        "performance_deterioration",
        "relative_engagement_deterioration",
    ).orderBy("rank")


def confidence_counts(health: DataFrame) -> DataFrame:
    """Workspaces per risk confidence tier, unscored workspaces included."""
    return health.groupBy("risk_confidence").agg(F.count(F.lit(1)).alias("workspace_count"))


def risk_queue(
    health: DataFrame,
    confidences: Sequence[str] = ("high", "medium", "low"),
    plans: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Scored workspaces whose confidence, plan and country are in the given lists, riskiest first.

    ``None`` for plans or countries means every non-null value; a null plan or
    country never matches.
    """
    cond = F.col("risk_score").isNotNull() & F.col("risk_confidence").isin(*confidences)
    cond &= F.col("plan").isNotNull() if plans is None else F.col("plan").isin(*plans)
    cond &= F.col("country").isNotNull() if countries is None else F.col("country").isin(*countries)
    return health.filter(cond).select(*RISK_QUEUE_COLUMNS).orderBy(F.col("risk_score").desc())


def filter_options(workspaces: DataFrame, fields: Sequence[str] = ("plan", "country")) -> DataFrame:
    """Sorted distinct non-null values of each field, offered as filters."""
    long = workspaces.select(*fields).unpivot([], list(fields), "option_field", "option_value")
    return (
        long.filter(F.col("option_value").isNotNull())
        .distinct()
        .orderBy("option_field", "option_value")
    )


def latest_week_evidence(module_weekly: DataFrame) -> DataFrame:
    """Modules in the latest mart week, weakest positive rate first, then most events."""
    latest = module_weekly.select(F.max("week_start")).scalar()
    return (
        module_weekly.filter(F.col("week_start") == latest)
        .select(
            "module_tag",
            "event_count",
            "valid_feedback_count",
            "feedback_coverage",
            "positive_feedback_rate",
            "critical_issue_rate",
            "p95_latency_ms",
        )
        .orderBy(F.col("positive_feedback_rate").asc_nulls_last(), F.col("event_count").desc())
    )


def score_components_long(quality: DataFrame) -> DataFrame:
    """One row per week and score component; null rates kept."""
    parts = [
        F.struct(F.lit(label).alias("component"), F.col(col).alias("rate")) for label, col in SCORE_COMPONENTS
    ]
    return quality.select("week_start", F.inline(F.array(*parts)))


def headline_summary(quality: DataFrame) -> DataFrame:
    """One row: latest score and rates, change since the first week, span and completeness."""
    ws = F.col("week_start")
    latest_score = F.max_by("quality_score", ws)
    first_score = F.min_by("quality_score", ws)
    return quality.agg(
        F.max(ws).alias("latest_week_start"),
        latest_score.alias("latest_quality_score"),
        F.max_by("positive_feedback_rate", ws).alias("latest_positive_feedback_rate"),
        F.max_by("critical_issue_avoidance_rate", ws).alias("latest_critical_issue_avoidance_rate"),
        F.max_by("feedback_coverage", ws).alias("latest_feedback_coverage"),
        F.max_by("valid_feedback_count", ws).alias("latest_valid_feedback_count"),
        (latest_score - first_score).alias("score_change_since_first_week"),
        F.min(ws).alias("first_week_start"),
        F.max("week_end").alias("last_week_end"),
        F.max("dataset_anchor_date").alias("dataset_anchor_date"),
        F.bool_and("is_calendar_complete_week").alias("all_weeks_complete"),
    )


def segment_health_rollup(health: DataFrame) -> DataFrame:
    """Workspace health by plan and country, with plan subtotals and a grand total (ROLLUP)."""
    level = (
        F.when(F.grouping_id() == 0, F.lit("plan_country"))
        .when(F.grouping_id() == 1, F.lit("plan"))
        .otherwise(F.lit("total"))
    )
    return health.rollup("plan", "country").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("workspaces"),
        F.count("risk_score").alias("scored_workspaces"),
        F.sum("recent_event_count").alias("recent_events"),
        F.sum("previous_event_count").alias("previous_events"),
        F.avg("risk_score").alias("mean_risk_score"),
        F.count_if(F.col("risk_confidence") == "high").alias("high_confidence"),
    ).select(
        "level", "plan", "country", "workspaces", "scored_workspaces", "recent_events", "previous_events",
        "mean_risk_score", "high_confidence",
    )
