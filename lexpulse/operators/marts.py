"""The three marts: module by week, weekly quality, workspace health.

Each mart is one grouped aggregation over enriched events restricted to the
trailing window. Counts are aggregated once and rates are projected from them
afterwards, so every partial aggregate is a plain sum or count that Spark
combines map-side; a module or workspace holding a third of all events then
costs one partial row per map task, not a hot reducer. The exact 95th
percentile keeps one counter per distinct latency in its group, which is
bounded by the range of millisecond latencies rather than by row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexpulse.functions.rates import ratio, weighted_score
from lexpulse.operators.windows import Snapshot, week_columns

# Latency service-level threshold in milliseconds.
LATENCY_SLO_MS = 5000

# Quality score weights: positive feedback, critical-issue avoidance, latency within SLO.
QUALITY_WEIGHTS = (0.5, 0.3, 0.2)

# Risk score weights: satisfaction, performance, relative engagement deterioration.
RISK_WEIGHTS = (0.5, 0.3, 0.2)

# Confidence tiers: (tier, minimum events, minimum valid feedback) in both periods.
CONFIDENCE_TIERS = (("high", 30, 10), ("medium", 10, 3))


def _weekly_counts(slo_ms: int) -> list[Column]:
    latency = F.col("response_latency_ms")
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.sum("valid_feedback_count").alias("valid_feedback_count"),
        F.sum("positive_feedback_count").alias("positive_feedback_count"),
        F.sum("negative_feedback_count").alias("negative_feedback_count"),
        F.sum("critical_issue_count").alias("critical_issue_count"),
        F.sum("wrong_answer_count").alias("wrong_answer_count"),
        F.sum("hallucination_count").alias("hallucination_count"),
        F.count(latency).alias("valid_latency_count"),
        F.count_if(latency <= slo_ms).alias("latency_slo_event_count"),
        F.count_if(F.col("valid_feedback_count") > 0).alias("_covered_events"),
        F.count_if(F.col("retrieved_chunks") > 0).alias("_retrieval_events"),
        F.count_if(F.col("is_cached")).alias("_cached_events"),
    ]


def module_weekly(
    enriched: DataFrame, snapshot: Snapshot, slo_ms: int = LATENCY_SLO_MS, percentile: float = 0.95
) -> DataFrame:
    """Per week and canonical module over the trailing eight weeks: counts, rates, exact p95."""
    grouped = (
        enriched.filter(snapshot.in_window())
        .groupBy("week_start", "module_tag")
        .agg(
            *_weekly_counts(slo_ms),
            F.percentile("response_latency_ms", percentile).alias("p95_latency_ms"),
            F.avg("retrieved_chunks").alias("avg_retrieved_chunks"),
        )
    )
    valid = F.col("valid_feedback_count")
    events = F.col("event_count")
    return grouped.select(
        "week_start",
        *week_columns(snapshot),
        "module_tag",
        "event_count",
        "valid_feedback_count",
        "positive_feedback_count",
        "negative_feedback_count",
        "critical_issue_count",
        "wrong_answer_count",
        "hallucination_count",
        "valid_latency_count",
        "latency_slo_event_count",
        ratio(F.col("_covered_events"), events).alias("feedback_coverage"),
        ratio(F.col("positive_feedback_count"), valid).alias("positive_feedback_rate"),
        ratio(F.col("negative_feedback_count"), valid).alias("negative_feedback_rate"),
        ratio(F.col("critical_issue_count"), valid).alias("critical_issue_rate"),
        ratio(F.col("wrong_answer_count"), valid).alias("wrong_answer_rate"),
        ratio(F.col("hallucination_count"), valid).alias("hallucination_rate"),
        "p95_latency_ms",
        ratio(F.col("latency_slo_event_count"), F.col("valid_latency_count")).alias("latency_slo_rate"),
        "avg_retrieved_chunks",
        ratio(F.col("_retrieval_events"), events).alias("retrieval_coverage"),
        ratio(F.col("_cached_events"), events).alias("cached_share"),
    )


def quality_score(positive: Column, avoidance: Column, slo: Column, weights=QUALITY_WEIGHTS) -> Column:
    """100 * (w1 * positive + w2 * avoidance + w3 * slo); null when any part is null."""
    return weighted_score(list(zip(weights, (positive, avoidance, slo))))


def quality_weekly(enriched: DataFrame, snapshot: Snapshot, slo_ms: int = LATENCY_SLO_MS) -> DataFrame:
    """Per week over the trailing eight weeks: sample sizes, component rates and the quality score."""
    grouped = enriched.filter(snapshot.in_window()).groupBy("week_start").agg(*_weekly_counts(slo_ms))
    valid = F.col("valid_feedback_count")
    events = F.col("event_count")
    positive = ratio(F.col("positive_feedback_count"), valid)
    avoidance = F.lit(1.0) - ratio(F.col("critical_issue_count"), valid)
    slo = ratio(F.col("latency_slo_event_count"), F.col("valid_latency_count"))
    return grouped.select(
        "week_start",
        *week_columns(snapshot),
        "event_count",
        "valid_feedback_count",
        "positive_feedback_count",
        "critical_issue_count",
        "valid_latency_count",
        "latency_slo_event_count",
        ratio(F.col("_covered_events"), events).alias("feedback_coverage"),
        positive.alias("positive_feedback_rate"),
        avoidance.alias("critical_issue_avoidance_rate"),
        slo.alias("latency_slo_rate"),
        ratio(F.col("_retrieval_events"), events).alias("retrieval_coverage"),
        quality_score(positive, avoidance, slo).alias("quality_score"),
    )


def period_metrics(enriched: DataFrame, snapshot: Snapshot, key: str, slo_ms: int = LATENCY_SLO_MS) -> DataFrame:
    """Per key, both four-week periods side by side from one pass of conditional aggregates.

    Null and unknown keys are kept as groups so that platform totals can be
    summed from this small result instead of rescanning events.
    """
    latency = F.col("response_latency_ms")
    aggs = []
    for period, cond in (("recent", snapshot.in_recent()), ("previous", snapshot.in_previous())):
        aggs += [
            F.count_if(cond).alias(f"{period}_event_count"),
            F.sum(F.when(cond, F.col("valid_feedback_count"))).alias(f"_{period}_valid"),
            F.sum(F.when(cond, F.col("positive_feedback_count"))).alias(f"_{period}_positive"),
            F.sum(F.when(cond, F.col("critical_issue_count"))).alias(f"_{period}_critical"),
            F.count_if(cond & latency.isNotNull()).alias(f"_{period}_latency"),
            F.count_if(cond & (latency <= slo_ms)).alias(f"_{period}_slo"),
        ]
    return enriched.filter(snapshot.in_window()).groupBy(key).agg(*aggs)


def _deterioration(previous: Column, recent: Column) -> Column:
    return F.when(previous.isNotNull() & recent.isNotNull(), F.greatest(F.lit(0.0), previous - recent))


def confidence_tier(
    recent_events: Column, previous_events: Column, recent_valid: Column, previous_valid: Column,
    tiers=CONFIDENCE_TIERS,
) -> Column:
    """First tier whose event and feedback minimums hold in both periods, else 'low'."""
    out = F.lit("low")
    for tier, min_events, min_valid in reversed(tiers):
        ok = (
            (recent_events >= min_events)
            & (previous_events >= min_events)
            & (recent_valid >= min_valid)
            & (previous_valid >= min_valid)
        )
        out = F.when(ok, F.lit(tier)).otherwise(out)
    return out


def health_measures() -> dict[str, Column]:
    """Activity, deterioration, risk score and confidence from a workspace's and the platform's period counts."""
    zero = F.lit(0).cast("bigint")
    r_events = F.coalesce(F.col("recent_event_count"), zero)
    p_events = F.coalesce(F.col("previous_event_count"), zero)
    r_valid = F.coalesce(F.col("_recent_valid"), zero)
    p_valid = F.coalesce(F.col("_previous_valid"), zero)
    r_pos = ratio(F.col("_recent_positive"), r_valid)
    p_pos = ratio(F.col("_previous_positive"), p_valid)
    r_slo = ratio(F.col("_recent_slo"), F.col("_recent_latency"))
    p_slo = ratio(F.col("_previous_slo"), F.col("_previous_latency"))
    r_share = ratio(r_events, F.col("_recent_total"))
    p_share = ratio(p_events, F.col("_previous_total"))
    satisfaction = _deterioration(p_pos, r_pos)
    performance = _deterioration(p_slo, r_slo)
    engagement = F.when(
        (p_events > 0) & (F.col("_previous_total") > 0) & (F.col("_recent_total") > 0),
        F.greatest(F.lit(0.0), F.lit(1.0) - r_share / p_share),
    )
    components = [satisfaction, performance, engagement]
    present = sum((c.isNotNull().cast("int") for c in components[1:]), components[0].isNotNull().cast("int"))
    risk = F.when(
        satisfaction.isNotNull() & performance.isNotNull() & engagement.isNotNull(),
        weighted_score(list(zip(RISK_WEIGHTS, components))),
    )
    return {
        "recent_event_count": r_events,
        "previous_event_count": p_events,
        "recent_valid_feedback_count": r_valid,
        "previous_valid_feedback_count": p_valid,
        "recent_positive_feedback_rate": r_pos,
        "previous_positive_feedback_rate": p_pos,
        "recent_latency_slo_rate": r_slo,
        "previous_latency_slo_rate": p_slo,
        "recent_platform_activity_share": r_share,
        "previous_platform_activity_share": p_share,
        "satisfaction_deterioration": satisfaction,
        "performance_deterioration": performance,
        "relative_engagement_deterioration": engagement,
        "risk_score": risk,
        "risk_confidence": confidence_tier(r_events, p_events, r_valid, p_valid),
        "available_risk_components": present.cast("int"),
    }


def workspace_health(
    enriched: DataFrame, staged_workspaces: DataFrame, snapshot: Snapshot, slo_ms: int = LATENCY_SLO_MS
) -> DataFrame:
    """Every known workspace: both periods' activity, deterioration, risk score and confidence.

    A workspace that went completely silent gets engagement 1 but no other
    component, so it has no risk score; that is deliberate, as there is no
    evidence to score.
    """
    per_ws = period_metrics(enriched, snapshot, "workspace_id", slo_ms)
    totals = per_ws.agg(
        F.sum("recent_event_count").alias("_recent_total"),
        F.sum("previous_event_count").alias("_previous_total"),
    )
    base = (
        staged_workspaces.select("workspace_id", "country", "plan", "firm_size_bucket", "signup_date")
        .join(per_ws, "workspace_id", "left")
        .crossJoin(F.broadcast(totals))
    )
    return base.select(
        "workspace_id",
        "country",
        "plan",
        "firm_size_bucket",
        "signup_date",
        snapshot.anchor_date.alias("dataset_anchor_date"),
        snapshot.days_from_week(-49).alias("previous_period_start"),
        snapshot.days_from_week(-22).alias("previous_period_end"),
        snapshot.days_from_week(-21).alias("recent_period_start"),
        snapshot.days_from_week(6).alias("recent_period_end"),
        *(measure.alias(name) for name, measure in health_measures().items()),
    )
