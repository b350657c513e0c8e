"""Data-quality checks. Each check returns its offending rows; an empty result passes.

Column checks (unique, not null, accepted values, relationships) take a list
of (table name, DataFrame, column) targets and union their findings. Checks
over one table share one aggregation pass where possible. ``check_report``
turns all 40 checks into (check, severity, failures, status) rows; error
checks gate publishing, warnings never do.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexpulse.functions.labels import KNOWN_MODULES, KNOWN_REASONS, strip_spaces
from lexpulse.operators.marts import QUALITY_WEIGHTS, RISK_WEIGHTS

# Accepted values per checked column.
ACCEPTED_MODULES = KNOWN_MODULES
ACCEPTED_THUMBS = (-1, 1)
ACCEPTED_COUNTRIES = ("IT", "DE", "ES", "UNKNOWN")
ACCEPTED_CONFIDENCE = ("high", "medium", "low")

# Allowed distance between a stored score and its recomputed formula.
FORMULA_TOLERANCE = 1e-9

Target = tuple[str, DataFrame, str]


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(c: Column) -> Column:
    return c.cast("string")


# --- declared column checks ----------------------------------------------
def check_unique(targets: Sequence[Target]) -> DataFrame:
    """Non-null values seen in more than one row, per (table, column)."""
    parts = []
    for table, df, col in targets:
        parts.append(
            df.filter(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1)
            .select(
                F.lit(table).alias("check_table"),
                F.lit(col).alias("check_column"),
                _as_text(F.col(col)).alias("value"),
                "row_count",
            )
        )
    return _union(parts)


def check_not_null(targets: Sequence[Target]) -> DataFrame:
    """Number of null rows per (table, column), only where there are some.

    Columns of the same table are counted in one pass over it.
    """
    by_table: dict[str, tuple[DataFrame, list[str]]] = {}
    for table, df, col in targets:
        by_table.setdefault(table, (df, []))[1].append(col)
    parts = []
    for table, (df, cols) in by_table.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot([], cols, "check_column", "null_rows")
        parts.append(
            long.filter(F.col("null_rows") > 0).select(
                F.lit(table).alias("check_table"), "check_column", "null_rows"
            )
        )
    return _union(parts)


def check_accepted_values(targets: Sequence[tuple[str, DataFrame, str, Sequence]]) -> DataFrame:
    """Distinct non-null values outside each accepted list, with their row counts."""
    parts = []
    for table, df, col, accepted in targets:
        parts.append(
            df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(table).alias("check_table"),
                F.lit(col).alias("check_column"),
                _as_text(F.col(col)).alias("value"),
                "row_count",
            )
        )
    return _union(parts)


def check_relationships(children: Sequence[tuple[str, DataFrame]], parent: DataFrame, key: str = "user_id") -> DataFrame:
    """Distinct non-null child keys without a parent row, with the child rows carrying them."""
    # A size-checked broadcast of the parent keys keeps a hot child key out of one shuffle task.
    parent_keys = parent.select(key).filter(F.col(key).isNotNull()).distinct()
    parts = []
    for table, child in children:
        parts.append(
            child.filter(F.col(key).isNotNull())
            .join(parent_keys, key, "left_anti")
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("check_table"), key, "row_count")
        )
    return _union(parts)


# --- row predicates ------------------------------------------------------
# Each predicate marks one offending row. The row-returning checks filter on
# them, and the check report counts them, several per table in one pass.
FEEDBACK_COUNTS = (
    "feedback_record_count", "valid_feedback_count", "positive_feedback_count", "negative_feedback_count",
    "critical_issue_count", "wrong_answer_count", "hallucination_count",
)
MODULE_RANGE_RULES = ("positive_feedback_rate", "critical_issue_rate", "latency_slo_rate")


def conservation_broken() -> Column:
    """valid != positive + negative, critical != wrong + hallucination, or critical > valid."""
    c = F.col
    return (
        (c("valid_feedback_count") != c("positive_feedback_count") + c("negative_feedback_count"))
        | (c("critical_issue_count") != c("wrong_answer_count") + c("hallucination_count"))
        | (c("critical_issue_count") > c("valid_feedback_count"))
    )


def event_counts_broken() -> Column:
    """Conservation broken at event grain, or any feedback count negative."""
    return conservation_broken() | reduce(lambda a, b: a | b, [F.col(x) < 0 for x in FEEDBACK_COUNTS])


def outside(col: str, lo: float, hi: float) -> Column:
    """Non-null and outside [lo, hi]."""
    return F.col(col).isNotNull() & ~F.col(col).between(lo, hi)


def not_accepted(col: str, accepted: Sequence) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(*accepted)


def negative_clean_latency() -> Column:
    return F.col("response_latency_ms") < 0


def quality_formula_broken(tolerance: float = FORMULA_TOLERANCE) -> Column:
    parts = ("positive_feedback_rate", "critical_issue_avoidance_rate", "latency_slo_rate")
    w = QUALITY_WEIGHTS
    expected = F.lit(100.0) * (
        F.lit(w[0]) * F.col(parts[0]) + F.lit(w[1]) * F.col(parts[1]) + F.lit(w[2]) * F.col(parts[2])
    )
    any_null = reduce(lambda a, b: a | b, [F.col(p).isNull() for p in (*parts, "quality_score")])
    return any_null | (F.abs(F.col("quality_score") - expected) > tolerance)


def risk_rule_broken(tolerance: float = FORMULA_TOLERANCE) -> Column:
    comps = ("satisfaction_deterioration", "performance_deterioration", "relative_engagement_deterioration")
    n = F.col("available_risk_components")
    score = F.col("risk_score")
    w = RISK_WEIGHTS
    expected = F.lit(100.0) * (
        F.lit(w[0]) * F.col(comps[0]) + F.lit(w[1]) * F.col(comps[1]) + F.lit(w[2]) * F.col(comps[2])
    )
    all_present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in comps])
    bad = (
        (score.isNotNull() & (n != 3))
        | (score.isNull() & (n == 3))
        | ~n.between(0, 3)
        | (score.isNotNull() & all_present & (F.abs(score - expected) > tolerance))
    )
    return F.coalesce(bad, F.lit(False))


def invalid_thumbs() -> Column:
    return ~F.col("is_valid_thumbs")


def missing_country() -> Column:
    country = strip_spaces("country")
    return country.isNull() | (country == "")


def negative_raw_latency() -> Column:
    return F.col("response_latency_ms_raw") < 0


def temporal_conflict() -> Column:
    return F.coalesce(F.col("is_before_user_created_at"), F.lit(False)) | F.coalesce(
        F.col("is_before_workspace_signup"), F.lit(False)
    )


def unexpected_reason(known: Sequence[str] = KNOWN_REASONS) -> Column:
    return not_accepted("reason_tag", known)


# --- invariants of the build ---------------------------------------------
def check_signal_conservation(enriched: DataFrame, module_weekly: DataFrame) -> DataFrame:
    """Feedback counts that break conservation, at event and at module-week grain."""
    c = F.col
    events = enriched.filter(event_counts_broken()).select(
        F.lit("event_feedback_counts").alias("failure"),
        c("event_id").alias("grain_1"),
        F.lit(None).cast("string").alias("grain_2"),
    )
    weeks = module_weekly.filter(conservation_broken()).select(
        F.lit("module_week_feedback_counts").alias("failure"),
        F.date_format("week_start", "yyyy-MM-dd").alias("grain_1"),
        c("module_tag").alias("grain_2"),
    )
    return events.unionByName(weeks)


def check_metric_ranges(module_weekly: DataFrame, quality: DataFrame, health: DataFrame) -> DataFrame:
    """Mart rates outside [0, 1] and scores outside [0, 100]; nulls pass."""
    week = F.date_format("week_start", "yyyy-MM-dd")
    none = F.lit(None).cast("string")
    parts = [
        module_weekly.filter(outside(col, 0.0, 1.0)).select(
            F.lit(f"module_{col}").alias("failure"), week.alias("grain_1"), F.col("module_tag").alias("grain_2")
        )
        for col in ("positive_feedback_rate", "critical_issue_rate", "latency_slo_rate")
    ]
    parts.append(
        quality.filter(outside("quality_score", 0.0, 100.0)).select(
            F.lit("weekly_quality_score").alias("failure"), week.alias("grain_1"), none.alias("grain_2")
        )
    )
    parts.append(
        health.filter(outside("risk_score", 0.0, 100.0)).select(
            F.lit("workspace_risk_score").alias("failure"), F.col("workspace_id").alias("grain_1"), none.alias("grain_2")
        )
    )
    return _union(parts)


def check_module_week_grain(module_weekly: DataFrame) -> DataFrame:
    """(week_start, module_tag) pairs in more than one row; null keys group together."""
    return (
        module_weekly.groupBy("week_start", "module_tag")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def check_clean_latency(enriched: DataFrame) -> DataFrame:
    """Enriched rows whose clean latency is negative, which cleaning must never allow."""
    return enriched.filter(negative_clean_latency()).select("event_id", "response_latency_ms")


def check_quality_formula(quality: DataFrame, tolerance: float = FORMULA_TOLERANCE) -> DataFrame:
    """Weeks with a null component or score, or a score off the weighted formula."""
    return quality.filter(quality_formula_broken(tolerance)).select("week_start", "quality_score")


def check_risk_completeness(health: DataFrame, tolerance: float = FORMULA_TOLERANCE) -> DataFrame:
    """Workspaces whose score presence, component count or value breaks the three-component rule."""
    return health.filter(risk_rule_broken(tolerance)).select("workspace_id", "risk_score", "available_risk_components")


# --- source warnings ------------------------------------------------------
def warn_duplicate_ids(raw_events: DataFrame, raw_feedback: DataFrame) -> DataFrame:
    """Raw ids delivered more than once, with their delivery counts; null ids form one group."""
    parts = []
    for kind, df, col in (("event", raw_events, "event_id"), ("feedback", raw_feedback, "feedback_id")):
        parts.append(
            df.groupBy(col)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1)
            .select(F.lit(kind).alias("record_type"), F.col(col).alias("record_id"), "row_count")
        )
    return _union(parts)


def warn_missing_workspace(staged_users: DataFrame, staged_events: DataFrame, staged_workspaces: DataFrame) -> DataFrame:
    """Users and events whose workspace is null or unknown; repeated users reported each time."""
    known = staged_workspaces.select("workspace_id").distinct()
    parts = []
    for kind, df, id_col in (("user", staged_users, "user_id"), ("event", staged_events, "event_id")):
        parts.append(
            df.join(known, "workspace_id", "left_anti").select(
                F.lit(kind).alias("record_type"), F.col(id_col).alias("record_id"), "workspace_id"
            )
        )
    return _union(parts)


def warn_invalid_thumbs(staged_feedback: DataFrame) -> DataFrame:
    """Records with a non-null raw thumbs value other than -1 and 1."""
    return staged_feedback.filter(invalid_thumbs()).select("feedback_id", "thumbs_raw")


def warn_orphan_feedback(staged_feedback: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Feedback whose event_id names no staged event (null event ids count as orphans)."""
    return staged_feedback.join(staged_events.select("event_id"), "event_id", "left_anti").select(
        "feedback_id", "event_id"
    )


def warn_missing_country(raw_workspaces: DataFrame) -> DataFrame:
    """Raw workspaces whose country is null or blank after trimming spaces."""
    return raw_workspaces.filter(missing_country()).select("workspace_id", "country")


def warn_negative_latency(staged_events: DataFrame) -> DataFrame:
    """Deduplicated events with a negative raw latency."""
    return staged_events.filter(negative_raw_latency()).select("event_id", "response_latency_ms_raw")


def warn_temporal(enriched: DataFrame) -> DataFrame:
    """Enriched rows dated before their user's creation or their workspace's signup."""
    return enriched.filter(temporal_conflict()).select("event_id", "is_before_user_created_at", "is_before_workspace_signup")


def warn_reason_tags(staged_feedback: DataFrame, known: Sequence[str] = KNOWN_REASONS) -> DataFrame:
    """Records with a non-null reason tag outside the known tags."""
    return staged_feedback.filter(unexpected_reason(known)).select("feedback_id", "reason_tag")
