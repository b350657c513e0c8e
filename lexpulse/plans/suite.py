"""The 40 data checks of a build, wired to a ``QualityModel``.

26 declared column checks (7 unique, 13 not null, 4 accepted values, 2
relationships), 6 build invariants and 8 source warnings. Errors gate
publishing; warnings are reported only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.operators import checks
from lexpulse.plans.model import QualityModel

ERROR = "error"
WARNING = "warning"


def unique_targets(m: QualityModel) -> list[checks.Target]:
    return [
        ("stage_events", m.staged_events, "event_id"),
        ("stage_feedback", m.staged_feedback, "feedback_id"),
        ("stage_users", m.staged_users, "user_id"),
        ("stage_workspaces", m.staged_workspaces, "workspace_id"),
        ("enrich_events", m.enriched, "event_id"),
        ("workspace_health", m.workspace_health, "workspace_id"),
        ("quality_weekly", m.quality_weekly, "week_start"),
    ]


def not_null_targets(m: QualityModel) -> list[checks.Target]:
    return [
        ("stage_events", m.staged_events, "event_id"),
        ("stage_events", m.staged_events, "user_id"),
        ("stage_events", m.staged_events, "module_tag"),
        ("stage_feedback", m.staged_feedback, "feedback_id"),
        ("stage_feedback", m.staged_feedback, "event_id"),
        ("stage_users", m.staged_users, "user_id"),
        ("stage_users", m.staged_users, "workspace_id"),
        ("stage_workspaces", m.staged_workspaces, "workspace_id"),
        ("enrich_events", m.enriched, "event_id"),
        ("module_weekly", m.module_weekly, "week_start"),
        ("module_weekly", m.module_weekly, "module_tag"),
        ("workspace_health", m.workspace_health, "workspace_id"),
        ("quality_weekly", m.quality_weekly, "week_start"),
    ]


def accepted_targets(m: QualityModel) -> list[tuple]:
    return [
        ("stage_events", m.staged_events, "module_tag", checks.ACCEPTED_MODULES),
        ("stage_feedback", m.staged_feedback, "thumbs", checks.ACCEPTED_THUMBS),
        ("stage_workspaces", m.staged_workspaces, "country", checks.ACCEPTED_COUNTRIES),
        ("workspace_health", m.workspace_health, "risk_confidence", checks.ACCEPTED_CONFIDENCE),
    ]


def relationship_children(m: QualityModel) -> list[tuple[str, DataFrame]]:
    return [("stage_events", m.staged_events), ("enrich_events", m.enriched)]


def check_unique(m: QualityModel) -> DataFrame:
    return checks.check_unique(unique_targets(m))


def check_not_null(m: QualityModel) -> DataFrame:
    return checks.check_not_null(not_null_targets(m))


def check_accepted_values(m: QualityModel) -> DataFrame:
    return checks.check_accepted_values(accepted_targets(m))


def check_relationships(m: QualityModel) -> DataFrame:
    return checks.check_relationships(relationship_children(m), m.staged_users)


def invariant_checks(m: QualityModel) -> dict[str, DataFrame]:
    """The six build invariants by report name."""
    return {
        "signal_conservation": checks.check_signal_conservation(m.enriched, m.module_weekly),
        "metric_ranges": checks.check_metric_ranges(m.module_weekly, m.quality_weekly, m.workspace_health),
        "module_week_grain": checks.check_module_week_grain(m.module_weekly),
        "clean_latency": checks.check_clean_latency(m.enriched),
        "quality_formula": checks.check_quality_formula(m.quality_weekly),
        "risk_completeness": checks.check_risk_completeness(m.workspace_health),
    }


def warning_checks(m: QualityModel) -> dict[str, DataFrame]:
    """The eight source warnings by report name."""
    return {
        "warn_duplicate_ids": checks.warn_duplicate_ids(m.raw.events, m.raw.feedback),
        "warn_missing_workspace": checks.warn_missing_workspace(m.staged_users, m.staged_events, m.staged_workspaces),
        "warn_invalid_thumbs": checks.warn_invalid_thumbs(m.staged_feedback),
        "warn_orphan_feedback": checks.warn_orphan_feedback(m.staged_feedback, m.staged_events),
        "warn_missing_country": checks.warn_missing_country(m.raw.workspaces),
        "warn_negative_latency": checks.warn_negative_latency(m.staged_events),
        "warn_temporal": checks.warn_temporal(m.enriched),
        "warn_reason_tags": checks.warn_reason_tags(m.staged_feedback),
    }


def _row(name: str, severity: str, failures) -> DataFrame:
    return failures.select(
        F.lit(name).alias("check_name"),
        F.lit(severity).alias("severity"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )


def _predicate_checks(m: QualityModel) -> list[tuple[DataFrame, list[tuple[str, object]]]]:
    """Checks that count offending rows of one table, grouped by the table they scan."""

    def nn(table: str, col: str):
        return f"not_null:{table}.{col}", F.col(col).isNull()

    def acc(table: str, col: str, accepted):
        return f"accepted:{table}.{col}", checks.not_accepted(col, accepted)

    module_ranges = [("metric_ranges", checks.outside(c, 0.0, 1.0)) for c in checks.MODULE_RANGE_RULES]
    return [
        (m.staged_events, [
            nn("stage_events", "event_id"), nn("stage_events", "user_id"), nn("stage_events", "module_tag"),
            acc("stage_events", "module_tag", checks.ACCEPTED_MODULES),
            ("warn_negative_latency", checks.negative_raw_latency()),
        ]),
        (m.staged_feedback, [
            nn("stage_feedback", "feedback_id"), nn("stage_feedback", "event_id"),
            acc("stage_feedback", "thumbs", checks.ACCEPTED_THUMBS),
            ("warn_invalid_thumbs", checks.invalid_thumbs()),
            ("warn_reason_tags", checks.unexpected_reason()),
        ]),
        (m.staged_users, [nn("stage_users", "user_id"), nn("stage_users", "workspace_id")]),
        (m.staged_workspaces, [
            nn("stage_workspaces", "workspace_id"), acc("stage_workspaces", "country", checks.ACCEPTED_COUNTRIES),
        ]),
        (m.raw.workspaces, [("warn_missing_country", checks.missing_country())]),
        (m.enriched, [
            nn("enrich_events", "event_id"),
            ("signal_conservation", checks.event_counts_broken()),
            ("clean_latency", checks.negative_clean_latency()),
            ("warn_temporal", checks.temporal_conflict()),
        ]),
        (m.module_weekly, [
            nn("module_weekly", "week_start"), nn("module_weekly", "module_tag"),
            ("signal_conservation", checks.conservation_broken()),
            *module_ranges,
        ]),
        (m.quality_weekly, [
            nn("quality_weekly", "week_start"),
            ("metric_ranges", checks.outside("quality_score", 0.0, 100.0)),
            ("quality_formula", checks.quality_formula_broken()),
        ]),
        (m.workspace_health, [
            nn("workspace_health", "workspace_id"),
            acc("workspace_health", "risk_confidence", checks.ACCEPTED_CONFIDENCE),
            ("metric_ranges", checks.outside("risk_score", 0.0, 100.0)),
            ("risk_completeness", checks.risk_rule_broken()),
        ]),
    ]


def _predicate_counts(m: QualityModel) -> DataFrame:
    """(check_name, failures) for all row-predicate checks, one aggregation pass per table."""
    parts = []
    for df, preds in _predicate_checks(m):
        counted = df.agg(*[F.count_if(p).alias(f"_c{i}") for i, (_, p) in enumerate(preds)])
        cells = [F.struct(F.lit(n).alias("check_name"), F.col(f"_c{i}").alias("failures")) for i, (n, _) in enumerate(preds)]
        parts.append(counted.select(F.inline(F.array(*cells))))
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.groupBy("check_name").agg(F.sum("failures").alias("failures"))


def check_report(m: QualityModel) -> DataFrame:
    """One row per check: name, severity, number of failures and pass or fail.

    Row-predicate checks are counted together, one aggregation per table they
    read; the key, relationship and grain checks keep their own grouped or
    anti-join plans. Run it over a ``materialized()`` model so that all checks
    read written staged, enriched and mart tables instead of recomputing them.
    """
    counted = _predicate_counts(m)
    rows: list[DataFrame] = [
        counted.select(
            "check_name",
            F.when(F.col("check_name").startswith("warn_"), F.lit(WARNING)).otherwise(F.lit(ERROR)).alias("severity"),
            F.col("failures").cast("bigint").alias("failures"),
        )
    ]
    for table, df, col in unique_targets(m):
        offending = checks.check_unique([(table, df, col)])
        rows.append(_row(f"unique:{table}.{col}", ERROR, offending.agg(F.count(F.lit(1)).alias("failures"))))
    for table, child in relationship_children(m):
        offending = checks.check_relationships([(table, child)], m.staged_users)
        rows.append(_row(f"relationship:{table}.user_id", ERROR, offending.agg(F.sum("row_count").alias("failures"))))
    grouped = {
        "module_week_grain": (ERROR, checks.check_module_week_grain(m.module_weekly)),
        "warn_duplicate_ids": (WARNING, checks.warn_duplicate_ids(m.raw.events, m.raw.feedback)),
        "warn_missing_workspace": (
            WARNING, checks.warn_missing_workspace(m.staged_users, m.staged_events, m.staged_workspaces)
        ),
        "warn_orphan_feedback": (WARNING, checks.warn_orphan_feedback(m.staged_feedback, m.staged_events)),
    }
    for name, (severity, offending) in grouped.items():
        rows.append(_row(name, severity, offending.agg(F.count(F.lit(1)).alias("failures"))))
    report = reduce(lambda a, b: a.unionByName(b), rows)
    return report.withColumn("status", F.when(F.col("failures") > 0, F.lit("fail")).otherwise(F.lit("pass")))


def blocking_failures(report: DataFrame) -> DataFrame:
    """Error checks that failed; publishing proceeds only when this is empty."""
    return report.filter((F.col("severity") == ERROR) & (F.col("failures") > 0))
