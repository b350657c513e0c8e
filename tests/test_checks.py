"""Each check fires on corrupted input and stays silent on clean input."""

from __future__ import annotations

import datetime as dt

from builders import event, feedback, raw_tables, rows
from lexpulse.operators import checks
from lexpulse.plans import suite
from lexpulse.plans.model import QualityModel


def _clean(spark):
    return raw_tables(spark, [event("e1", "2025-10-01 10:00"), event("e2", "2025-10-02 10:00")],
                      [feedback("f1", "e1", 1), feedback("f2", "e2", -1, reason="slow")])


def test_clean_build_has_no_error_failures(spark):
    report = suite.check_report(QualityModel(_clean(spark)).materialized())
    out = {r["check_name"]: r for r in rows(report)}
    assert len(out) == 40
    assert sum(r["severity"] == "warning" for r in out.values()) == 8
    failing = {n for n, r in out.items() if r["severity"] == "error" and r["failures"] > 0}
    # Two events in a week but no latency issue; every week has valid feedback.
    assert failing == set()
    assert all(r["status"] == ("fail" if r["failures"] else "pass") for r in out.values())


def test_dirty_build_fires_the_right_checks(spark):
    raw = raw_tables(
        spark,
        [event("e1", "2025-10-01 10:00", module="unknown_area", latency=-5, user=None),
         event("e1", "2025-10-01 09:00"), event("e2", "2025-10-02 10:00", user="ghost", ws=None)],
        [feedback("f1", "e1", 2, reason="outdated_source"), feedback("f2", "nope", 1)],
        users=[("u1", "w1", "lawyer", "2020-01-01T00:00:00Z", False)] * 2 + [("u2", "wx", "admin", None, True)],
        workspaces=[("w1", " ", "pro", "1-5", dt.date(2020, 1, 1)), ("w2", "FR", "free", "1-5", None)],
    )
    out = {r["check_name"]: r["failures"] for r in rows(suite.check_report(QualityModel(raw).materialized()))}
    assert out["unique:stage_users.user_id"] == 1
    assert out["not_null:stage_events.user_id"] == 1
    assert out["accepted:stage_events.module_tag"] == 1
    assert out["accepted:stage_feedback.thumbs"] == 0  # invalid thumbs are nulled, so they pass here
    assert out["accepted:stage_workspaces.country"] == 1
    assert out["relationship:stage_events.user_id"] == 1
    assert out["relationship:enrich_events.user_id"] == 1
    assert out["quality_formula"] >= 1
    assert out["warn_duplicate_ids"] == 1
    assert out["warn_invalid_thumbs"] == 1
    assert out["warn_orphan_feedback"] == 1
    assert out["warn_missing_country"] == 1
    assert out["warn_negative_latency"] == 1
    assert out["warn_reason_tags"] == 1
    assert out["warn_missing_workspace"] == 2  # user u2 in unknown wx, event e2 with no workspace


def test_invariant_checks_fire_on_corrupted_marts(spark):
    m = QualityModel(_clean(spark))
    broken_weeks = m.quality_weekly.withColumn("quality_score", m.quality_weekly.quality_score + 1)
    assert checks.check_quality_formula(broken_weeks).count() == 1
    broken_modules = m.module_weekly.withColumn("positive_feedback_rate", m.module_weekly.positive_feedback_rate + 2)
    assert checks.check_metric_ranges(broken_modules, m.quality_weekly, m.workspace_health).count() >= 1
    doubled = m.module_weekly.unionByName(m.module_weekly)
    assert checks.check_module_week_grain(doubled).count() == m.module_weekly.count()
    broken_enriched = m.enriched.withColumn("critical_issue_count", m.enriched.valid_feedback_count + 1)
    assert checks.check_signal_conservation(broken_enriched, m.module_weekly).count() == 2
    broken_health = m.workspace_health.withColumn("available_risk_components", m.workspace_health.available_risk_components + 5)
    assert checks.check_risk_completeness(broken_health).count() == m.workspace_health.count()
    negative = m.enriched.withColumn("response_latency_ms", -m.enriched.response_latency_ms)
    assert checks.check_clean_latency(negative).count() == 2
