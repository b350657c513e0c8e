"""Physical-plan properties that keep the jobs fast on large inputs."""

from __future__ import annotations

import contextlib
import io

import pytest

from lexpulse.operators import checks
from lexpulse.plans import jobs
from lexpulse.plans.model import QualityModel

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_QUERIES = [
    "stage_events", "enrich_events", "module_weekly", "quality_weekly", "workspace_health",
    "module_period_comparison", "workspace_period_intervals", "approx_module_p95_latency",
    "quality_history_backfill", "check_signal_conservation", "profile_temporal", "feedback_reason_mix",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_and_no_cartesian_product(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(op in plan for op in PYTHON_OPERATORS)
    assert "CartesianProduct" not in plan


def test_dedup_limits_rows_before_the_shuffle(spark, small_dir):
    plan = plan_text(jobs.stage_events(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_enrichment_does_not_read_free_text(spark, small_dir):
    plan = plan_text(jobs.enrich_events(spark, small_dir))
    feedback_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "feedback_id" in line]
    assert feedback_scans and not any("free_text" in line for line in feedback_scans)


def test_window_filter_uses_the_scalar_anchor(spark, small_dir):
    plan = plan_text(jobs.quality_weekly(spark, small_dir))
    assert "Subquery" in plan
    anchor_scans = [line for line in plan.splitlines() if "ReadSchema: struct<event_id:string,created_at:timestamp>" in line]
    assert anchor_scans  # the anchor reads two columns only


def test_checks_on_stored_tables_read_only_what_they_need(spark, small_dir):
    m = QualityModel.from_dir(spark, small_dir).materialized()
    plan = plan_text(checks.check_clean_latency(m.enriched).select("event_id"))
    assert "ReadSchema: struct<event_id:string,response_latency_ms:bigint>" in plan
    plan = plan_text(checks.warn_orphan_feedback(m.staged_feedback, m.staged_events).select("feedback_id"))
    assert "ReadSchema: struct<event_id:string>" in plan and "free_text" not in plan
