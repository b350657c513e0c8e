"""Enrichment grain, windows and mart formulas on hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import event, feedback, raw_tables, rows
from lexpulse.operators import marts
from lexpulse.operators.windows import snapshot_window
from lexpulse.plans.model import QualityModel


def test_feedback_counts_and_missing_parents(spark):
    raw = raw_tables(
        spark,
        [event("e1", "2025-10-01 10:00"), event("e2", "2025-10-01 10:00", user="ghost", ws="nowhere")],
        [feedback("f1", "e1", 1, reason="hallucination"), feedback("f2", "e1", -1, reason="hallucination"),
         feedback("f3", "e1", 0, reason="hallucination"), feedback("f4", "orphan", 1)],
    )
    out = {r["event_id"]: r for r in rows(QualityModel(raw).enriched)}
    e1 = out["e1"]
    assert (e1["feedback_record_count"], e1["valid_feedback_count"], e1["critical_issue_count"]) == (3, 2, 2)
    assert e1["hallucination_count"] == 2 and e1["wrong_answer_count"] == 0
    e2 = out["e2"]
    assert e2["feedback_record_count"] == 0 and e2["is_missing_user"] and e2["is_missing_workspace"]
    assert e2["is_before_user_created_at"] is None and e2["is_before_workspace_signup"] is None
    assert len(out) == 2


def test_repeated_user_multiplies_events(spark):
    users = [("u1", "w1", "lawyer", "2020-01-01T00:00:00Z", False)] * 2
    raw = raw_tables(spark, [event("e1", "2025-10-01 10:00")], users=users)
    assert QualityModel(raw).enriched.count() == 2


def test_sunday_and_monday_fall_in_different_weeks(spark):
    raw = raw_tables(spark, [event("a", "2025-11-09 23:59:59"), event("b", "2025-11-10 00:00:00")])
    out = {r["event_id"]: r["week_start"] for r in rows(QualityModel(raw).enriched)}
    assert out == {"a": dt.date(2025, 11, 3), "b": dt.date(2025, 11, 10)}


def test_snapshot_window_bounds(spark):
    raw = raw_tables(spark, [event("a", "2026-04-19 08:00"), event("b", "2026-03-01 08:00")])
    r = rows(snapshot_window(raw.events))[0]
    assert r["dataset_anchor_date"] == dt.date(2026, 4, 19) and r["anchor_is_week_end"] is True
    assert (r["previous_4w_start"], r["previous_4w_end"]) == (dt.date(2026, 2, 23), dt.date(2026, 3, 22))
    assert (r["recent_4w_start"], r["recent_4w_end"]) == (dt.date(2026, 3, 23), dt.date(2026, 4, 19))


def test_module_weekly_slo_and_exact_p95(spark):
    evs = [event(f"e{i}", "2025-10-01 10:00", latency=lat) for i, lat in enumerate([-1, 0, 5000, 5001, None])]
    evs += [event(f"p{i}", "2025-10-08 10:00", module="penale", latency=lat) for i, lat in enumerate([1, 2, 10, None])]
    m = QualityModel(raw_tables(spark, evs))
    out = {(r["module_tag"], r["week_start"]): r for r in rows(m.module_weekly)}
    civ = out[("civile", dt.date(2025, 9, 29))]
    assert civ["valid_latency_count"] == 3 and civ["latency_slo_rate"] == pytest.approx(2 / 3)
    assert civ["positive_feedback_rate"] is None and civ["is_calendar_complete_week"] is True
    pen = out[("penale", dt.date(2025, 10, 6))]
    assert pen["p95_latency_ms"] == pytest.approx(9.2) and pen["is_calendar_complete_week"] is False


def test_trailing_window_and_periods(spark):
    # Anchor week A = 2025-11-10; A-50 is outside, A-49 and A-22 are previous, A-21 is recent.
    a = dt.date(2025, 11, 10)
    dates = {"out": a - dt.timedelta(days=50), "p1": a - dt.timedelta(days=49), "p2": a - dt.timedelta(days=22),
             "r1": a - dt.timedelta(days=21), "now": a}
    evs = [event(k, f"{d.isoformat()} 12:00") for k, d in dates.items()]
    m = QualityModel(raw_tables(spark, evs))
    weeks = {r["week_start"] for r in rows(m.quality_weekly)}
    assert min(weeks) == a - dt.timedelta(days=49)
    health = rows(m.workspace_health)[0]
    assert (health["previous_event_count"], health["recent_event_count"]) == (2, 2)


def test_quality_score_published_vector(spark):
    df = spark.createDataFrame([(10, 6, 20, 93, 102)], "pos long, crit long, valid long, slo long, lat long")
    pos = F.col("pos") / F.col("valid")
    avoid = F.lit(1.0) - F.col("crit") / F.col("valid")
    slo = F.col("slo") / F.col("lat")
    score = df.select(marts.quality_score(pos, avoid, slo).alias("s")).first()["s"]
    assert score == pytest.approx(64.235294, abs=1e-6)


def test_week_without_valid_feedback_has_null_score(spark):
    m = QualityModel(raw_tables(spark, [event("e1", "2025-10-01 10:00")]))
    assert rows(m.quality_weekly)[0]["quality_score"] is None


def test_confidence_tiers(spark):
    df = spark.createDataFrame(
        [(30, 30, 10, 10), (29, 30, 10, 10), (10, 10, 3, 3), (10, 10, 2, 3)], "re long, pe long, rv long, pv long"
    )
    tiers = [r[0] for r in df.select(marts.confidence_tier(F.col("re"), F.col("pe"), F.col("rv"), F.col("pv"))).collect()]
    assert tiers == ["high", "medium", "medium", "low"]


def _health_case(spark):
    # w_prev is active only in the previous period; w_idle never; w_both in both.
    a = dt.date(2025, 11, 10)
    prev_day = (a - dt.timedelta(days=40)).isoformat() + " 12:00"
    rec_day = (a - dt.timedelta(days=3)).isoformat() + " 12:00"
    evs = [event("p1", prev_day, ws="w_prev"), event("b1", prev_day, ws="w_both"), event("b2", rec_day, ws="w_both"),
           event("x1", rec_day, ws="unknown_ws")]
    fbs = [feedback("f1", "p1", 1), feedback("f2", "b1", 1), feedback("f3", "b2", -1)]
    wss = [(w, "IT", "pro", "1-5", dt.date(2020, 1, 1)) for w in ("w_prev", "w_idle", "w_both")]
    users = [("u1", "w_both", "lawyer", "2020-01-01T00:00:00Z", False)]
    return {r["workspace_id"]: r for r in rows(QualityModel(raw_tables(spark, evs, fbs, users, wss)).workspace_health)}


def test_silent_workspace_has_no_score(spark):
    h = _health_case(spark)
    p = h["w_prev"]
    assert p["relative_engagement_deterioration"] == 1.0 and p["satisfaction_deterioration"] is None
    assert p["available_risk_components"] == 1 and p["risk_score"] is None and p["risk_confidence"] == "low"
    idle = h["w_idle"]
    assert (idle["recent_event_count"], idle["previous_event_count"], idle["available_risk_components"]) == (0, 0, 0)
    assert idle["recent_platform_activity_share"] == 0.0 and idle["risk_confidence"] == "low"


def test_unknown_workspace_counts_in_totals(spark):
    h = _health_case(spark)
    b = h["w_both"]
    assert b["recent_platform_activity_share"] == pytest.approx(0.5)  # one of two recent events
    assert b["previous_platform_activity_share"] == pytest.approx(0.5)
    assert b["satisfaction_deterioration"] == pytest.approx(1.0)
    assert b["risk_score"] == pytest.approx(100 * (0.5 * 1.0 + 0.3 * 0.0 + 0.2 * 0.0))
