"""The history backfill equals recomputing the weekly mart once per cut-off week."""

from __future__ import annotations

from conftest import folder_or_skip

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import event, feedback, raw_tables
from lexpulse.operators import backfill, enrich, marts
from lexpulse.operators.windows import Snapshot
from lexpulse.plans import jobs
from lexpulse.plans.model import QualityModel


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_matches_per_week_recomputation(spark, data_root, folder):
    data_dir = folder_or_skip(data_root, folder)
    got = {(r["as_of_week"], r["week_start"]): r for r in jobs.quality_history_backfill(spark, data_dir).collect()}
    m = QualityModel.from_dir(spark, data_dir)
    weeks = sorted(
        r[0] for r in m.staged_events.filter("event_date is not null").select(F.trunc("event_date", "week")).distinct().collect()
    )
    expected = 0
    for week in weeks:
        cut = week + dt.timedelta(days=6)
        ev = m.staged_events.filter(F.col("event_date") <= F.lit(cut))
        fb = m.staged_feedback.filter(F.to_date("created_at") <= F.lit(cut))
        quality = marts.quality_weekly(enrich.enrich_events(ev, fb, m.staged_users, m.staged_workspaces), Snapshot.of(ev))
        for r in quality.collect():
            expected += 1
            g = got[(week, r["week_start"])]
            assert (g["event_count"], g["valid_feedback_count"]) == (r["event_count"], r["valid_feedback_count"])
            assert g["is_calendar_complete_week"] == r["is_calendar_complete_week"]
            if r["quality_score"] is None:
                assert g["quality_score"] is None
            else:
                assert g["quality_score"] == pytest.approx(r["quality_score"], rel=1e-9, abs=1e-9)
    assert expected == len(got)


def test_feedback_long_after_its_answer_changes_no_week(spark):
    events = [event("e1", "2025-01-06 10:00"), event("e2", "2025-08-04 10:00")]
    late = feedback("f1", "e1", -1, created="2025-07-25 10:00")
    m = QualityModel(raw_tables(spark, events, [late]))
    rows = backfill.quality_history_backfill(m.enriched, m.staged_feedback).collect()
    got = {(str(r["as_of_week"]), str(r["week_start"])): r["valid_feedback_count"] for r in rows}
    assert got == {("2025-01-06", "2025-01-06"): 0, ("2025-08-04", "2025-08-04"): 0}
