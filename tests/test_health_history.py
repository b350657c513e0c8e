"""The health history equals computing workspace health once per cut-off week."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import folder_or_skip
from pyspark.sql import functions as F

from compare import diff_rows
from lexpulse.operators import enrich, marts
from lexpulse.operators.health_history import COLUMNS
from lexpulse.operators.windows import Snapshot
from lexpulse.plans import jobs
from lexpulse.plans.model import QualityModel


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_per_week_recomputation(spark, data_root, folder):
    data_dir = folder_or_skip(data_root, folder)
    history = jobs.workspace_health_history(spark, data_dir).collect()
    m = QualityModel.from_dir(spark, data_dir)
    events, ratings = m.staged_events.checkpoint(), m.staged_feedback.checkpoint()
    weeks = sorted({r["as_of_week"] for r in history})
    assert weeks == sorted(r[0] for r in events.select(F.trunc("event_date", "week")).dropna().distinct().collect())
    for week in {weeks[0], weeks[len(weeks) // 2], weeks[-2], weeks[-1]}:
        cut = F.lit(week + dt.timedelta(days=6))
        known = events.filter(F.col("event_date") <= cut)
        given = ratings.filter(F.to_date("created_at") <= cut)
        enriched = enrich.enrich_events(known, given, m.staged_users, m.staged_workspaces)
        health = marts.workspace_health(enriched, m.staged_workspaces, Snapshot.of(known))
        expected = [tuple(r) for r in health.select("workspace_id", *COLUMNS).collect()]
        assert diff_rows(expected, [tuple(r)[1:] for r in history if r["as_of_week"] == week]) == []
