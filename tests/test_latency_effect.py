"""The gain from faster answers, worked out by hand."""

from __future__ import annotations

import pytest

from builders import event, feedback, raw_tables
from lexpulse.operators.latency_effect import feedback_latency_effect
from lexpulse.plans.model import QualityModel


def test_gain_of_the_slow_band(spark):
    day = "2025-10-01 10:00"
    events = [event("e1", day, latency=100), event("e2", day, latency=6000), event("e3", day, latency=900000)]
    ratings = [feedback("f1", "e1", 1, created=day), feedback("f2", "e2", -1, created=day), feedback("f3", "gone", 1, created=day)]
    m = QualityModel(raw_tables(spark, events, ratings))
    rows = {r["latency_band"]: r for r in feedback_latency_effect(m.staged_events, m.staged_feedback).collect()}
    assert rows["within_slo"]["potential_gain_pp"] == 0
    # Half of all ratings are in the slow band, and its rate is 0 instead of 1.
    assert rows["slow"]["potential_gain_pp"] == pytest.approx(50)
    assert (rows["ceiling"]["event_count"], rows["ceiling"]["potential_gain_pp"]) == (1, None)
