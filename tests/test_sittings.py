"""Sittings, matched ratings and forecasts worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import event, feedback, raw_tables, ts
from lexpulse.operators.orphan_match import orphan_rating_match
from lexpulse.operators.rating_delay import rating_delay_forecast
from lexpulse.operators.sittings import question_sittings
from lexpulse.plans.model import QualityModel


def test_a_pause_ends_a_sitting(spark):
    events = [
        event("a", "2025-10-01 10:00"), event("b", "2025-10-01 10:29"), event("c", "2025-10-01 10:58", module="penale"),
        event("d", "2025-10-01 11:40"), event("e", "2025-10-01 10:10", user="u2"), event("f", "2025-10-01 10:10", user=None),
    ]
    m = QualityModel(raw_tables(spark, events, [feedback("1", "c", -1), feedback("2", "a", 1), feedback("3", "c", -1)]))
    found = [tuple(r) for r in question_sittings(m.staged_events, m.staged_feedback).orderBy("user_id", "first_question_at").collect()]
    assert found == [
        ("u1", ts("2025-10-01 10:00"), ts("2025-10-01 10:58"), 3, 2, 1, True),
        ("u1", ts("2025-10-01 11:40"), ts("2025-10-01 11:40"), 1, 1, 0, False),
        ("u2", ts("2025-10-01 10:10"), ts("2025-10-01 10:10"), 1, 1, 0, False),
    ]


def test_an_unknown_answer_is_matched_to_the_last_one_before(spark):
    events = [event("a", "2025-10-01 10:00"), event("b", "2025-10-01 11:00"), event("c", "2025-10-01 11:00"), event("x", "2025-10-01 09:00", user="u2")]
    ratings = [
        feedback("1", "gone", -1, created="2025-10-01 10:59:59"), feedback("2", "gone", 1, created="2025-10-01 11:00"),
        feedback("3", "gone", 1, created="2025-10-01 09:59"), feedback("4", "a", 1), feedback("5", "gone", 1, user=None), feedback("6", "gone", 0),
    ]
    m = QualityModel(raw_tables(spark, events, ratings))
    found = {r["feedback_id"]: (r["matched_event_id"], r["seconds_since_answer"]) for r in orphan_rating_match(m.staged_events, m.staged_feedback).collect()}
    assert found == {"1": ("a", 3599), "2": ("c", 0), "3": (None, None)}


def test_young_weeks_grow_like_older_ones(spark):
    monday = dt.datetime(2025, 9, 1, 12)
    events, ratings = [], []
    # By delay in weeks: the first week had 4, 2 and 1 ratings, the second 4 and 4, the third 8.
    for week, delays in enumerate([(4, 2, 1), (4, 4), (8,), (5,)]):
        events += [event(f"{week}-{i}", monday + dt.timedelta(weeks=week, days=2 * i)) for i in range(3)]
        for delay, n in enumerate(delays):
            ratings += [feedback(f"{week}-{delay}-{i}", f"{week}-0", 1, created=monday + dt.timedelta(weeks=week + delay)) for i in range(n)]
    m = QualityModel(raw_tables(spark, events, ratings))
    rows = rating_delay_forecast(m.staged_events, m.staged_feedback, m.snapshot.anchor_date).orderBy("week_start").collect()
    # The fourth week is not over. From delay 0 to 1 ratings grew from 8 to 14, from 1 to 2 from 6 to 7.
    assert [tuple(r)[1:3] for r in rows] == [(3, 7), (3, 8), (3, 8)]
    assert [r[3] for r in rows] == pytest.approx([7, 8 * 7 / 6, 8 * 14 / 8 * 7 / 6])
