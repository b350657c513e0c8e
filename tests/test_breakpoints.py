"""Breakpoints are the best of all possible splits, and show up in invented ratings."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from builders import event, feedback, raw_tables
from lexpulse.operators.breakpoints import likeliest_cuts, quality_breakpoints
from lexpulse.plans.model import QualityModel


def likelihood(up, n):
    return sum(x * math.log(x / n) for x in (up, n - up) if x)


def worth(cuts, positive, valid):
    """Log-likelihood less ln(n) per break; None if a segment has too few ratings."""
    bounds = [*cuts, len(valid)]
    parts = [(sum(positive[a:b]), sum(valid[a:b])) for a, b in zip(bounds, bounds[1:])]
    if len(parts) > 1 and min(n for _, n in parts) < 10:
        return None
    return sum(likelihood(*p) for p in parts) - (len(parts) - 1) * math.log(sum(valid))


def test_no_split_is_better():
    rng = np.random.default_rng(3)
    split = 0
    for days in [1, 2, 3, 5, 8, 11] * 12:
        valid = rng.integers(1, 25, days)
        positive = rng.binomial(valid, np.repeat(rng.random(days), 4)[:days])
        cuts = likeliest_cuts(positive, valid)
        every = (worth((0, *c), positive, valid) for k in range(days) for c in itertools.combinations(range(1, days), k))
        assert worth(cuts, positive, valid) == pytest.approx(max(w for w in every if w is not None), abs=1e-9)
        split += len(cuts) > 1
    assert split > 10


def test_a_shift_is_found_on_its_day(spark):
    start, events, ratings = dt.datetime(2025, 10, 6, 9), [], []
    for day in range(20):
        for i in range(10):
            name = f"{day}-{i}"
            events.append(event(name, start + dt.timedelta(days=day), module="civile" if i else None))
            ratings.append(feedback(name, name, 1 if i < (9 if day < 12 else 3) else -1))
    m = QualityModel(raw_tables(spark, events, ratings))
    rows = {(r["module_tag"], r["segment_start"]): r for r in quality_breakpoints(m.recent, m.snapshot).collect()}
    first, shift = start.date(), start.date() + dt.timedelta(days=12)
    assert set(rows) == {(None, first), ("civile", first), ("civile", shift)}
    late = rows["civile", shift]
    assert (late["segment_end"], late["valid_feedback_count"]) == (first + dt.timedelta(days=19), 72)
    assert late["change_pp"] == pytest.approx(100 * (2 / 9 - 8 / 9))
    assert rows["civile", first]["segment_end"] == shift - dt.timedelta(days=1) and rows["civile", first]["change_pp"] is None
    assert quality_breakpoints(m.recent.limit(0), m.snapshot).count() == 0
