"""The fitted prior is the likeliest one, and its limits are handled."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lexpulse.operators.rate_ranking import fit_prior, workspace_rate_ranking


def fitted(positive, valid, times):
    values = []
    for counts in (positive, valid - positive, valid):
        found, index = np.unique(counts, return_inverse=True)
        values.append((found.astype(float), np.bincount(index, times)))
    return fit_prior(*values, bool(((positive > 0) & (positive < valid)).any()))


def likelihood(a, b, positive, valid, times):
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(t * (beta(s + a, n - s + b) - beta(a, b)) for s, n, t in zip(positive, valid, times))


def test_no_other_prior_is_likelier():
    rng = np.random.default_rng(8)
    finite = 0
    for true in [(2, 1), (0.3, 0.2), (8, 3), (40, 10), (0.5, 4)] * 3:
        valid = rng.integers(1, 40, 60)
        positive = rng.binomial(valid, rng.beta(*true, 60))
        times = rng.integers(1, 3, 60)
        mean, weight = fitted(positive, valid, times)
        if math.isinf(weight):
            mean, weight = mean, 1e7
        else:
            finite += 1
        best = likelihood(mean * weight, (1 - mean) * weight, positive, valid, times)
        for m in [mean * 0.999, mean * 0.9, mean, 1 - (1 - mean) * 0.9]:
            for w in weight * np.array([0.01, 0.3, 0.9, 0.999, 1.001, 1.1, 3, 100]):
                assert likelihood(m * w, (1 - m) * w, positive, valid, times) <= best + 1e-6
    assert finite > 10


@pytest.mark.parametrize(
    "positive, valid, expected",
    [
        ([5, 10, 15], [10, 20, 30], (0.5, math.inf)),  # no more spread than chance
        ([3, 7], [3, 7], (1.0, math.inf)),
        ([0, 0], [3, 7], (0.0, math.inf)),
        ([0, 9, 20, 0], [9, 9, 20, 11], None),  # every workspace is all of one kind
    ],
)
def test_limits(positive, valid, expected):
    found = fitted(np.array(positive), np.array(valid), np.ones(len(valid), dtype=int))
    if expected:
        assert found == expected
    else:
        assert found[1] < 1


def test_small_samples_move_less(spark):
    rows = [("few", 1, 0.0), ("many", 60, 0.1), ("usual", 50, 0.8), ("other", 40, 0.9), ("more", 70, 0.7), ("twin", 1, 0.0), ("none", 0, None)]
    health = spark.createDataFrame(rows, "workspace_id string, recent_valid_feedback_count long, recent_positive_feedback_rate double")
    ranked = workspace_rate_ranking(health).collect()
    fair = {r["workspace_id"]: r["fair_rate"] for r in ranked}
    assert [r["fair_rate"] for r in ranked] == sorted(fair.values()) and "none" not in fair
    assert ranked[0]["workspace_id"] == "many" and 0.1 < fair["many"] < fair["few"] == fair["twin"] < fair["more"]
    assert workspace_rate_ranking(health.limit(0)).collect() == []
