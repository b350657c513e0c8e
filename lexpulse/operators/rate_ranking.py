"""Satisfaction of workspaces on a scale that is fair to small ones."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.functions.rates import ratio


def _digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of ln gamma for positive numbers: its asymptotic series ten further on, less the ten steps."""
    x = np.atleast_1d(np.asarray(x, dtype=float))
    steps = (1 / (x[:, None] + np.arange(10))).sum(axis=1)
    x = x + 10
    y = 1 / x**2
    return np.log(x) - 0.5 / x - y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y * (1 / 240 - y / 132)))) - steps


def _falls_at(slope, low: float, high: float) -> float:
    """Where a slope turns from positive to negative, by halving."""
    for _ in range(50):
        middle = (low + high) / 2
        if not low < middle < high:
            break
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return (low + high) / 2


Counts = tuple[np.ndarray, np.ndarray]


def fit_prior(ups: Counts, downs: Counts, totals: Counts, mixed: bool) -> tuple[float, float]:
    """Mean and weight (a / (a + b), a + b) of the Beta distribution that makes the ratings of all workspaces likeliest.

    ``ups``, ``downs`` and ``totals`` have the different numbers of positive, negative and all ratings that a workspace
    has, and how many workspaces have each; ``mixed`` says whether any workspace has both kinds. The weight is ``inf``
    where all workspaces are best described by one rate, and 0 where each is described by its own.
    """
    up, down = (float(values @ times) for values, times in (ups, downs))
    pooled = up / (up + down)
    if pooled in (0.0, 1.0):
        return pooled, math.inf

    def rising(x: float, counts: np.ndarray, own: np.ndarray) -> float:
        return float(own @ (_digamma(x + counts) - _digamma(x)))

    def mean_at(weight: float) -> float:
        slope = lambda m: rising(m * weight, *ups) - rising((1 - m) * weight, *downs)
        return _falls_at(slope, 0.0, 1.0)

    def slope_at(log_weight: float) -> float:
        weight = math.exp(log_weight)
        m = mean_at(weight)
        return m * rising(m * weight, *ups) + (1 - m) * rising((1 - m) * weight, *downs) - rising(weight, *totals)

    def likelihood(weight: float) -> float:
        m = mean_at(weight)
        gain = lambda x, counts, own: sum(t * (math.lgamma(x + c) - math.lgamma(x)) for c, t in zip(counts, own))
        return gain(m * weight, *ups) + gain((1 - m) * weight, *downs) - gain(weight, *totals)

    # The likelihood can have several peaks; each lies between two points of this grid.
    grid = np.linspace(-14, 16, 31)
    slopes = [slope_at(x) for x in grid]
    peaks = [math.exp(_falls_at(slope_at, a, b)) for a, b, p, q in zip(grid, grid[1:], slopes, slopes[1:]) if p > 0 >= q]
    one_rate = up * math.log(pooled) + down * math.log1p(-pooled)
    own_rates = -math.inf if mixed else likelihood(math.exp(grid[0]))
    best = max([(likelihood(w), w) for w in peaks] + [(one_rate, math.inf), (own_rates, 0.0)])[1]
    return (pooled, best) if best in (0.0, math.inf) else (mean_at(best), best)


def workspace_rate_ranking(health: DataFrame) -> DataFrame:
    """Workspaces with recent ratings by ``fair_rate``, lowest first: their positive rate drawn to that of all.

    Each workspace's true rate is taken to come from one Beta distribution, fitted to all of them. A few ratings then
    move a workspace little, many ratings move it to its own rate.
    """
    n, own = F.col("recent_valid_feedback_count"), F.col("valid_feedback_count")
    positive = F.round(F.col("recent_positive_feedback_rate") * n).cast("bigint")
    rated = health.filter(n > 0).select("workspace_id", n.alias("valid_feedback_count"), positive.alias("positive"))
    # Different counts add up to about half the square of their number, so this table has no more rows than the root of all ratings, a few times over.
    kinds = {"up": F.col("positive"), "down": own - F.col("positive"), "all": own}
    each = rated.select(F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), c.alias("count")) for kind, c in kinds.items()))).alias("x"))
    found = each.groupBy("x.kind", "x.count").agg(F.count("*").alias("times")).toPandas()
    mean, weight = 0.5, 0.0
    if len(found):
        parts = (found[found["kind"] == kind] for kind in kinds)
        mixed = not rated.filter((F.col("positive") > 0) & (F.col("positive") < own)).isEmpty()
        mean, weight = fit_prior(*((part["count"].to_numpy(float), part["times"].to_numpy(float)) for part in parts), mixed)
    rate = ratio(F.col("positive"), own)
    fair = F.lit(mean) if weight == math.inf else (F.col("positive") + mean * weight) / (own + weight)
    return rated.select("workspace_id", "valid_feedback_count", rate.alias("positive_feedback_rate"), fair.alias("fair_rate")).orderBy(
        "fair_rate", "workspace_id"
    )
