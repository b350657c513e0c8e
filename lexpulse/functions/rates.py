"""Ratios that are null instead of failing or infinite on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def weighted_score(parts: list[tuple[float, Column]], scale: float = 100.0) -> Column:
    """scale * (w1 * c1 + w2 * c2 + ...); null when any part is null."""
    total = None
    for weight, col in parts:
        term = F.lit(weight) * col
        total = term if total is None else total + term
    return F.lit(scale) * total
