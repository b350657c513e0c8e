"""Distinct users over any range of days, from stored daily sketches instead of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch has 2^14 registers: a standard error of 0.8 % in at most 16 KB, however many users there are.
PRECISION = 14


def daily_sketches(staged_events: DataFrame) -> DataFrame:
    """Per day, mergeable sketches of the users and workspaces that asked something."""
    ids = {"users": "user_id", "workspaces": "workspace_id"}
    return staged_events.filter("event_date is not null").groupBy("event_date").agg(
        *(F.hll_sketch_agg(id_, PRECISION).alias(name) for name, id_ in ids.items())
    )


def active_by_range(sketches: DataFrame, lengths: Sequence[int] = (7, 28)) -> DataFrame:
    """Per Sunday and length in days: how many users and workspaces were active in the days up to it, about.

    Ranges overlap, so their counts cannot be added up from days; merged sketches count everyone once.
    """
    sunday = F.date_add(F.trunc("event_date", "week"), 6)

    def ranges(length: int):
        ends = F.sequence(sunday, F.greatest(sunday, F.date_add("event_date", length - 1)), F.expr("interval 7 days"))
        return F.transform(ends, lambda end: F.struct(end.alias("range_end"), F.lit(length).alias("days")))

    ranged = sketches.select("*", F.inline(F.concat(*(ranges(length) for length in lengths)))).filter("date_diff(range_end, event_date) < days")
    return ranged.groupBy("range_end", "days").agg(
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"active_{name}") for name in ("users", "workspaces"))
    )
