"""What moved the positive feedback rate between the two four-week periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.functions.rates import ratio
from lexpulse.operators.windows import Snapshot

SEGMENT = ("module_tag", "country", "plan")


def quality_change_drivers(enriched: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Per module, country and plan: ratings and rates of both periods, and the two effects in points.

    The rate effect is what a segment's own change of rate contributed; the mix effect is
    what its change of weight among all ratings did. All effects add up to the change of
    the overall rate. A segment that is new counts as rated like the previous average
    before; both effects are null if a period has no ratings at all.
    """
    valid, positive = F.col("valid_feedback_count"), F.col("positive_feedback_count")
    sums = []
    for period, inside in (("0", snapshot.in_previous()), ("1", snapshot.in_recent())):
        for name, count in (("n", valid), ("s", positive)):
            sums.append(F.coalesce(F.sum(F.when(inside, count)), F.lit(0)).cast("bigint").alias(name + period))
    segments = enriched.filter(snapshot.in_window()).groupBy(*SEGMENT).agg(*sums).filter("n0 > 0 or n1 > 0")
    totals = segments.agg(F.sum("n0").alias("all0"), F.sum("n1").alias("all1"), F.sum("s0").alias("positive0"))

    n0, n1, all0, all1 = (F.col(c) for c in ("n0", "n1", "all0", "all1"))
    p0, p1, average = ratio(F.col("s0"), n0), ratio(F.col("s1"), n1), ratio(F.col("positive0"), all0)
    before, w0, w1 = F.coalesce(p0, average), ratio(n0, all0), ratio(n1, all1)
    both = (all0 > 0) & (all1 > 0)
    return segments.crossJoin(F.broadcast(totals)).select(
        *SEGMENT,
        n0.alias("previous_valid_feedback_count"),
        n1.alias("recent_valid_feedback_count"),
        p0.alias("previous_positive_feedback_rate"),
        p1.alias("recent_positive_feedback_rate"),
        F.when(both, F.coalesce(100 * w1 * (p1 - before), F.lit(0.0))).alias("rate_effect_pp"),
        F.when(both, 100 * (w1 - w0) * (before - average)).alias("mix_effect_pp"),
    )
