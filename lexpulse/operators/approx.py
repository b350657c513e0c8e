"""Approximate monitoring aggregates: bounded-rank percentiles and distinct counts.

Both use mergeable sketches (Greenwald-Khanna quantile summaries and
HyperLogLog++), so partial aggregates are small and fixed-size per group no
matter how many rows a hot group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.operators.windows import Snapshot

# Rank accuracy 1/1000 of n, well inside a 1% rank tolerance.
PERCENTILE_ACCURACY = 1000

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_module_p95_latency(
    enriched: DataFrame, snapshot: Snapshot, percentile: float = 0.95, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Per week and module in the window with any clean latency: exact count, approximate p95."""
    latency = F.col("response_latency_ms")
    return (
        enriched.filter(snapshot.in_window() & latency.isNotNull())
        .groupBy("week_start", "module_tag")
        .agg(
            F.count(latency).alias("valid_latency_count"),
            F.percentile_approx(latency, percentile, accuracy).alias("approx_p95_latency_ms"),
        )
    )


def approx_active_counts(staged_events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per week and module over all dated events: exact events, approximate distinct users and workspaces."""
    return (
        staged_events.filter(F.col("event_date").isNotNull())
        .groupBy(F.trunc("event_date", "week").alias("week_start"), "module_tag")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.approx_count_distinct("user_id", rsd).alias("active_users"),
            F.approx_count_distinct("workspace_id", rsd).alias("active_workspaces"),
        )
    )
