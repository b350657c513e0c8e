"""Approximate monitoring queries against brute-force exact answers on real tables."""

from __future__ import annotations

from lexpulse.plans import jobs
from lexpulse.plans.model import QualityModel
from pyspark.sql import functions as F


def test_approx_p95_rank_bound(spark, small_dir):
    m = QualityModel.from_dir(spark, small_dir)
    approx = {(r["week_start"], r["module_tag"]): r for r in jobs.approx_module_p95_latency(spark, small_dir).collect()}
    lat = m.enriched.filter(m.snapshot.in_window() & F.col("response_latency_ms").isNotNull())
    groups = lat.groupBy("week_start", "module_tag").agg(F.collect_list("response_latency_ms").alias("v")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        values = g["v"]
        n = len(values)
        got = approx[(g["week_start"], g["module_tag"])]
        q = got["approx_p95_latency_ms"]
        assert got["valid_latency_count"] == n and q in values
        assert sum(v <= q for v in values) >= 0.94 * n
        assert sum(v >= q for v in values) >= 0.04 * n


def test_approx_distinct_counts_close_to_exact(spark, small_dir):
    exact = (
        QualityModel.from_dir(spark, small_dir).staged_events.filter(F.col("event_date").isNotNull())
        .groupBy(F.trunc("event_date", "week").alias("week_start"), "module_tag")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"), F.count_distinct("workspace_id").alias("w"))
    )
    exact_rows = {(r["week_start"], r["module_tag"]): r for r in exact.collect()}
    got = jobs.approx_active_counts(spark, small_dir).collect()
    assert len(got) == len(exact_rows)
    for r in got:
        e = exact_rows[(r["week_start"], r["module_tag"])]
        assert r["event_count"] == e["n"]
        assert abs(r["active_users"] - e["u"]) <= max(0.05 * e["u"], 2)
        assert abs(r["active_workspaces"] - e["w"]) <= max(0.05 * e["w"], 2)
