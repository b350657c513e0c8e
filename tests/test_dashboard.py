"""Dashboard views come from the stored marts and equal the views of the raw tables."""

from __future__ import annotations

from compare import diff_rows
from lexpulse.plans import dashboard, jobs
from lexpulse.sources.store import TableStore


def test_views_of_one_published_version(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    report = {r["view_name"]: r for r in dashboard.refresh_dashboard(spark, small_dir, root).collect()}
    store = TableStore(spark, root)
    assert len(report) == 10 and len({r["dataset_anchor_date"] for r in report.values()}) == 1
    assert {store.latest_version(name) for name in report} == {store.latest_version("quality_weekly")}
    for name in ("risk_queue", "filter_options", "latest_week_evidence", "headline_summary"):
        expected = [tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect()]
        stored = [tuple(r) for r in store.read(name).collect()]
        assert diff_rows(expected, stored) == [] and report[name]["row_count"] == len(stored)
