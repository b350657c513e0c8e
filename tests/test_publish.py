"""Publishing: versioned writes, read-back equality and check gating."""

from __future__ import annotations

from lexpulse.plans import publish
from lexpulse.plans.model import QualityModel
from lexpulse.sources.store import TableStore


def test_publish_round_trip(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    counts = {r["table_name"]: r["row_count"] for r in publish.publish_marts(spark, small_dir, root).collect()}
    m = QualityModel.from_dir(spark, small_dir)
    assert counts["enrich_events"] == m.enriched.count()
    stored = publish.read_published(spark, root, "enrich_events")
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in m.enriched.schema]
    assert stored.exceptAll(m.enriched).count() == 0 and m.enriched.exceptAll(stored).count() == 0
    health = publish.read_published(spark, root, "workspace_health")
    assert health.exceptAll(m.workspace_health).count() == 0


def test_uncommitted_version_is_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    store.write({"t": spark.range(3)}, "v1")
    # A write that never commits (as after a stop mid-write) leaves the old version current.
    spark.range(10).write.parquet(str(tmp_path / "s" / "t" / "v=v2"))
    assert store.latest_version("t") == "v1" and store.read("t").count() == 3
    store.write({"t": spark.range(5)}, "v3")
    assert store.read("t").count() == 5 and store.read("t", "v1").count() == 3


def test_build_blocks_on_error_checks(spark, small_dir, tmp_path):
    root = str(tmp_path / "gated")
    rows = publish.build_marts(spark, small_dir, root).collect()
    assert {r["table_name"] for r in rows} == {"module_weekly", "quality_weekly", "workspace_health"}
    # The delivered data has unlisted countries and unknown users, so error checks fail and nothing is published.
    assert not any(r["published"] for r in rows)
    assert TableStore(spark, root).latest_version("quality_weekly") is None
