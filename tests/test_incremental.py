"""Daily merges into stored enriched events equal a full rebuild, and re-applying is harmless."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from builders import event, feedback, raw_tables, ts
from lexpulse.operators import cleaning
from lexpulse.plans.model import QualityModel
from lexpulse.streaming import incremental


def _feed(spark):
    events = [
        event("e1", "2025-10-01 10:00", ingested=ts("2025-10-01 10:01")),
        event("e2", "2025-10-01 11:00", ingested=ts("2025-10-01 11:01")),
        # A conflicting, newer copy of e1 arrives two days later.
        event("e1", "2025-10-02 09:00", latency=-1, ingested=ts("2025-10-03 08:00")),
        event("e3", "2025-10-03 12:00", user="u404", ws=None, ingested=ts("2025-10-03 12:05")),
    ]
    fbs = [
        feedback("f1", "e1", 1, created="2025-10-01 10:05", ingested=ts("2025-10-01 10:06")),
        # Late feedback on e2, and a redelivery of f1 that now rates e2 negatively.
        feedback("f2", "e2", -1, reason="hallucination", created="2025-10-04 09:00", ingested=ts("2025-10-04 09:01")),
        feedback("f1", "e2", -1, reason="wrong_answer", created="2025-10-04 10:00", ingested=ts("2025-10-04 10:01")),
        feedback("f9", "nope", 1, created="2025-10-02 10:00", ingested=ts("2025-10-02 10:01")),
    ]
    return raw_tables(spark, events, fbs)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*incremental.MERGED_COLUMNS).collect())


def test_daily_merges_equal_full_rebuild(spark, tmp_path):
    raw = _feed(spark)
    m = QualityModel(raw)
    got = incremental.replay_daily(spark, raw.events, raw.feedback, m.staged_users, m.staged_workspaces, str(tmp_path))
    assert _rows(got) == _rows(m.enriched)
    by_id = {r["event_id"]: r for r in got.collect()}
    assert by_id["e1"]["feedback_record_count"] == 0  # its only rating moved to e2
    assert by_id["e2"]["critical_issue_count"] == 2 and by_id["e1"]["response_latency_ms"] is None


def test_reapplying_a_batch_and_restarting_change_nothing(spark, tmp_path):
    raw = _feed(spark)
    m = QualityModel(raw)
    root = str(tmp_path)
    before = _rows(incremental.replay_daily(spark, raw.events, raw.feedback, m.staged_users, m.staged_workspaces, root))
    day = F.to_date("ingested_at")
    last = F.lit("2025-10-03").cast("date")
    # A batch that stopped before its end leaves files that readers never see.
    (tmp_path / "merged" / "batch_id=crashed" / "_temporary").mkdir(parents=True)
    (tmp_path / "merged" / "batch_id=crashed" / "_temporary" / "part-0.parquet").write_bytes(b"half a file")
    for name in ("2025-10-03", "again"):
        incremental.merge_batch(raw.events.filter(day == last), raw.feedback.filter(day == last), root, name)
    assert _rows(incremental.stored_enriched(spark, root, m.staged_users, m.staged_workspaces)) == before


def test_kept_rows_match_deduplication(spark, tmp_path):
    raw = _feed(spark)
    m = QualityModel(raw)
    root = str(tmp_path)
    incremental.replay_daily(spark, raw.events, raw.feedback, m.staged_users, m.staged_workspaces, root)
    kept = incremental.kept_events(spark, root).select(raw.events.columns)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, cleaning.latest_events(raw.events).collect()))


def test_a_busy_day_can_be_shared_by_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "ROW_GROUP", 1024)
    arrived = F.lit("2025-10-01 10:00:00").cast("timestamp").alias("ingested_at")
    busy = spark.range(5000).select(F.col("id").cast("string").alias("event_id"), arrived)
    incremental.land_by_arrival_day(busy, str(tmp_path / "landed"))
    files = list((tmp_path / "landed" / "arrival_date=2025-10-01").glob("*.parquet"))
    assert sum(pq.ParquetFile(f).metadata.num_row_groups for f in files) > 3 * len(files)
