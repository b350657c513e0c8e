"""Streams reach the batch result whatever the arrival order, across restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexpulse.operators.enrich import feedback_by_event
from lexpulse.plans import jobs
from lexpulse.sources.readers import read_table
from lexpulse.streaming import jobs as streaming


def _split_files(spark, data_dir, name, out_dir, parts):
    """Write a raw table as several files, newest arrivals first, returning the file folders."""
    raw = read_table(spark, data_dir, name)
    bucketed = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col("ingested_at").desc_nulls_last())))
    folders = []
    for i in range(1, parts + 1):
        folder = f"{out_dir}/{name}_{i}"
        bucketed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _land(spark, folders, landing, name, start, stop):
    for i in range(start, stop):
        spark.read.parquet(folders[i]).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}_{i}.parquet")


def test_streams_match_batch_in_reverse_order_with_restart(spark, small_dir, tmp_path):
    staging, store = str(tmp_path / "split"), str(tmp_path / "store")
    land_ev, land_fb = str(tmp_path / "landing_events"), str(tmp_path / "landing_feedback")
    ev = _split_files(spark, small_dir, "answer_events", staging, 4)
    fb = _split_files(spark, small_dir, "answer_feedback", staging, 4)
    # First run sees half of the files; the restarted run sees the rest.
    _land(spark, ev, land_ev, "answer_events", 0, 2)
    _land(spark, fb, land_fb, "answer_feedback", 0, 2)
    streaming.ingest_events(spark, land_ev + "/*", store, max_files_per_trigger=1)
    streaming.ingest_feedback(spark, land_fb + "/*", store, max_files_per_trigger=1)
    _land(spark, ev, land_ev, "answer_events", 2, 4)
    _land(spark, fb, land_fb, "answer_feedback", 2, 4)
    events = streaming.stream_stage_events(spark, land_ev + "/*", store, max_files_per_trigger=1)
    counts = streaming.stream_feedback_by_event(spark, land_fb + "/*", store, max_files_per_trigger=1)

    expected_events = jobs.stage_events(spark, small_dir)
    assert events.exceptAll(expected_events).count() == 0 and expected_events.exceptAll(events).count() == 0
    expected_counts = feedback_by_event(jobs.stage_feedback(spark, small_dir))
    assert counts.exceptAll(expected_counts).count() == 0 and expected_counts.exceptAll(counts).count() == 0

    # Running again with nothing new changes nothing.
    again = streaming.stream_stage_events(spark, land_ev + "/*", store)
    assert again.exceptAll(expected_events).count() == 0 and again.count() == expected_events.count()


def test_stream_quality_weekly_matches_batch(spark, small_dir, tmp_path):
    m = jobs.model(spark, small_dir)
    for name in ("answer_events", "answer_feedback"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(str(tmp_path / name))
    got = streaming.stream_quality_weekly(spark, str(tmp_path / "answer_events"), str(tmp_path / "answer_feedback"),
                                          str(tmp_path / "q"), m.staged_users, m.staged_workspaces)
    expected = m.quality_weekly
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_a_missing_source_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streaming.stream_stage_events(spark, str(tmp_path / "nothing"), str(tmp_path / "store"))
