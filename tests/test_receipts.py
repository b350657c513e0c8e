"""Receipts are single JSON documents that keep nulls and round rates."""

from __future__ import annotations

import json
from pathlib import Path

from lexpulse.plans import jobs


def _document(folder: Path) -> dict:
    files = [p for p in folder.glob("*.json")]
    assert len(files) == 1
    lines = files[0].read_text().strip().splitlines()
    assert len(lines) == 1
    return json.loads(lines[0])


def test_profile_receipt_replaces_an_earlier_one(spark, small_dir, tmp_path):
    path = tmp_path / "profile.json"
    path.write_text("earlier")
    jobs.write_profile_receipt(spark, small_dir, str(path))
    lines = [json.loads(line) for line in path.read_text().splitlines()]
    assert {"row_counts", "duplicate_rows", "latency", "frequencies", "time_range"} <= {r["section"] for r in lines}
    raw = spark.read.parquet(f"{small_dir}/answer_events.parquet").count()
    assert [r["value"] for r in lines if (r["item"], r["metric"]) == ("answer_events", "raw_rows")] == [str(raw)]
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["profile.json"]
