"""The command-line entry lists every job and runs one."""

from __future__ import annotations

from lexpulse.__main__ import available_jobs, main


def test_cli_lists_jobs():
    names = available_jobs()
    assert {"quality_weekly", "check_report", "incremental_enrich_merge"} <= set(names)


def test_cli_writes_output(spark, small_dir, tmp_path):
    out = str(tmp_path / "north_star")
    main(["north_star", small_dir, "--output", out])
    assert spark.read.parquet(out).count() > 0
