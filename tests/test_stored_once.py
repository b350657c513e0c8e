"""Jobs over large tables move and store whole events as few times as they can."""

from __future__ import annotations

from pathlib import Path

import pytest
from builders import event, feedback, raw_tables, rows

from lexpulse.operators import enrich
from lexpulse.plans import jobs
from lexpulse.plans.model import QualityModel
from lexpulse.sources import store


@pytest.fixture
def intermediate(tmp_path, monkeypatch):
    """Lists the intermediate tables that were stored during the test, by name."""
    for module in (store, jobs):
        monkeypatch.setattr(module, "shared_dir", lambda spark: str(tmp_path))
    return lambda: sorted((p.name.rsplit("-", 1)[0], p) for p in Path(tmp_path, "lexpulse-store/_intermediate").iterdir())


def columns(spark, path) -> set[str]:
    return set(spark.read.parquet(str(path)).columns)


def test_context_by_pair_equals_a_lookup_per_event(spark):
    events = [event("e1", "2025-10-01 12:00"), event("e2", "2025-10-01 12:00", user=None), event("e3", "2025-10-02 12:00", ws=None),
              event("e4", "2025-10-02 12:00", user=None, ws=None), event("e5", "2025-10-02 12:00", user="unknown")]
    m = QualityModel(raw_tables(spark, events, [feedback("f1", "e1", 1), feedback("f2", "e1", -1)]))
    counted = enrich.with_feedback_counts(m.staged_events, enrich.feedback_by_event(m.staged_feedback))
    users, workspaces = (df.unionByName(df) for df in (m.staged_users, m.staged_workspaces))
    plain = rows(enrich.with_context(counted, users, workspaces), "event_id")
    assert len(plain) > len(events)
    assert rows(enrich.with_context(counted, users, workspaces, by_pair=True), "event_id") == plain


def test_mart_columns_equal_those_of_enriched_events(spark):
    events = [event("e1", "2025-10-01 12:00"), event("e2", "2025-10-01 12:00", user=None), event("e3", "2025-10-02 12:00", ws=None),
              event("e4", "2025-10-02 12:00", user="unknown", ws="w2")]
    m = QualityModel(raw_tables(spark, events, [feedback("f1", "e1", 1), feedback("f2", "e1", -1)]))
    counted = enrich.with_feedback_counts(m.staged_events, enrich.feedback_by_event(m.staged_feedback))
    users, workspaces = m.staged_users.unionByName(m.staged_users), m.staged_workspaces.unionByName(m.staged_workspaces)
    workspaces = workspaces.unionByName(m.staged_workspaces)
    whole = enrich.with_context(counted, users, workspaces).select(*enrich.MART_COLUMNS)
    repeated = enrich.repeated_ids(users, "user_id"), enrich.repeated_ids(workspaces, "workspace_id")
    order = ["workspace_id", "week_start", "valid_feedback_count"]
    assert whole.count() == 6 + 3 + 2 + 1
    assert rows(enrich.for_marts(counted, *repeated), order) == rows(whole, order)


def test_full_build_stores_no_comments(spark, small_dir, intermediate):
    jobs.build_marts(spark, small_dir)
    assert "free_text" not in columns(spark, dict(intermediate())["feedback"])


def test_source_profile_groups_raw_events_by_id_once(spark, small_dir, intermediate):
    jobs.source_profile(spark, small_dir)
    assert {"surplus_rows", "conflicting_ids"} <= columns(spark, dict(intermediate())["id_counts"])


def test_check_report_counts_feedback_while_events_are_deduplicated(spark, small_dir, intermediate):
    jobs.check_report(spark, small_dir)
    assert "valid_feedback_count" in columns(spark, dict(intermediate())["events"])


def test_published_events_are_stored_once(spark, small_dir, intermediate):
    jobs.publish_marts(spark, small_dir)
    assert "enriched" not in dict(intermediate())


def test_publishing_stores_events_in_the_published_table_alone(spark, small_dir, intermediate):
    jobs.publish_marts(spark, small_dir)
    assert not {"events", "feedback"} & set(dict(intermediate()))


def test_dashboard_refresh_stores_events_once(spark, small_dir, intermediate):
    jobs.refresh_dashboard(spark, small_dir)
    assert "enriched" not in dict(intermediate())


def test_quarantine_marks_events_that_carry_their_feedback_counts(spark, small_dir, intermediate, tmp_path):
    jobs.quarantine_and_publish(spark, small_dir)
    assert "valid_feedback_count" in columns(spark, dict(intermediate())["marked_events"])
    aside = next(Path(tmp_path, "lexpulse-store/quarantine_and_publish").glob("*/set_aside_stage_events/v=*"))
    assert "valid_feedback_count" not in columns(spark, aside)


def test_source_profile_stores_no_table_it_does_not_read(spark, small_dir, intermediate):
    jobs.source_profile(spark, small_dir)
    assert "enriched" not in dict(intermediate())


def test_full_build_counts_feedback_while_events_are_deduplicated(spark, small_dir, intermediate):
    jobs.build_marts(spark, small_dir)
    names = [name for name, _ in intermediate()]
    assert "valid_feedback_count" in columns(spark, dict(intermediate())["events"]) and names.count("enriched") == 1
