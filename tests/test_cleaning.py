"""Staging: deduplication order, label canonicalisation, guards and time parsing."""

from __future__ import annotations

import datetime as dt

from builders import event, feedback, raw_tables, rows, ts
from lexpulse.operators import cleaning


def test_dedup_keeps_newest_then_non_null_user(spark):
    raw = raw_tables(spark, [
        event("e1", "2025-10-01 10:00", user=None),
        event("e1", "2025-10-01 10:00", user="u9"),
        event("e1", "2025-09-01 10:00", user="u0", latency=5),
        event("e2", None, latency=7),
        event("e2", "2025-10-02 10:00", latency=8),
    ])
    out = rows(cleaning.stage_events(raw.events), "event_id")
    assert [(r["event_id"], r["user_id"]) for r in out] == [("e1", "u9"), ("e2", "u1")]
    assert out[1]["response_latency_ms"] == 8


def test_dedup_drops_null_ids_and_is_deterministic(spark):
    raw = raw_tables(spark, [event(None, "2025-10-01 10:00"), event("e1", "2025-10-01 10:00", latency=3),
                             event("e1", "2025-10-01 10:00", latency=2)])
    out = rows(cleaning.stage_events(raw.events))
    assert len(out) == 1 and out[0]["response_latency_ms"] == 2


def test_module_labels_and_latency_guard(spark):
    raw = raw_tables(spark, [
        event("a", "2025-10-01 10:00", module=" Civil ", latency=-1),
        event("b", "2025-10-01 10:00", module="PENALE\t", latency=0),
        event("c", "2025-10-01 10:00", module=None, latency=None),
        event("d", "2025-10-01 10:00", module="  ", latency=900000),
    ])
    out = {r["event_id"]: r for r in rows(cleaning.stage_events(raw.events))}
    assert out["a"]["module_tag"] == "civile" and out["a"]["module_tag_raw"] == " Civil "
    assert out["a"]["response_latency_ms"] is None and out["a"]["is_valid_latency"] is False
    assert out["b"]["module_tag"] == "penale\t" and out["b"]["is_valid_latency"] is True
    assert out["c"]["module_tag"] is None and out["c"]["is_valid_latency"] is None
    assert out["d"]["module_tag"] == "" and out["d"]["response_latency_ms"] == 900000


def test_event_date_is_utc_day(spark):
    raw = raw_tables(spark, [event("a", "2025-11-09 23:59:59"), event("b", "2025-11-10 00:00:00")])
    out = {r["event_id"]: r["event_date"] for r in rows(cleaning.stage_events(raw.events))}
    assert out == {"a": dt.date(2025, 11, 9), "b": dt.date(2025, 11, 10)}


def test_feedback_guard_and_reason(spark):
    raw = raw_tables(spark, [event("e1", "2025-10-01 10:00")], [
        feedback("f1", "e1", 1, reason="  Wrong_Answer "),
        feedback("f2", "e1", 0, reason="   "),
        feedback("f3", "e1", None, reason="outdated_source"),
        feedback("f4", "missing", -1, created=None),
        feedback("f4", "missing", 1, created="2025-09-01 00:00"),
    ])
    out = {r["feedback_id"]: r for r in rows(cleaning.stage_feedback(raw.feedback))}
    assert out["f1"]["reason_tag"] == "wrong_answer" and out["f1"]["is_valid_thumbs"] is True
    assert out["f2"]["reason_tag"] is None and out["f2"]["thumbs"] is None and out["f2"]["is_valid_thumbs"] is False
    assert out["f3"]["is_valid_thumbs"] is None and out["f3"]["reason_tag"] == "outdated_source"
    assert out["f4"]["thumbs_raw"] == 1  # the dated copy wins over the undated one


def test_user_times_in_mixed_formats(spark):
    users = [
        ("u1", "w1", " Lawyer", "2025-07-24 01:19:33+02:00", False),
        ("u2", "w1", "PARTNER ", "2025-07-24T01:19:33Z", None),
        ("u3", "w1", None, "2025-07-24T01:19:33.123456-01:30", True),
        ("u4", None, "admin", "2025-07-24 01:19:33", False),
        ("u5", "w1", "admin", "24/07/2025", False),
        ("u6", "w1", "admin", None, False),
        ("u7", "w1", "admin", "2025-07-24T01:19:33Z\n", False),
    ]
    raw = raw_tables(spark, [event("e", "2025-10-01 10:00")], users=users)
    out = {r["user_id"]: r for r in rows(cleaning.stage_users(raw.users))}
    assert out["u1"]["created_at"] == ts("2025-07-23 23:19:33") and out["u1"]["user_role"] == "lawyer"
    assert out["u2"]["created_at"] == ts("2025-07-24 01:19:33") and out["u2"]["user_role"] == "partner"
    assert out["u3"]["created_at"] == dt.datetime(2025, 7, 24, 2, 49, 33, 123456)
    assert out["u4"]["created_at"] == ts("2025-07-24 01:19:33")
    assert out["u5"]["created_at"] is None and out["u6"]["created_at"] is None and out["u7"]["created_at"] is None


def test_workspace_labels(spark):
    ws = [
        ("w1", " it ", " PRO", "6-20", None),
        ("w2", "", "free", None, None),
        ("w3", None, None, "100+", None),
    ]
    raw = raw_tables(spark, [event("e", "2025-10-01 10:00")], workspaces=ws)
    out = {r["workspace_id"]: r for r in rows(cleaning.stage_workspaces(raw.workspaces))}
    assert (out["w1"]["country_raw"], out["w1"]["country"], out["w1"]["plan"]) == ("IT", "IT", "pro")
    assert (out["w2"]["country_raw"], out["w2"]["country"]) == ("", "UNKNOWN")
    assert (out["w3"]["country_raw"], out["w3"]["country"], out["w3"]["plan"]) == (None, "UNKNOWN", None)
