"""Erasure of deleted accounts and records set aside; every id and comment is made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from builders import event, feedback, raw_tables
from lexpulse.operators.comment_terms import comment_terms
from lexpulse.plans.erasure import PERSONAL_COLUMNS, erase_deleted_users
from lexpulse.plans.model import QualityModel
from lexpulse.plans.publish import read_published
from lexpulse.plans.quarantine import quarantine_and_publish
from lexpulse.sources.store import TableStore


def save(raw, folder) -> str:
    tables = {"answer_events": raw.events, "answer_feedback": raw.feedback, "workspace_users": raw.users, "workspaces": raw.workspaces}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_deleted_users_leave_no_trace(spark, tmp_path):
    users = [("gone-7", "w1", "lawyer", None, True), ("gone-7", "w1", "lawyer", None, None), ("u1", "w1", "lawyer", None, None)]
    events = [event("e1", "2025-10-01 09:00", user="gone-7"), event("e2", "2025-10-01 09:00"), event("e3", None, user=None)]
    ratings = [feedback("f1", "e2", 1, user="gone-7", text="my secret case"), feedback("f2", "e1", -1, text="wrong law")]
    data, root = save(raw_tables(spark, [*events, events[0]], ratings, users), tmp_path / "raw"), str(tmp_path / "store")
    report = {tuple(r)[:2]: tuple(r)[2:] for r in erase_deleted_users(spark, data, root).collect()}
    assert report == {
        ("answer_events", "user_id"): (4, 2, 2),
        ("answer_feedback", "user_id"): (2, 1, 2),
        ("answer_feedback", "free_text"): (2, 1, 1),
        ("workspace_users", "user_id"): (3, 2, 2),
    }
    store, names = TableStore(spark, root), set()
    for table in PERSONAL_COLUMNS:
        rows = store.read(table).collect()
        assert "gone-7" not in str(rows) and "secret" not in str(rows)
        names |= {r["user_id"] for r in rows} - {"u1", None}
    assert len(names) == 1
    assert not any(b"gone-7" in p.read_bytes() for p in Path(root).rglob("*") if p.is_file())
    assert {r["free_text"] for r in store.read("answer_feedback").collect()} == {None, "wrong law"}
    # Another run gives another pseudonym: it cannot be computed from the id.
    erase_deleted_users(spark, data, root)
    assert not names & {r["user_id"] for r in store.read("workspace_users").collect()}


def test_marts_are_published_from_sound_records(spark, tmp_path):
    users = [("u1", "w1", "lawyer", None, False), ("u1", "w1", "lawyer", None, False), ("u2", None, "lawyer", None, False)]
    workspaces = [("w1", "IT", "pro", "1-5", dt.date(2020, 1, 1)), ("w2", "FR", "pro", "1-5", None)]
    events = [
        event("ok", "2025-10-01 09:00"), event("elsewhere", "2025-10-01 09:00", ws="w2"),
        event("u2's", "2025-10-01 09:00", user="u2", module="x"), event("nobody's", "2025-12-01 09:00", user=None, module=None),
    ]
    data, root = save(raw_tables(spark, events, [feedback("f", "ok", 1)], users, workspaces), tmp_path / "raw"), str(tmp_path / "store")
    found = sorted(map(tuple, quarantine_and_publish(spark, data, root).collect()))
    assert found == [
        ("stage_events", "nobody's", "missing_module"), ("stage_events", "nobody's", "missing_user"),
        ("stage_events", "u2's", "unknown_user"), ("stage_events", "u2's", "unlisted_module"),
        ("stage_users", "u2", "missing_workspace"), ("stage_workspaces", "w2", "unlisted_country"),
    ]
    assert all(r["published"] for r in read_published(spark, root, "build_outcome").collect())
    week = read_published(spark, root, "module_weekly").collect()
    assert [(r["week_start"], r["event_count"]) for r in week] == [(dt.date(2025, 9, 29), 2)]
    assert [r["workspace_id"] for r in read_published(spark, root, "workspace_health").collect()] == ["w1"]
    aside = read_published(spark, root, "set_aside_stage_events").where("event_id = \"u2's\"").first()
    assert aside["module_tag_raw"] == "x" and set(aside["reasons"]) == {"unknown_user", "unlisted_module"}


def test_a_failed_check_keeps_the_published_marts(spark, tmp_path):
    root, good = str(tmp_path / "store"), raw_tables(spark, [event("a", "2025-10-01 09:00")], [feedback("f", "a", 1)])
    quarantine_and_publish(spark, save(good, tmp_path / "good"), root)
    before = TableStore(spark, root).latest_version("module_weekly")
    # Two different rows for one workspace: setting records aside cannot mend that.
    twice = [("w1", "IT", "pro", "1-5", None), ("w1", "DE", "pro", "1-5", None)]
    bad = raw_tables(spark, [event("a", "2025-10-01 09:00")], [feedback("f", "a", 1)], workspaces=twice)
    quarantine_and_publish(spark, save(bad, tmp_path / "bad"), root)
    assert before and TableStore(spark, root).latest_version("module_weekly") == before
    assert not any(r["published"] for r in read_published(spark, root, "build_outcome").collect())


def test_words_of_few_people_stay_hidden(spark):
    texts = [("Perché", -1), ("perché no", -1), ("PERCHÉ, perché", -1), ("perché", 1), ("perché", 1), ("raro", 1), ("123", 1), (None, 1)]
    events = [event("e", "2025-10-01 09:00", module=None)]
    ratings = [feedback(f"f{i}", "e", thumbs, user=f"u{i}", text=text) for i, (text, thumbs) in enumerate(texts)]
    m = QualityModel(raw_tables(spark, events, ratings))
    (row,) = comment_terms(m.staged_events, m.staged_feedback).collect()
    assert tuple(row)[:4] == (None, "perché", 3, 2)
    assert comment_terms(m.staged_events, m.staged_feedback, least_users=6).collect() == []
