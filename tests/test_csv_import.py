"""CSV exports come back exactly, whatever the order of their columns. All values are made up."""

from __future__ import annotations

import pytest

from lexpulse.plans.csv_import import import_csv
from lexpulse.sources.store import TableStore

EXPORTS = {
    "answer_events": "ingested_at,event_id,user_id,workspace_id,module_tag,response_latency_ms,response_tokens,"
    "retrieved_chunks,is_cached,created_at\n2025-01-02T03:04:05.000006Z,e1,,w1, civile ,12,,3,true,2025-01-02T03:04:05.123456Z\n",
    "answer_feedback": "free_text,feedback_id,event_id,user_id,thumbs,reason_tag,created_at,ingested_at\n"
    '" a ""b"", c\né \U0001f600",f1,e1,u1,-1,"",,2025-01-02T03:04:05Z\n" a ""b"", c\né \U0001f600",f1,e1,u1,-1,"",,2025-01-02T03:04:05Z\n',
    "workspace_users": "is_deleted,created_at,role,workspace_id,user_id\n",
    "workspaces": "signup_date,firm_size_bucket,plan,country,workspace_id\n2024-02-29,1-5,pro,IT,w1\n",
}


def _exported(folder, **changed):
    for name, text in (EXPORTS | changed).items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8", newline="")
    return str(folder)


def test_values_come_back(spark, tmp_path):
    root = str(tmp_path / "store")
    report = {(r[0], r[1]): tuple(r)[2:] for r in import_csv(spark, _exported(tmp_path), root).collect()}
    assert len(report) == 28
    text = ' a "b", c\né \U0001f600'
    assert report["answer_feedback", "free_text"] == (2, 0, 1, 2 * len(text))
    assert report["answer_feedback", "reason_tag"] == (2, 2, 0, 0)
    assert report["answer_feedback", "thumbs"] == (2, 0, 1, None)
    assert report["workspace_users", "user_id"] == (0, 0, 0, 0)
    event = TableStore(spark, root).read("answer_events").first()
    assert (event["module_tag"], event["created_at"].microsecond, event["user_id"]) == (" civile ", 123456, None)


def test_missing_column_stores_nothing(spark, tmp_path):
    folder = _exported(tmp_path, workspaces="workspace_id,country\nw1,IT\n")
    with pytest.raises(ValueError, match="signup_date"):
        import_csv(spark, folder, str(tmp_path / "store"))
    assert TableStore(spark, str(tmp_path / "store")).latest_version("answer_events") is None
