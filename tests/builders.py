"""Small raw tables built row by row for edge-case tests; every id, time and label is invented."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lexpulse.sources.schemas import RAW_EVENTS, RAW_FEEDBACK, RAW_USERS, RAW_WORKSPACES
from lexpulse.sources.readers import RawTables

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A naive UTC datetime from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt)


def event(event_id, created, *, user="u1", ws="w1", module="civile", latency=1000, tokens=100, chunks=3,
          cached=False, ingested=None):
    created_ts = ts(created) if isinstance(created, str) else created
    return (event_id, user, ws, module, latency, tokens, chunks, cached, created_ts,
            ingested or created_ts or ts("2030-01-01 00:00"))


def feedback(feedback_id, event_id, thumbs, *, reason=None, created="2025-10-01 12:00", user="u1", text=None, ingested=None):
    created_ts = ts(created) if isinstance(created, str) else created
    return (feedback_id, event_id, user, thumbs, reason, text, created_ts, ingested or created_ts or ts("2030-01-01 00:00"))


def raw_tables(spark: SparkSession, events, feedbacks=(), users=None, workspaces=None) -> RawTables:
    users = users if users is not None else [("u1", "w1", "lawyer", "2020-01-01T00:00:00Z", False)]
    workspaces = workspaces if workspaces is not None else [("w1", "IT", "pro", "1-5", dt.date(2020, 1, 1))]
    return RawTables(
        events=spark.createDataFrame(list(events), RAW_EVENTS),
        feedback=spark.createDataFrame(list(feedbacks), RAW_FEEDBACK),
        users=spark.createDataFrame(list(users), RAW_USERS),
        workspaces=spark.createDataFrame(list(workspaces), RAW_WORKSPACES),
    )


def rows(df: DataFrame, order: str | list[str] | None = None) -> list[dict]:
    if order:
        df = df.orderBy(order)
    return [r.asDict() for r in df.collect()]
