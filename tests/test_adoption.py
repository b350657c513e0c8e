"""Counts from sketches, backtests and volume alerts against plain counting."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from builders import event, raw_tables
from lexpulse.plans import jobs
from lexpulse.plans.model import QualityModel
from lexpulse.streaming.volume import stream_volume_alerts, volume_alerts


def test_merged_sketches_count_everyone_once(spark, small_dir):
    events = jobs.stage_events(spark, small_dir).select("event_date", "user_id", "workspace_id").toPandas().dropna(subset="event_date")
    days = pd.to_datetime(events["event_date"])
    found = jobs.adoption_by_range(spark, small_dir).toPandas()
    assert len(found) == len(found.drop_duplicates(["range_end", "days"])) > 20
    for row in found.itertuples():
        end = pd.Timestamp(row.range_end)
        own = events[(days <= end) & (days > end - pd.Timedelta(days=row.days))]
        assert end.dayofweek == 6 and len(own)
        assert row.active_users == pytest.approx(own["user_id"].nunique(), rel=0.03, abs=1)
        assert row.active_workspaces == pytest.approx(own["workspace_id"].nunique(), rel=0.03, abs=1)


def test_backtest_equals_counting_events(spark, small_dir):
    events = jobs.stage_events(spark, small_dir).select("event_date", "workspace_id").toPandas().dropna(subset="event_date")
    events["day"] = pd.to_datetime(events["event_date"])
    history = jobs.workspace_health_history(spark, small_dir).toPandas().dropna(subset="risk_score")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.risk_score_backtest(spark, small_dir).collect()}
    expected = {}
    for key, own in history.groupby(["as_of_week", "risk_confidence", history["risk_score"].round(6) // 10 * 10]):
        week = pd.Timestamp(key[0])
        if week + pd.Timedelta(days=34) > events["day"].max():
            continue
        since = (events["day"] - week).dt.days
        before, after = events[since.between(-21, 6)], events[since.between(7, 34)]
        b, a = (x[x["workspace_id"].isin(own["workspace_id"])] for x in (before, after))
        share = (len(a) / len(after)) / (len(b) / len(before)) if len(after) and len(b) else None
        expected[key[0], key[1], int(key[2])] = (len(own), len(own) - a["workspace_id"].nunique(), len(b), len(a), share)
    assert found.keys() == expected.keys() and len(found) > 3
    for key, values in expected.items():
        assert found[key][:4] == values[:4] and found[key][4] == pytest.approx(values[4])


def test_quiet_days_are_told_while_the_feed_streams(spark, tmp_path):
    start, source, store = dt.datetime(2025, 10, 1, 9), str(tmp_path / "feed"), str(tmp_path / "store")
    received = [10] * 8 + [4, 10, 0, 6, 10, 1]

    def land(days):
        events = [event(f"{d}-{i}", start, ingested=start + dt.timedelta(days=d)) for d in days for i in range(received[d])]
        QualityModel(raw_tables(spark, events)).raw.events.coalesce(1).write.mode("append").parquet(source)

    land(range(10))
    first = stream_volume_alerts(spark, source, store).collect()
    assert [tuple(r) for r in first] == [(dt.date(2025, 10, 9), 4, 10.0)]
    land(range(10, len(received)))
    # The last day is still open.
    later = stream_volume_alerts(spark, source, store).orderBy("day").collect()
    assert [(r["day"].day, r["received"]) for r in later] == [(9, 4), (11, 0)]
    assert volume_alerts(spark.createDataFrame([], "day date, received bigint")).collect() == []
