"""Snapshot-anchored time windows.

"Now" is the latest event date in the data, never the clock. Weeks start on
Monday (UTC). The anchor week A is the week holding the latest event; the
trailing window is the eight weeks [A-49, A], split into a previous period
[A-49, A-28] and a recent period [A-21, A] of four weeks each.

The anchor is a scalar subquery (``DataFrame.scalar()``): Catalyst evaluates
it once per query and folds it into the filters, so the window predicate is
applied while scanning enriched events rather than after a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WEEKS = 8
PERIOD_WEEKS = 4


def latest_event_date(events: DataFrame) -> Column:
    """Latest UTC event date of raw or staged events, as a scalar column.

    Deduplication keeps the newest copy of each id, so the latest date over
    staged events equals the latest date over raw rows with an id; computing
    it from raw rows needs only two columns and no shuffle.
    """
    return events.filter(F.col("event_id").isNotNull()).select(F.max(F.to_date("created_at"))).scalar()


def week_of(date_col: Column | str) -> Column:
    """Monday of the week holding the date."""
    return F.trunc(F.col(date_col) if isinstance(date_col, str) else date_col, "week")


@dataclass(frozen=True)
class Snapshot:
    """Anchor date D and the week boundaries derived from it."""

    anchor_date: Column

    @classmethod
    def of(cls, events: DataFrame, anchor_date: Column | None = None) -> "Snapshot":
        """Snapshot of the events' latest date, or of an explicit anchor date."""
        return cls(anchor_date if anchor_date is not None else latest_event_date(events))

    @property
    def anchor_week(self) -> Column:
        return week_of(self.anchor_date)

    def days_from_week(self, days: int) -> Column:
        return F.date_add(self.anchor_week, days)

    def in_window(self, week_start: str = "week_start", weeks: int = WINDOW_WEEKS) -> Column:
        return F.col(week_start).between(self.days_from_week(-7 * (weeks - 1)), self.anchor_week)

    def in_recent(self, week_start: str = "week_start", weeks: int = PERIOD_WEEKS) -> Column:
        return F.col(week_start).between(self.days_from_week(-7 * (weeks - 1)), self.anchor_week)

    def in_previous(self, week_start: str = "week_start", weeks: int = PERIOD_WEEKS) -> Column:
        return F.col(week_start).between(
            self.days_from_week(-7 * (2 * weeks - 1)), self.days_from_week(-7 * weeks)
        )


def week_columns(snapshot: Snapshot, week_start: str = "week_start") -> list[Column]:
    """week_end, dataset_anchor_date and the calendar-complete flag for a week_start column."""
    week_end = F.date_add(F.col(week_start), 6)
    return [
        week_end.alias("week_end"),
        snapshot.anchor_date.alias("dataset_anchor_date"),
        (week_end <= snapshot.anchor_date).alias("is_calendar_complete_week"),
    ]


def snapshot_window(events: DataFrame, weeks: int = PERIOD_WEEKS) -> DataFrame:
    """One row: anchor date, anchor week, whether it is a Sunday, and both period bounds."""
    anchor = events.filter(F.col("event_id").isNotNull()).agg(
        F.max(F.to_date("created_at")).alias("dataset_anchor_date")
    )
    a = week_of("dataset_anchor_date")
    return anchor.select(
        "dataset_anchor_date",
        a.alias("anchor_week_start"),
        (F.dayofweek("dataset_anchor_date") == 1).alias("anchor_is_week_end"),
        F.date_add(a, -7 * (2 * weeks - 1)).alias("previous_4w_start"),
        F.date_add(a, -7 * (weeks - 1) - 1).alias("previous_4w_end"),
        F.date_add(a, -7 * (weeks - 1)).alias("recent_4w_start"),
        F.date_add(a, 6).alias("recent_4w_end"),
    )
