"""How long workspaces stay active, with those that still are taken into account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexpulse.operators.windows import week_of

#: A workspace without an event for so many weeks counts as silent.
QUIET_WEEKS = 2


def workspace_silence_curve(staged_events: DataFrame, staged_workspaces: DataFrame, anchor_date: Column) -> DataFrame:
    """Per plan and weeks since a workspace's first event: how many could fall silent, did, and the share still active.

    A workspace is silent from its last week with an event on, if ``QUIET_WEEKS`` or more whole weeks without one lie between
    that week and the week of ``anchor_date``. All others are still active: they count among those who could fall silent up to their
    age, and then leave the count without lowering the share (a Kaplan-Meier estimate). Weeks in which no workspace leaves have no row.
    """
    active = staged_events.filter("workspace_id is not null and event_date is not null").groupBy("workspace_id").agg(
        week_of(F.min("event_date")).alias("first"), week_of(F.max("event_date")).alias("last")
    )
    silent = F.date_diff(week_of(anchor_date), "last") > 7 * QUIET_WEEKS
    known = active.join(staged_workspaces.select("workspace_id", "plan"), "workspace_id").select(
        "plan", (F.date_diff("last", "first") / 7).cast("int").alias("weeks_active"), silent.alias("silent")
    )
    leaving = known.groupBy("plan", "weeks_active").agg(F.count("*").alias("leaving"), F.count_if("silent").alias("silenced"))
    later = Window.partitionBy("plan").orderBy(F.desc("weeks_active"))
    counted = leaving.withColumn("at_risk", F.sum("leaving").over(later))
    so_far = Window.partitionBy("plan").orderBy("weeks_active").rowsBetween(Window.unboundedPreceding, 0)
    share = F.product(1 - F.col("silenced") / F.col("at_risk")).over(so_far)
    return counted.select(
        "plan", "weeks_active", F.col("at_risk").alias("workspace_count"), F.col("silenced").alias("silenced_count"), share.alias("active_share")
    )
