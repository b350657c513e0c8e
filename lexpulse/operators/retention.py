"""How many of the users who started in a week still ask questions later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexpulse.functions.rates import ratio


def user_retention(staged_events: DataFrame, staged_users: DataFrame, staged_workspaces: DataFrame) -> DataFrame:
    """Per cohort week, plan and weeks since the start: cohort size, active users and their share.

    A user belongs to the week of their first event and to the plan of their own workspace;
    an unknown plan is a group of its own. Weeks without an active user have no row.
    """
    # A user's weeks are as many as the calendar has, however often they ask.
    weeks = (
        staged_events.filter("user_id is not null and event_date is not null")
        .groupBy("user_id")
        .agg(F.collect_set(F.trunc("event_date", "week")).alias("weeks"))
    )
    # Rows of one user are copies.
    homes = staged_users.groupBy("user_id").agg(F.min("workspace_id").alias("workspace_id"))
    plans = homes.join(staged_workspaces.select("workspace_id", "plan"), "workspace_id", "left").select("user_id", "plan")
    active = weeks.join(plans, "user_id", "left").select(
        F.array_min("weeks").alias("cohort_week"), "plan", F.explode("weeks").alias("week")
    )
    since = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", "plan", since.alias("weeks_since_start")).agg(F.count("*").alias("active_users"))
    # Every user is active in the first week, so its count is the size of the cohort.
    first = F.max(F.when(F.col("weeks_since_start") == 0, F.col("active_users")))
    sized = counts.withColumn("cohort_users", first.over(Window.partitionBy("cohort_week", "plan")))
    return sized.select(
        "cohort_week",
        "plan",
        "weeks_since_start",
        "cohort_users",
        "active_users",
        ratio(F.col("active_users"), F.col("cohort_users")).alias("retention_rate"),
    )
