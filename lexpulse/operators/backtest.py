"""Whether workspaces with a high risk score used the product less afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexpulse.functions.rates import ratio
from lexpulse.operators.windows import PERIOD_WEEKS, week_of

BAND = 10


def risk_score_backtest(history: DataFrame, staged_events: DataFrame, anchor_date: Column, weeks: int = PERIOD_WEEKS) -> DataFrame:
    """Per past week, confidence tier and band of the risk score: activity in the four weeks before and after.

    ``history`` has each workspace's score as of each past week. ``activity_share_ratio`` is the group's share of all events
    after over its share before; below 1 it lost ground. Only weeks whose four weeks after are over count.
    """
    weekly = staged_events.filter("event_date is not null").groupBy("workspace_id", week_of("event_date").alias("week")).agg(F.count("*").alias("events"))
    # The events of a week lie before the scores of this and the next three weeks, and after those of the four weeks before.
    steps = F.explode(F.sequence(F.lit(-weeks), F.lit(weeks - 1))).alias("step")
    dated = weekly.select("workspace_id", "events", "week", steps).withColumn("as_of_week", F.expr("date_add(week, 7 * step)"))
    part = lambda condition, name: F.coalesce(F.sum(F.when(condition, F.col("events"))), F.lit(0)).alias(name)
    around = dated.groupBy("workspace_id", "as_of_week").agg(part(F.col("step") >= 0, "before"), part(F.col("step") < 0, "after"))
    totals = around.groupBy("as_of_week").agg(F.sum("before").alias("all_before"), F.sum("after").alias("all_after"))

    scored = history.filter(F.col("risk_score").isNotNull() & (F.date_add("as_of_week", 7 * weeks + 6) <= anchor_date))
    band = (F.floor(F.round("risk_score", 6) / BAND) * BAND).cast("int")
    none = lambda name: F.coalesce(name, F.lit(0))
    groups = (
        scored.select("as_of_week", "risk_confidence", band.alias("score_band"), "workspace_id")
        .join(around, ["workspace_id", "as_of_week"], "left")
        .groupBy("as_of_week", "risk_confidence", "score_band")
        .agg(
            F.count("*").alias("workspace_count"),
            F.count_if(none("after") == 0).alias("silent_workspace_count"),
            F.sum(none("before")).alias("events_before"),
            F.sum(none("after")).alias("events_after"),
        )
    )
    share = lambda own, total: ratio(F.col(own), F.col(total))
    lost = F.try_divide(share("events_after", "all_after"), share("events_before", "all_before"))
    return groups.join(totals, "as_of_week", "left").withColumn("activity_share_ratio", lost).drop("all_before", "all_after")
