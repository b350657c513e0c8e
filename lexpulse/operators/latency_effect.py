"""How much better answers would be rated if slow ones were as well liked as fast ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexpulse.functions.rates import ratio
from lexpulse.operators.enrich import feedback_by_event

SLO_MS, CEILING_MS = 5_000, 900_000


def feedback_latency_effect(staged_events: DataFrame, staged_feedback: DataFrame) -> DataFrame:
    """Per module and latency band: events, valid and positive feedback, its rate and the gain in points.

    The gain is what the module's rate would rise by if the band were rated like answers
    within the latency objective.
    """
    latency = F.col("response_latency_ms")
    band = F.when(latency <= SLO_MS, "within_slo").when(latency >= CEILING_MS, "ceiling").otherwise("slow")
    counts = feedback_by_event(staged_feedback).select("event_id", "valid_feedback_count", "positive_feedback_count")
    timed = staged_events.filter(latency.isNotNull()).select("event_id", "module_tag", band.alias("latency_band"))
    total = lambda name: F.sum(F.coalesce(F.col(name), F.lit(0))).cast("long").alias(name)
    bands = timed.join(counts, "event_id", "left").groupBy("module_tag", "latency_band").agg(
        F.count("*").alias("event_count"), total("valid_feedback_count"), total("positive_feedback_count")
    )
    bands = bands.withColumn("positive_feedback_rate", ratio(F.col("positive_feedback_count"), F.col("valid_feedback_count")))
    module = Window.partitionBy("module_tag")
    rate = F.col("positive_feedback_rate")
    fast = F.max(F.when(F.col("latency_band") == "within_slo", rate)).over(module)
    share = ratio(F.col("valid_feedback_count"), F.sum("valid_feedback_count").over(module))
    gain = F.when(rate.isNotNull() & fast.isNotNull(), 100 * share * (fast - rate))
    return bands.withColumn("potential_gain_pp", gain)
