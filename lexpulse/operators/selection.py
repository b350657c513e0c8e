"""The weekly positive rate if users rated all kinds of answers equally often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.functions.rates import ratio
from lexpulse.operators.marts import LATENCY_SLO_MS
from lexpulse.operators.windows import Snapshot


def selection_adjusted_quality(enriched: DataFrame, snapshot: Snapshot, slo_ms: int = LATENCY_SLO_MS) -> DataFrame:
    """Per week of the trailing eight: the positive rate as given, and weighted by what was answered instead of what was rated.

    Answers of one module, plan and speed (within ``slo_ms``, slower, unknown) are one kind. The adjusted rate is the mean
    of the kinds' rates weighted by their answers; kinds without a rating cannot count, and ``represented_share`` says how much of
    the week the others are.
    """
    kinds = (
        enriched.filter(snapshot.in_window())
        .groupBy("week_start", "module_tag", "plan", (F.col("response_latency_ms") <= slo_ms).alias("fast"))
        .agg(*(F.sum(c).alias(c) for c in ("valid_feedback_count", "positive_feedback_count")), F.count("*").alias("events"))
    )
    rate = ratio(F.col("positive_feedback_count"), F.col("valid_feedback_count"))
    represented = F.sum(F.when(rate.isNotNull(), F.col("events")))
    weeks = kinds.groupBy("week_start").agg(
        F.sum("events").alias("event_count"),
        F.sum("valid_feedback_count").alias("valid_feedback_count"),
        ratio(F.sum("positive_feedback_count"), F.sum("valid_feedback_count")).alias("positive_feedback_rate"),
        ratio(F.sum(rate * F.col("events")), represented).alias("adjusted_positive_rate"),
        F.coalesce(represented, F.lit(0)).alias("represented"),
    )
    return weeks.withColumn("represented_share", ratio(F.col("represented"), F.col("event_count"))).drop("represented")
