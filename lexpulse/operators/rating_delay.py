"""How many ratings recent weeks will have once late ones are in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexpulse.operators.windows import week_of


def rating_delay_forecast(staged_events: DataFrame, staged_feedback: DataFrame, anchor_date: Column) -> DataFrame:
    """Per closed week with answers: answers, ratings so far and the ratings to expect in the end.

    Ratings arrive weeks after their answers. How much a week's ratings grew from one
    delay to the next is taken from all older weeks that have lived through it, and a
    young week's count is multiplied by the growth that still lies before it. Only
    weeks that ended by ``anchor_date`` count, for answers and for ratings.
    """
    last = F.date_sub(week_of(F.date_add(anchor_date, 1)), 7)
    weeks_between = lambda start, end: (F.date_diff(end, start) / 7).cast("int")
    answers = staged_events.select("event_id", week_of("event_date").alias("week_start")).filter(F.col("week_start") <= last)
    ratings = staged_feedback.filter("thumbs is not null").select("event_id", week_of(F.to_date("created_at")).alias("rated_week"))
    delay = F.greatest(F.lit(0), weeks_between("week_start", "rated_week"))
    rated = (
        answers.join(ratings.filter(F.col("rated_week") <= last), "event_id")
        .groupBy("week_start", delay.alias("delay"))
        .agg(F.count("*").alias("ratings"))
    )
    # From here on there is one row for each week or delay.
    age = weeks_between("week_start", last).alias("weeks")
    given = answers.groupBy(age, "week_start").agg(F.count("*").alias("event_count"))
    by_week = rated.select(age, F.col("ratings").alias("rating_count"))
    by_delay = rated.select(F.col("delay").alias("weeks"), F.col("ratings").alias("delayed"))
    steps = (
        given.unionByName(by_week, allowMissingColumns=True)
        .unionByName(by_delay, allowMissingColumns=True)
        .groupBy("weeks")
        .agg(F.max("week_start").alias("week_start"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("event_count", "rating_count", "delayed")))
    )
    # Ratings with a shorter delay, of the weeks old enough to have had this one.
    before = F.sum(F.col("delayed") - F.col("rating_count")).over(Window.orderBy("weeks").rowsBetween(Window.unboundedPreceding, -1))
    grown = steps.withColumn("growth", F.when(before > 0, 1 + F.col("delayed") / before).otherwise(1.0))
    ahead = F.product("growth").over(Window.orderBy(F.desc("weeks")).rowsBetween(Window.unboundedPreceding, -1))
    expected = F.col("rating_count") * F.coalesce(ahead, F.lit(1.0))
    return grown.select("week_start", "event_count", "rating_count", expected.alias("expected_rating_count")).filter("week_start is not null")
