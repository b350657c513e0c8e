"""A repeatable sample of answers for review by legal experts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRATUM = ("module_tag", "jurisdiction")


def legal_review_sample(staged_events: DataFrame, staged_workspaces: DataFrame, per_stratum: int = 50) -> DataFrame:
    """Up to ``per_stratum`` answers of every legal area and jurisdiction, each with its weight.

    Drawn are the answers whose ids have the smallest MD5 digests, so anyone can repeat the
    draw. An answer's weight is how many answers of its stratum it stands for. A null
    module or jurisdiction is a value of its own.
    """
    places = staged_workspaces.select("workspace_id", F.col("country").alias("jurisdiction"))
    answers = staged_events.select("event_id", "workspace_id", "module_tag", "created_at").join(places, "workspace_id", "left")
    # Sizes are counted apart from the ranking, which thus keeps only the first ranks of each task.
    sizes = answers.groupBy(*(F.col(c).alias(f"_{c}") for c in STRATUM)).agg(F.count("*").alias("stratum_size"))
    order = Window.partitionBy(*STRATUM).orderBy(F.md5("event_id"), "event_id")
    drawn = answers.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= per_stratum)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in STRATUM]
    return drawn.join(sizes, same).select(
        "event_id",
        *STRATUM,
        "created_at",
        "stratum_size",
        (F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))).alias("review_weight"),
    )
