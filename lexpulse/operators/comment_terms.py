"""Words that tell comments on bad answers from comments on good ones.

Nobody's comment is shown: a word appears only where several people used it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run of letters and combining marks of any script.
WORD = r"[\p{L}\p{M}]+"
#: Words of fewer different people stay hidden.
LEAST_USERS = 5


def _log_odds(part: str, whole: str):
    return F.log((F.col(part) + 0.5) / (F.col(whole) - F.col(part) + 0.5))


def comment_terms(staged_events: DataFrame, staged_feedback: DataFrame, least_users: int = LEAST_USERS) -> DataFrame:
    """Per module and word: comments with each rating that hold it, and the log odds ratio of the two.

    A comment belongs to the module of the answer it rates and counts once per word. Comments
    without a valid rating, a known answer or a word are left out. Counts are first summed per
    person, so a frequent word is combined before the shuffle and costs one row a person after it.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("free_text", F.lit(WORD), F.lit(0)), F.lower))
    comments = (
        staged_feedback.where("thumbs is not null")
        .select("event_id", "user_id", "thumbs", words.alias("words"))
        .where(F.size("words") > 0)
        .join(staged_events.select("event_id", "module_tag"), "event_id")
    )
    bad, good = F.count_if(F.col("thumbs") == -1), F.count_if(F.col("thumbs") == 1)
    totals = comments.groupBy("module_tag").agg(bad.alias("all_negative"), good.alias("all_positive"))
    by_person = (
        comments.select("module_tag", "user_id", "thumbs", F.explode("words").alias("word"))
        .groupBy("module_tag", "word", "user_id")
        .agg(bad.alias("n"), good.alias("p"))
    )
    shown = (
        by_person.groupBy("module_tag", "word")
        .agg(
            F.sum("n").alias("negative_comment_count"),
            F.sum("p").alias("positive_comment_count"),
            F.count("user_id").alias("users"),
        )
        .where(F.col("users") >= least_users)
    )
    totals = totals.withColumnRenamed("module_tag", "module")
    return shown.join(totals, F.col("module_tag").eqNullSafe(F.col("module"))).select(
        "module_tag",
        "word",
        "negative_comment_count",
        "positive_comment_count",
        (_log_odds("negative_comment_count", "all_negative") - _log_odds("positive_comment_count", "all_positive")).alias(
            "log_odds_ratio"
        ),
    )
