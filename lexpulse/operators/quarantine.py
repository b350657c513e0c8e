"""Staged records that break the data contract, each with its reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexpulse.operators.checks import ACCEPTED_COUNTRIES, ACCEPTED_MODULES, not_accepted

REASONS = "reasons"


def _with_reasons(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``df`` and the names of all rules that a row breaks."""
    return df.withColumn(REASONS, F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])))


def kept(marked: DataFrame) -> DataFrame:
    """The records that break no rule."""
    return marked.where(F.size(REASONS) == 0).drop(REASONS)


def set_aside(marked: DataFrame) -> DataFrame:
    """The records that break a rule, with all their columns and reasons."""
    return marked.where(F.size(REASONS) > 0)


def mark_users(staged_users: DataFrame) -> DataFrame:
    """One row per user; a copy with a workspace comes before one without."""
    others = [F.col(c).asc_nulls_last() for c in staged_users.columns if c != "user_id"]
    ranked = staged_users.withColumn("_copy", F.row_number().over(Window.partitionBy("user_id").orderBy(*others)))
    one = ranked.where("_copy = 1").drop("_copy")
    return _with_reasons(one, {"missing_workspace": F.col("workspace_id").isNull()})


def mark_workspaces(staged_workspaces: DataFrame) -> DataFrame:
    return _with_reasons(staged_workspaces.distinct(), {"unlisted_country": not_accepted("country", ACCEPTED_COUNTRIES)})


def mark_events(staged_events: DataFrame, kept_users: DataFrame) -> DataFrame:
    """Events without a user or with one that is not kept, and those of no listed module."""
    known = kept_users.select("user_id").withColumn("_known", F.lit(True))
    rules = {
        "missing_user": F.col("user_id").isNull(),
        "unknown_user": F.col("user_id").isNotNull() & F.col("_known").isNull(),
        "missing_module": F.col("module_tag").isNull(),
        "unlisted_module": not_accepted("module_tag", ACCEPTED_MODULES),
    }
    joined = staged_events.join(known, "user_id", "left")
    return _with_reasons(joined, rules).select(*staged_events.columns, REASONS)


def findings(table: str, record_id: str, aside: DataFrame) -> DataFrame:
    """One row per record set aside and reason."""
    return aside.select(
        F.lit(table).alias("source_table"), F.col(record_id).alias("record_id"), F.explode(REASONS).alias("reason")
    )
