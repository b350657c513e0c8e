"""Staging: keep the newest delivery per id, type and normalise columns.

Bad values become null while the delivered value stays in a ``*_raw`` column.
Deduplication is a ``row_number() == 1`` filter per id; Spark plans it with a
partial group limit before the shuffle, so an id delivered many times is cut
down map-side and a hot id never lands whole in one task. The ordering ends
with every remaining column, which makes the kept row deterministic: a stage
that is re-run after a lost executor keeps the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexpulse.functions.labels import canonical_lower, canonical_module, canonical_reason, strip_spaces
from lexpulse.functions.timeparse import parse_utc_text

# Tie-breaks after the newest created_at, in the order that decides the kept row.
EVENT_TIE_BREAKS = ("user_id", "workspace_id", "module_tag")
FEEDBACK_TIE_BREAKS = ("event_id", "user_id", "thumbs")

# Valid ratings: thumbs down and thumbs up.
VALID_THUMBS = (-1, 1)


# Long free text is left out of the ordering so that scans which do not need
# it can prune the column; copies differing only in free text are equivalent.
UNORDERED_COLUMNS = ("free_text",)


def latest_per_key(df: DataFrame, key: str, ts: str, tie_breaks: tuple[str, ...]) -> DataFrame:
    """The newest row per non-null ``key`` (null ``ts`` last), ties ascending with nulls last."""
    rest = [c for c in df.columns if c not in (key, ts, *tie_breaks, *UNORDERED_COLUMNS)]
    order: list[Column] = [F.col(ts).desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in (*tie_breaks, *rest)]
    w = Window.partitionBy(key).orderBy(*order)
    return (
        df.filter(F.col(key).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def guard(value: Column, valid: Column) -> tuple[Column, Column]:
    """(clean value, validity flag): clean is null unless valid; the flag is null for null input."""
    return F.when(valid, value), valid


def latest_events(raw_events: DataFrame) -> DataFrame:
    """Raw event rows, one per event_id, as delivered in the kept copy."""
    return latest_per_key(raw_events, "event_id", "created_at", EVENT_TIE_BREAKS)


def latest_feedback(raw_feedback: DataFrame) -> DataFrame:
    """Raw feedback rows, one per feedback_id, as delivered in the kept copy."""
    return latest_per_key(raw_feedback, "feedback_id", "created_at", FEEDBACK_TIE_BREAKS)


def stage_events(raw_events: DataFrame) -> DataFrame:
    """One row per event: canonical module, guarded latency and the UTC event date."""
    return project_staged_events(latest_events(raw_events))


def project_staged_events(kept: DataFrame) -> DataFrame:
    """Staged event columns from kept raw rows (one per event_id)."""
    latency = F.col("response_latency_ms")
    clean_latency, latency_ok = guard(latency, latency >= 0)
    return kept.select(
        "event_id",
        "user_id",
        "workspace_id",
        F.col("module_tag").alias("module_tag_raw"),
        canonical_module("module_tag").alias("module_tag"),
        latency.alias("response_latency_ms_raw"),
        clean_latency.alias("response_latency_ms"),
        latency_ok.alias("is_valid_latency"),
        "response_tokens",
        "retrieved_chunks",
        "is_cached",
        "created_at",
        F.to_date("created_at").alias("event_date"),
    )


def stage_feedback(raw_feedback: DataFrame) -> DataFrame:
    """One row per feedback record: guarded thumbs, canonical reason; orphans and free text kept."""
    return project_staged_feedback(latest_feedback(raw_feedback))


def project_staged_feedback(kept: DataFrame) -> DataFrame:
    """Staged feedback columns from kept raw rows (one per feedback_id)."""
    thumbs = F.col("thumbs")
    clean_thumbs, thumbs_ok = guard(thumbs, thumbs.isin(*VALID_THUMBS))
    return kept.select(
        "feedback_id",
        "event_id",
        "user_id",
        thumbs.alias("thumbs_raw"),
        clean_thumbs.alias("thumbs"),
        thumbs_ok.alias("is_valid_thumbs"),
        canonical_reason("reason_tag").alias("reason_tag"),
        "free_text",
        "created_at",
    )


def stage_users(raw_users: DataFrame) -> DataFrame:
    """Typed user export: lower-case role, creation text parsed to a UTC instant; no dedup."""
    return raw_users.select(
        "user_id",
        "workspace_id",
        canonical_lower("role").alias("user_role"),
        parse_utc_text("created_at").alias("created_at"),
        "is_deleted",
    )


def stage_workspaces(raw_workspaces: DataFrame) -> DataFrame:
    """Typed workspaces: upper-case country (UNKNOWN when blank), lower-case plan and size."""
    country_raw = F.upper(strip_spaces("country"))
    return raw_workspaces.select(
        "workspace_id",
        country_raw.alias("country_raw"),
        F.when(country_raw.isNull() | (country_raw == ""), F.lit("UNKNOWN"))
        .otherwise(country_raw)
        .alias("country"),
        canonical_lower("plan").alias("plan"),
        canonical_lower("firm_size_bucket").alias("firm_size_bucket"),
        "signup_date",
    )
