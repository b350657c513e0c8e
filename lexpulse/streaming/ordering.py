"""Ordering structs that encode "newest delivery wins" so that ``min`` picks the kept row.

``min`` over these structs is associative, commutative and idempotent, so it
can run map-side, inside a streaming state store, and again over a change log
of partial winners, always giving the row that deduplication keeps: newest
``created_at`` (nulls last), then the tie-break columns ascending with nulls
last. Every raw column except free text is part of the struct, which makes
the winner unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_ORDER = ("user_id", "workspace_id", "module_tag", "response_latency_ms", "response_tokens", "retrieved_chunks",
               "is_cached", "ingested_at")
FEEDBACK_ORDER = ("event_id", "user_id", "thumbs", "reason_tag", "ingested_at")


def ordering_struct(order: tuple[str, ...], payload: tuple[str, ...] = ()) -> Column:
    """struct(newest-first key, then each tie-break ascending with nulls last, then payload)."""
    fields = [
        F.col("created_at").isNull().alias("_o_ts_null"),
        (-F.unix_micros("created_at")).alias("_o_ts"),
    ]
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"_o{i}_null"), F.col(c).alias(c)]
    fields += [F.col(c).alias(c) for c in ("created_at", *payload)]
    return F.struct(*fields)


def winners(df: DataFrame, key: str, order: tuple[str, ...], payload: tuple[str, ...] = ()) -> DataFrame:
    """(key, kept) with kept = the minimum ordering struct per non-null key."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(ordering_struct(order, payload)).alias("kept"))


def unpack(winners_df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The kept raw row per key, columns in the given order."""
    return winners_df.select(*[F.col(key) if c == key else F.col(f"kept.{c}").alias(c) for c in columns])
