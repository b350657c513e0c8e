"""Removal of the identity and comments of deleted accounts."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 64


class Pseudonyms:
    """Keyed digests (HMAC-SHA-256) that stand for user ids.

    Equal ids get equal pseudonyms wherever they occur and whenever a lost task is run
    again. The key is drawn for each object, held in memory only and never stored, so
    nobody can compute a pseudonym from an id afterwards. ``prefix`` marks this object's
    pseudonyms and is random too, so none equals an id that was there before.
    """

    def __init__(self) -> None:
        key = secrets.token_bytes(_BLOCK)
        self._inner = bytes(b ^ 0x36 for b in key)
        self._outer = bytes(b ^ 0x5C for b in key)
        self.prefix = f"erased-{secrets.token_hex(8)}-"

    def of(self, user_id: Column) -> Column:
        inner = F.unhex(F.sha2(F.concat(F.lit(self._inner), user_id.cast("binary")), 256))
        return F.concat(F.lit(self.prefix), F.sha2(F.concat(F.lit(self._outer), inner), 256))


def deleted_ids(raw_users: DataFrame) -> DataFrame:
    """Ids of accounts that any row of the user table marks as deleted."""
    return raw_users.where("is_deleted and user_id is not null").select("user_id").distinct()


def erase_users(table: DataFrame, deleted: DataFrame, pseudonyms: Pseudonyms, comment: str | None = None) -> DataFrame:
    """``table`` with a pseudonym for each of the ``deleted`` users and no ``comment`` of theirs.

    All rows, repeated ones included, and all other columns stay as they are.
    """
    marked = table.join(deleted.withColumn("_deleted", F.lit(True)), "user_id", "left")
    gone = F.col("_deleted").isNotNull()
    changed = {"user_id": F.when(gone, pseudonyms.of(F.col("user_id"))).otherwise(F.col("user_id"))}
    if comment:
        changed[comment] = F.when(~gone, F.col(comment))
    return marked.withColumns(changed).select(*table.columns)


def erasure_report(name: str, column: str, source: DataFrame, erased: DataFrame, pseudonyms: Pseudonyms) -> DataFrame:
    """How many values of ``column`` the stored table ``erased`` holds, and how many differ from ``source``."""
    values = erased.groupBy(column).agg(F.count("*").alias("n"))
    replaced, present = F.col(column).startswith(pseudonyms.prefix), F.col(column).isNotNull()
    after = values.agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(replaced, F.col("n")).otherwise(0) - F.when(present, F.col("n")).otherwise(0)).alias("changed_values"),
        F.count(column).alias("distinct_values"),
    )
    before = source.agg(F.count(column).alias("changed_values"))
    counts = ("row_count", "changed_values", "distinct_values")
    return (
        after.unionByName(before, allowMissingColumns=True)
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
        .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), *counts)
    )
