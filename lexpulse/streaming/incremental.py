"""Daily incremental merge of newly arrived events and feedback into stored enriched events.

A batch (one arrival day) upserts by id: it writes the winning delivery of every
event and feedback record in it to its own folder of the store. Readers fold all
batches with the same ``min`` over the ordering struct, so a redelivered or late
record takes effect on earlier events, and enrich the result.

A batch costs one write in proportion to its own rows, whatever the history. Its
folder appears when the write has ended, so a batch that failed half-way leaves
nothing to readers, and one applied again writes the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexpulse.operators import cleaning, enrich
from lexpulse.sources.schemas import RAW_EVENTS, RAW_FEEDBACK
from lexpulse.streaming import changelog
from lexpulse.streaming.jobs import EVENT_COLUMNS, FEEDBACK_COLUMNS
from lexpulse.streaming.ordering import EVENT_ORDER, FEEDBACK_ORDER, unpack, winners

MERGED_COLUMNS = (
    "event_id", "user_id", "workspace_id", "module_tag", "response_latency_ms", "created_at", "event_date",
    "week_start", "feedback_record_count", "valid_feedback_count", "positive_feedback_count",
    "negative_feedback_count", "critical_issue_count", "is_missing_user", "is_missing_workspace",
)
ARRIVAL_COLUMN = "arrival_date"
#: Bytes of a row group in landed files. A task reads whole row groups, so small ones let all cores share a busy day.
ROW_GROUP = 4 << 20


def _kept(raw_events: DataFrame, raw_feedback: DataFrame) -> DataFrame:
    """The winners of both feeds in one table: an event or a feedback record in each row."""
    events = winners(raw_events, "event_id", EVENT_ORDER).withColumnRenamed("kept", "event")
    feedback = winners(raw_feedback, "feedback_id", FEEDBACK_ORDER).withColumnRenamed("kept", "feedback")
    return events.unionByName(feedback, allowMissingColumns=True)


def merge_batch(raw_events: DataFrame, raw_feedback: DataFrame, store_root: str, batch: str) -> None:
    """Merge the raw rows of one batch into the store; ``batch`` names it."""
    changelog.write_batch(_kept(raw_events, raw_feedback), f"{store_root}/merged", batch)


def _folded(spark: SparkSession, store_root: str, key: str, kind: str, columns: list[str]) -> DataFrame:
    """The winner of all merged winners of one feed, as raw rows."""
    schema = _kept(spark.createDataFrame([], RAW_EVENTS), spark.createDataFrame([], RAW_FEEDBACK)).schema
    log = changelog.read_log(spark, f"{store_root}/merged", schema).filter(F.col(key).isNotNull())
    return unpack(log.groupBy(key).agg(F.min(kind).alias("kept")), key, columns)


def kept_events(spark: SparkSession, store_root: str) -> DataFrame:
    """The raw event rows that deduplication keeps of everything merged so far."""
    return _folded(spark, store_root, "event_id", "event", EVENT_COLUMNS)


def kept_feedback(spark: SparkSession, store_root: str) -> DataFrame:
    """The same of feedback, without its free text."""
    kept = _folded(spark, store_root, "feedback_id", "feedback", FEEDBACK_COLUMNS)
    return kept.withColumn("free_text", F.lit(None).cast("string"))


def stored_enriched(
    spark: SparkSession, store_root: str, staged_users: DataFrame, staged_workspaces: DataFrame
) -> DataFrame:
    """Enriched events for everything merged so far."""
    return enrich.enrich_events(
        cleaning.project_staged_events(kept_events(spark, store_root)),
        cleaning.project_staged_feedback(kept_feedback(spark, store_root)),
        staged_users,
        staged_workspaces,
    )


def arrival_days(raw_events: DataFrame, raw_feedback: DataFrame) -> list:
    """The UTC arrival dates of both feeds, in order (the batch schedule, one small row per day)."""
    days = raw_events.select(F.to_date("ingested_at").alias("d")).unionByName(
        raw_feedback.select(F.to_date("ingested_at").alias("d"))
    ).distinct()
    return [r["d"] for r in days.orderBy("d").collect()]


def land_by_arrival_day(df: DataFrame, path: str) -> None:
    """Write a raw feed partitioned by UTC arrival date, as daily drops arrive."""
    landed = df.withColumn(ARRIVAL_COLUMN, F.to_date("ingested_at")).hint("rebalance", ARRIVAL_COLUMN)
    landed.write.mode("overwrite").option("parquet.block.size", ROW_GROUP).partitionBy(ARRIVAL_COLUMN).parquet(path)


def arrivals_of(spark: SparkSession, path: str, schema, day) -> DataFrame:
    """One day's landed rows, from that day's folder alone; none if the feed brought nothing."""
    return changelog.read_log(spark, f"{path}/{ARRIVAL_COLUMN}={day}", schema)


def replay_daily(
    spark: SparkSession,
    raw_events: DataFrame,
    raw_feedback: DataFrame,
    staged_users: DataFrame,
    staged_workspaces: DataFrame,
    store_root: str,
) -> DataFrame:
    """Merge every arrival day in order, then return the stored enriched rows.

    The raw feeds are first landed once, partitioned by arrival day, so each
    batch reads only its own day instead of scanning the whole history.
    """
    events_path, feedback_path = f"{store_root}/_arrivals/events", f"{store_root}/_arrivals/feedback"
    land_by_arrival_day(raw_events, events_path)
    land_by_arrival_day(raw_feedback.drop("free_text"), feedback_path)
    slim = StructType([f for f in RAW_FEEDBACK.fields if f.name != "free_text"])
    for day in arrival_days(raw_events, raw_feedback):
        merge_batch(
            arrivals_of(spark, events_path, RAW_EVENTS, day),
            arrivals_of(spark, feedback_path, slim, day),
            store_root,
            str(day),
        )
    return stored_enriched(spark, store_root, staged_users, staged_workspaces).select(*MERGED_COLUMNS)
