"""Structured Streaming jobs that keep staged events, feedback counts and weekly quality current.

Sources are raw Parquet tables, each one file or a folder of files; files may
arrive in any order, late, or redelivered. Each job keeps its progress
under ``<store_root>/_progress/<job>`` so that a restarted job resumes
from the last committed micro-batch, and each micro-batch writes its output
to its own folder of a change log, so a replayed batch never doubles rows.

* Each micro-batch logs the winning delivery of every id in it, a ``min`` over an
  ordering struct. The stored tables fold the log with the same ``min``, which gives
  the same winner however often and in whatever order rows arrive. A redelivered
  record so replaces the earlier copy, and the streams hold no state.
* Weekly quality is computed from the two maintained tables and the static
  users and workspaces, so its anchor, window and partial-week flag move as
  later events arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexpulse.operators import cleaning, enrich, marts
from lexpulse.operators.windows import Snapshot
from lexpulse.sources.schemas import RAW_EVENTS, RAW_FEEDBACK
from lexpulse.sources.session import pin_utc
from lexpulse.streaming import changelog
from lexpulse.streaming.ordering import EVENT_ORDER, FEEDBACK_ORDER, unpack, winners

EVENT_COLUMNS = [f.name for f in RAW_EVENTS.fields]
FEEDBACK_COLUMNS = [f.name for f in RAW_FEEDBACK.fields if f.name != "free_text"]


def raw_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the raw rows at ``source``: a folder of Parquet files, a pattern, or one file.

    Raises if nothing is there.
    """
    pin_utc(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        raise FileNotFoundError(f"no raw files at {source}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(found) == 1 and found[0].isFile():
        folder, _, name = source.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(stream: DataFrame, checkpoint: str, batch_fn) -> None:
    query = (
        stream.writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- events -----------------------------------------------------------------
def ingest_events(spark: SparkSession, source: str, store_root: str, max_files_per_trigger: int | None = None) -> None:
    """Log the winners of all available event files."""

    def log(df: DataFrame, batch_id: int) -> None:
        changelog.write_batch(winners(df, "event_id", EVENT_ORDER), f"{store_root}/events_log", batch_id)

    _run(raw_stream(spark, source, RAW_EVENTS, max_files_per_trigger), f"{store_root}/_progress/events", log)


def maintained_events(spark: SparkSession, store_root: str) -> DataFrame:
    """Staged events from the change log: the winning delivery per event_id."""
    schema = winners(spark.createDataFrame([], RAW_EVENTS), "event_id", EVENT_ORDER).schema
    folded = changelog.folded(spark, f"{store_root}/events_log", schema, "event_id")
    return cleaning.project_staged_events(unpack(folded, "event_id", EVENT_COLUMNS))


def stream_stage_events(spark: SparkSession, source: str, store_root: str, **kwargs) -> DataFrame:
    """Ingest what has arrived, then return the maintained staged events."""
    ingest_events(spark, source, store_root, **kwargs)
    return maintained_events(spark, store_root)


# --- feedback ---------------------------------------------------------------
def ingest_feedback(spark: SparkSession, source: str, store_root: str, max_files_per_trigger: int | None = None) -> None:
    """Log the winners of all available feedback files, without their free text."""

    def log(df: DataFrame, batch_id: int) -> None:
        changelog.write_batch(winners(df, "feedback_id", FEEDBACK_ORDER), f"{store_root}/feedback_log", batch_id)

    _run(raw_stream(spark, source, RAW_FEEDBACK, max_files_per_trigger), f"{store_root}/_progress/feedback", log)


def maintained_feedback_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """Feedback counts per event from the winning delivery of each record."""
    schema = winners(spark.createDataFrame([], RAW_FEEDBACK), "feedback_id", FEEDBACK_ORDER).schema
    folded = changelog.folded(spark, f"{store_root}/feedback_log", schema, "feedback_id")
    kept = unpack(folded, "feedback_id", FEEDBACK_COLUMNS).withColumn("free_text", F.lit(None).cast("string"))
    return enrich.feedback_by_event(cleaning.project_staged_feedback(kept))


def stream_feedback_by_event(spark: SparkSession, source: str, store_root: str, **kwargs) -> DataFrame:
    """Ingest what has arrived, then return the maintained per-event feedback counts."""
    ingest_feedback(spark, source, store_root, **kwargs)
    return maintained_feedback_counts(spark, store_root)


# --- weekly quality ---------------------------------------------------------
def stream_quality_weekly(spark: SparkSession, events_source: str, feedback_source: str, store_root: str,
                          staged_users: DataFrame, staged_workspaces: DataFrame, **kwargs) -> DataFrame:
    """Ingest both streams, then the weekly quality mart over the maintained tables."""
    ingest_events(spark, events_source, store_root, **kwargs)
    ingest_feedback(spark, feedback_source, store_root, **kwargs)
    events = maintained_events(spark, store_root)
    enriched = enrich.enrich_with_counts(
        events, maintained_feedback_counts(spark, store_root), staged_users, staged_workspaces
    )
    return marts.quality_weekly(enriched, Snapshot.of(events))
