"""Source profiling: counts that describe how dirty the raw inputs are.

Each profile is one or two grouped aggregations; nothing is collected to the
driver. Dimensions that can repeat a key are aggregated per key first (for
"earlier than *some* row" the latest value per key decides), so a join never
multiplies the events it counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, TimestampType

from lexpulse.functions.labels import KNOWN_MODULES, strip_spaces
from lexpulse.functions.rates import ratio

# Latency recorded when an answer hit the product's 900 second ceiling.
LATENCY_CEILING_MS = 900_000

# Arrival later than this after creation counts as late.
LATE_ARRIVAL_SECONDS = 3600

# Creation older than this before arrival counts as stale.
STALE_ARRIVAL_DAYS = 7

NULL_TEXT = "<null>"


def _count(cond: Column | None = None) -> Column:
    return F.count(F.lit(1)) if cond is None else F.count_if(cond)


def row_fingerprint(df: DataFrame) -> tuple[Column, Column]:
    """A 96-bit fingerprint of a whole row in two parts; each column adds its null flag, so nulls count as values."""
    parts = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(*parts), F.hash(*parts)


def id_counts(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per raw table, given with its id column: its rows and ids, and how the rows share them.

    Rows of an id are compared by fingerprint: an id conflicts when its smallest and
    largest fingerprints differ. All counts follow from one aggregation by id, combined map-side, so
    long rows (free text) are never shuffled; a false match would need a
    96-bit collision between copies of the same id.
    """
    parts = []
    for name, (df, key) in tables.items():
        long, short = row_fingerprint(df)
        per_id = df.groupBy(F.col(key).alias("id")).agg(
            _count().alias("n"), F.min(long).alias("l0"), F.max(long).alias("l1"), F.min(short).alias("s0"), F.max(short).alias("s1")
        )
        differ = (F.col("l0") != F.col("l1")) | (F.col("s0") != F.col("s1"))
        parts.append(
            per_id.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("raw_rows"),
                F.count("id").alias("distinct_keys"),
                F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
                _count(F.col("n") > 1).alias("ids_repeated"),
                _count(F.col("id").isNotNull() & differ).alias("conflicting_ids"),
            ).withColumn("table_name", F.lit(name))
        )
    return reduce(DataFrame.unionByName, parts)


def profile_row_counts(counts: DataFrame) -> DataFrame:
    """Raw rows and distinct non-null ids for each source table of ``id_counts``."""
    return counts.select("table_name", "raw_rows", "distinct_keys")


def _by_record_type(counts: DataFrame, *columns: str) -> DataFrame:
    kind = F.when(F.col("table_name") == "answer_events", "event").when(F.col("table_name") == "answer_feedback", "feedback")
    return counts.select(kind.alias("record_type"), *columns).filter("record_type is not null")


def profile_duplicate_rows(counts: DataFrame) -> DataFrame:
    """Surplus rows beyond the first per id, and ids repeated; null ids count as one id."""
    return _by_record_type(counts, "surplus_rows", "ids_repeated")


def profile_conflicting_duplicates(counts: DataFrame) -> DataFrame:
    """Non-null ids with several raw rows that are not all identical (null equals null)."""
    return _by_record_type(counts, "conflicting_ids")


def _missing_workspace(df: DataFrame, known_workspaces: DataFrame) -> Column:
    return df.join(known_workspaces, "workspace_id", "left_anti").agg(_count().alias("n")).scalar()


def profile_orphans(staged_feedback, staged_events, raw_users, raw_workspaces) -> DataFrame:
    """Feedback without an event, users and events without a known workspace."""
    known = raw_workspaces.select("workspace_id").filter(F.col("workspace_id").isNotNull()).distinct()
    orphans = staged_feedback.join(staged_events.select("event_id"), "event_id", "left_anti")
    return orphans.agg(_count().alias("orphan_feedback")).select(
        "orphan_feedback",
        _missing_workspace(raw_users, known).alias("users_missing_workspace"),
        _missing_workspace(staged_events, known).alias("events_missing_workspace"),
    )


def profile_value_anomalies(staged_feedback, staged_events, raw_workspaces) -> DataFrame:
    """Invalid thumbs (null included), negative latency, zero chunks, missing countries."""
    fb = staged_feedback.agg(_count(~F.coalesce(F.col("thumbs_raw").isin(-1, 1), F.lit(False))).alias("invalid_thumbs"))
    ev = staged_events.agg(
        _count(F.col("response_latency_ms_raw") < 0).alias("negative_latency"),
        _count(F.col("retrieved_chunks") == 0).alias("zero_retrieved_chunks"),
    )
    country = strip_spaces("country")
    ws = raw_workspaces.agg(_count(country.isNull() | (country == "")).alias("missing_country"))
    return fb.crossJoin(ev).crossJoin(ws)


def profile_temporal(staged_events, staged_users, staged_workspaces) -> DataFrame:
    """Events before some row of their user's creation, their workspace's signup, or either."""
    users = (
        staged_users.groupBy("user_id").agg(F.max("created_at").alias("_latest_user_created"))
    )
    workspaces = (
        staged_workspaces.groupBy("workspace_id").agg(F.max("signup_date").alias("_latest_signup"))
    )
    joined = staged_events.select("user_id", "workspace_id", "created_at", "event_date").join(
        users, "user_id", "left"
    ).join(workspaces, "workspace_id", "left")
    before_user = F.coalesce(F.col("created_at") < F.col("_latest_user_created"), F.lit(False))
    before_signup = F.coalesce(F.col("event_date") < F.col("_latest_signup"), F.lit(False))
    return joined.agg(
        _count(before_user).alias("events_before_user_created_at"),
        _count(before_signup).alias("events_before_workspace_signup"),
        _count(before_user | before_signup).alias("events_with_temporal_warning"),
    )


def profile_multi_feedback(staged_feedback: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Known events that at least two deduplicated feedback records refer to.

    Staged feedback has one row per feedback_id, so counting rows counts distinct records.
    """
    per_event = staged_feedback.groupBy("event_id").agg(_count().alias("n"))
    multi = per_event.filter(F.col("n") >= 2).join(staged_events.select("event_id"), "event_id", "left_semi")
    return multi.agg(_count().alias("events_with_multiple_feedback"))


def profile_deleted_users(raw_users: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Deleted user rows, and deduplicated events made by a deleted user id."""
    deleted = raw_users.filter(F.col("is_deleted"))
    events = staged_events.join(deleted.select("user_id").distinct(), "user_id", "left_semi")
    return deleted.agg(_count().alias("deleted_users")).select(
        "deleted_users", events.agg(_count().alias("n")).scalar().alias("events_from_deleted_users")
    )


def profile_unexpected_modules(staged_events: DataFrame, known=KNOWN_MODULES) -> DataFrame:
    """Canonical module values outside the known legal areas, with their event counts."""
    tag = F.col("module_tag")
    return (
        staged_events.filter(tag.isNotNull() & ~tag.isin(*known))
        .groupBy("module_tag")
        .agg(_count().alias("event_count"))
    )


def profile_latency(staged_events: DataFrame) -> DataFrame:
    """Over valid latency: events at the 900 s ceiling, cached and uncached medians."""
    lat = F.col("response_latency_ms_raw")
    return staged_events.filter(lat >= 0).agg(
        _count(lat == LATENCY_CEILING_MS).alias("valid_900_second_events"),
        F.median(F.when(F.col("is_cached"), lat)).alias("cached_median_ms"),
        F.median(F.when(~F.col("is_cached"), lat)).alias("non_cached_median_ms"),
    )


def profile_time_range(staged_events: DataFrame) -> DataFrame:
    """Earliest and latest answer time, and rows without a time."""
    return staged_events.agg(
        F.min("created_at").alias("min_created_at"),
        F.max("created_at").alias("max_created_at"),
        _count(F.col("created_at").isNull()).alias("rows_without_time"),
    )


def profile_frequencies(staged_events: DataFrame, kept_feedback: DataFrame) -> DataFrame:
    """Value counts of raw and canonical module, raw thumbs and raw reason after deduplication.

    ``kept_feedback`` holds the kept raw feedback rows (before cleaning); only
    the reason keeps nulls, counted under ``<null>``.
    """
    fields = (
        ("module_tag_raw", staged_events, F.col("module_tag_raw"), False),
        ("module_tag", staged_events, F.col("module_tag"), False),
        ("thumbs_raw", kept_feedback, F.col("thumbs").cast("string"), False),
        ("reason_tag_raw", kept_feedback, F.coalesce(F.col("reason_tag"), F.lit(NULL_TEXT)), True),
    )
    parts = []
    for field, df, value, keep_null in fields:
        values = df.select(value.alias("value"))
        if not keep_null:
            values = values.filter(F.col("value").isNotNull())
        parts.append(values.groupBy("value").agg(_count().alias("row_count")).select(
            F.lit(field).alias("field"), "value", "row_count"
        ))
    return reduce(DataFrame.unionByName, parts)


def _micros_between(later: str, earlier: str) -> Column:
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def profile_arrival_lag(raw_events: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, late rows, untimed rows, largest delay and stale rows."""
    lag = _micros_between("ingested_at", "created_at")
    return raw_events.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        _count().alias("rows_received"),
        _count(lag > LATE_ARRIVAL_SECONDS * 1_000_000).alias("late_rows"),
        _count(F.col("created_at").isNull()).alias("untimed_rows"),
        F.max(F.expr("(unix_micros(ingested_at) - unix_micros(created_at)) div 1000000")).alias("max_lag_seconds"),
        _count(lag > STALE_ARRIVAL_DAYS * 86_400 * 1_000_000).alias("stale_rows"),
    )


def profile_late_feedback(staged_feedback: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Per event week: feedback records, those given after the week closed, undated ones, late share."""
    events = staged_events.filter(F.col("event_date").isNotNull()).select(
        "event_id", F.trunc("event_date", "week").alias("week_start")
    )
    fb = staged_feedback.select("event_id", F.col("created_at").alias("_given_at"))
    joined = fb.join(events, "event_id", "inner")
    late = F.to_date("_given_at") > F.date_add("week_start", 6)
    out = joined.groupBy("week_start").agg(
        _count().alias("feedback_records"),
        _count(late).alias("late_records"),
        _count(F.col("_given_at").isNull()).alias("undated_records"),
    )
    return out.withColumn("late_share", ratio(F.col("late_records"), F.col("feedback_records")))


# --- long form ------------------------------------------------------------
def value_text(c: Column, dtype) -> Column:
    """A profile value as text: ISO 8601 UTC with 'Z' for instants, 'true'/'false', plain digits."""
    if isinstance(dtype, TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if isinstance(dtype, BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dtype, DoubleType):
        return c.cast("string")
    return c.cast("string")


def to_long_form(section: str, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows of one profile as (section, item, metric, value) text."""
    measures = [f for f in df.schema.fields if f.name not in keys]
    item = (
        F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit(NULL_TEXT)) for k in keys])
        if keys
        else F.lit("")
    )
    texts = df.select(item.alias("item"), *[value_text(F.col(f.name), f.dataType).alias(f.name) for f in measures])
    return texts.unpivot(["item"], [f.name for f in measures], "metric", "value").select(
        F.lit(section).alias("section"), "item", "metric", "value"
    )
