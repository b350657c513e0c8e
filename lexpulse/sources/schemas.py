"""Explicit schemas of the four raw tables, every column nullable.

Reading with a declared schema keeps the job independent of whatever a file
happens to infer and fails fast on a type change upstream.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_EVENTS = _schema(
    ("event_id", StringType()),
    ("user_id", StringType()),
    ("workspace_id", StringType()),
    ("module_tag", StringType()),
    ("response_latency_ms", LongType()),
    ("response_tokens", LongType()),
    ("retrieved_chunks", LongType()),
    ("is_cached", BooleanType()),
    ("created_at", TimestampType()),
    ("ingested_at", TimestampType()),
)

RAW_FEEDBACK = _schema(
    ("feedback_id", StringType()),
    ("event_id", StringType()),
    ("user_id", StringType()),
    ("thumbs", IntegerType()),
    ("reason_tag", StringType()),
    ("free_text", StringType()),
    ("created_at", TimestampType()),
    ("ingested_at", TimestampType()),
)

RAW_USERS = _schema(
    ("user_id", StringType()),
    ("workspace_id", StringType()),
    ("role", StringType()),
    ("created_at", StringType()),
    ("is_deleted", BooleanType()),
)

RAW_WORKSPACES = _schema(
    ("workspace_id", StringType()),
    ("country", StringType()),
    ("plan", StringType()),
    ("firm_size_bucket", StringType()),
    ("signup_date", DateType()),
)

TABLE_SCHEMAS = {
    "answer_events": RAW_EVENTS,
    "answer_feedback": RAW_FEEDBACK,
    "workspace_users": RAW_USERS,
    "workspaces": RAW_WORKSPACES,
}
