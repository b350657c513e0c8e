"""Full build and publishing of the marts.

``build_marts`` stages, enriches, computes the three marts, runs all 40
checks and publishes the marts only when no error check fails; warnings never
block. ``publish_marts`` stores enriched events (partitioned by week) and the
marts without gating and reads them back for serving.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from lexpulse.operators import cleaning, enrich
from lexpulse.plans import suite
from lexpulse.plans.model import QualityModel
from lexpulse.sources.readers import load_raw
from lexpulse.sources.store import TableStore, new_version, stored

MART_NAMES = ("module_weekly", "quality_weekly", "workspace_health")

BUILD_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("published", BooleanType(), False),
    ]
)


def marts_of(m: QualityModel) -> dict[str, DataFrame]:
    return {"module_weekly": m.module_weekly, "quality_weekly": m.quality_weekly, "workspace_health": m.workspace_health}


def build_marts(spark: SparkSession, data_dir: str, store_root: str, version: str | None = None) -> DataFrame:
    """Full refresh gated by the checks; one row per mart with its rows and whether it was published.

    Staged and enriched tables are stored once and the marts are
    stored before the checks, so checks, counts and the write all read
    the same computed rows. When an error check fails nothing is written and
    the previously published versions stay current.
    """
    return publish_checked(QualityModel.from_dir(spark, data_dir).materialized(), store_root, version)


def publish_checked(m: QualityModel, store_root: str, version: str | None = None) -> DataFrame:
    """The same for a model whose staged and enriched tables are stored."""
    frozen = {name: stored(df, name) for name, df in marts_of(m).items()}
    report = suite.check_report(_with_marts(m, frozen))
    blocked = suite.blocking_failures(report).limit(1).count() > 0
    if not blocked:
        TableStore(m.spark, store_root).write(frozen, version or new_version())
    rows = [(name, df.count(), not blocked) for name, df in frozen.items()]
    return m.spark.createDataFrame(rows, BUILD_SCHEMA)


def _with_marts(m: QualityModel, frozen: dict[str, DataFrame]) -> QualityModel:
    """The model with its mart properties replaced by already computed tables."""
    for name, df in frozen.items():
        m.__dict__[name] = df
    return m


STORED_TABLES = ("enrich_events", "module_weekly", "quality_weekly", "workspace_health")


def publish_marts(spark: SparkSession, data_dir: str, store_root: str, version: str | None = None) -> DataFrame:
    """Store enriched events and the three marts as a new version, then read them back.

    Returns (table_name, row_count) counted over the read-back tables.
    """
    raw = load_raw(spark, data_dir)
    m = QualityModel(raw, staged={"workspaces": stored(cleaning.stage_workspaces(raw.workspaces), "workspaces")})
    store = TableStore(spark, store_root)
    version = version or new_version()
    counted = enrich.with_feedback_counts(m.staged_events, enrich.feedback_by_event(m.staged_feedback))
    enriched = enrich.with_context(counted, m.staged_users, m.staged_workspaces, by_pair=True, pairs_from=raw.events)
    # The marts read the written events, so these are stored once.
    m.enriched = store.put("enrich_events", enriched, version, ["week_start"])
    tables = {"enrich_events": m.enriched, **marts_of(m)}
    for name in MART_NAMES:
        store.put(name, tables[name], version)
    store.commit({name: df.schema for name, df in tables.items()}, version)
    return read_back_counts(store, STORED_TABLES)


def read_back_counts(store: TableStore, names) -> DataFrame:
    parts = [
        store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def read_published(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """The current published version of a stored table, for serving queries."""
    return TableStore(spark, store_root).read(name)
