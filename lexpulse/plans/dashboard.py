"""All dashboard views from one published version of the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexpulse.operators import serving
from lexpulse.plans.publish import publish_marts
from lexpulse.sources.store import TableStore, new_version


def dashboard_views(store: TableStore, version: str | None = None) -> dict[str, DataFrame]:
    """The ten views by name, read from the stored marts of one version (the newest by default)."""
    version = version or store.latest_version("quality_weekly")
    modules, quality, health = (store.read(name, version) for name in ("module_weekly", "quality_weekly", "workspace_health"))
    return {
        "product_quality": serving.product_quality(modules),
        "workspace_risk": serving.workspace_risk(health),
        "north_star": serving.north_star(quality),
        "top_risk_signals": serving.top_risk_signals(health),
        "confidence_counts": serving.confidence_counts(health),
        "risk_queue": serving.risk_queue(health),
        "filter_options": serving.filter_options(health),
        "latest_week_evidence": serving.latest_week_evidence(modules),
        "score_components_long": serving.score_components_long(quality),
        "headline_summary": serving.headline_summary(quality),
    }


def refresh_dashboard(spark: SparkSession, data_dir: str, store_root: str) -> DataFrame:
    """Publish the marts, store every view computed from them, and report ``(view_name, row_count, dataset_anchor_date)``.

    The views become current together, so readers never see two published versions at once.
    """
    version = new_version()
    publish_marts(spark, data_dir, store_root, version)
    store = TableStore(spark, store_root)
    views = dashboard_views(store, version)
    store.write(views, version)
    anchor = store.read("workspace_health", version).select(F.max("dataset_anchor_date")).scalar()
    counts = [
        store.read(name, version).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in views
    ]
    return reduce(DataFrame.unionByName, counts).withColumn("dataset_anchor_date", anchor)
