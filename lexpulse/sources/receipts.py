"""JSON receipts of a profiling or validation run.

Receipts of any size are written line by line. The validation receipt is one JSON
document assembled inside Spark: small result tables are folded into arrays of structs with ``collect_list`` (each holds a handful
of rows: weeks, modules, tiers, top signals) and written with
``ignoreNullFields=false`` so that a null is recorded rather than dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Decimal places kept in receipts: rates and scores, and point changes and risk.
RATE_PLACES = 6
POINT_PLACES = 3


def rounded(df: DataFrame, places: int = RATE_PLACES, point_columns: tuple[str, ...] = ()) -> DataFrame:
    """Doubles rounded half-even: ``places`` decimals, ``POINT_PLACES`` for point columns."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DoubleType):
            c = F.bround(c, POINT_PLACES if f.name in point_columns else places)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def as_array(df: DataFrame) -> Column:
    """An aggregate holding df's rows as a sorted array of structs (df must be small)."""
    return F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in df.columns])))


def write_json(doc: DataFrame, path: str) -> None:
    """Write a one-row document as a single JSON file, nulls kept."""
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def validation_receipt(summary: DataFrame, window: DataFrame, quality: DataFrame, comparison: DataFrame,
                       top_signals: DataFrame, confidence: DataFrame) -> DataFrame:
    """One row: the validation summary with the periods, weekly trend, module comparison and risk evidence."""
    point_cols = ("positive_rate_change_pp", "ci_low_pp", "ci_high_pp", "critical_issue_rate_change_pp", "risk_score")
    parts = {
        "quality_trend": rounded(quality.select("week_start", "quality_score", "event_count", "valid_feedback_count",
                                                "is_calendar_complete_week")),
        "module_period_comparison": rounded(comparison, point_columns=point_cols),
        "top_risk_signals": rounded(top_signals, point_columns=point_cols),
        "confidence_counts": confidence,
    }
    doc = summary.crossJoin(window)
    for name, df in parts.items():
        doc = doc.crossJoin(df.agg(as_array(df).alias(name)))
    return doc


def write_lines(entries: DataFrame, path: str) -> None:
    """Write ``entries`` to the one file ``path``, a JSON object on each line, sorted by all columns.

    Rows pass one by one, so the size of a receipt is no matter. An earlier file stays until the new one is complete
    and then gives way to it in one step. Nulls are kept.
    """
    folder = f"{path}.{uuid.uuid4().hex}"
    lines = entries.repartition(1).sortWithinPartitions(*entries.columns)
    lines.write.option("ignoreNullFields", "false").json(folder)
    spark = entries.sparkSession
    fs, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    made = fs.Path(folder)
    files = made.getFileSystem(conf)
    part = files.globStatus(fs.Path(folder, "part-*"))[0].getPath()
    replace = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    replace[0] = fs.Options.Rename.OVERWRITE
    fs.FileContext.getFileContext(made.toUri(), conf).rename(part, fs.Path(path), replace)
    files.delete(made, True)
