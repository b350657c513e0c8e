"""From raw documents to packed training sequences, one stored stage after another.

Every stage takes ``(spark, docs, data_dir)``, with ``docs`` as the stage before left them,
and returns a DataFrame with the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexpulse.llm.jobs import table
from lexpulse.llm.lines import drop_repeated_lines
from lexpulse.llm.minhash import near_duplicates
from lexpulse.llm.packing import pack_documents
from lexpulse.llm.storage import stored
from lexpulse.llm.toxicity import score_toxicity, train_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the toxicity model does not reject."""
    model = train_toxicity(docs, table(spark, data_dir, "labels"))
    others = [c for c in docs.columns if c != "doc_id"]
    return score_toxicity(docs, model, others=others).where("predicted = 0").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each without the lines that an earlier one holds; ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = drop_repeated_lines(docs, others=others)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    gone = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("gone_id"), "text_key").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & F.xxhash64("text").eqNullSafe(F.col("text_key"))
    return docs.join(gone, same, "left_anti")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of the remaining documents with its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``, storing each one's result."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
