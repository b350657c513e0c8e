"""The operators applied to whole tables: each job takes ``(spark, data_dir)``.

``data_dir`` holds the tables ``documents``, ``embeddings``, ``pages`` and ``labels``
as ``<name>.parquet``, each one file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexpulse.llm.html import extract_text
from lexpulse.llm.language_model import score_texts
from lexpulse.llm.lines import drop_repeated_lines
from lexpulse.llm.minhash import near_duplicates
from lexpulse.llm.packing import pack_documents
from lexpulse.llm.phrases import mine_phrases
from lexpulse.llm.pieces import decode_pieces, encode_texts
from lexpulse.llm.search import search_texts
from lexpulse.llm.toxicity import score_toxicity, train_toxicity
from lexpulse.llm.vectors import near_duplicate_vectors


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2,048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines of earlier ones: counts and a digest of the text."""
    kept = drop_repeated_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, by a model learnt from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, table(spark, data_dir, "labels")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the near-duplicate group of every embedding."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a model learnt from six in seven of them."""
    return score_texts(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every twentieth of them."""
    return search_texts(table(spark, data_dir, "documents"), F.col("doc_id") % 20 == 0)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and a digest of the text decoded from them."""
    decoded = decode_pieces(encode_texts(table(spark, data_dir, "documents")))
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", F.sha2("text", 256).alias("text_sha256"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together best, over all documents."""
    return mine_phrases(table(spark, data_dir, "documents"))
