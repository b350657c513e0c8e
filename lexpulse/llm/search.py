"""Exact top-k search by BM25 over an inverted index in shards."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexpulse.llm.batches import slices
from lexpulse.llm.storage import stored
from lexpulse.llm.words import word_hashes

K1, B = 1.2, 0.75
#: Documents in a shard, documents in a block of it, and queries that meet a shard at once.
SHARD, BLOCK, QUERIES = 2048, 128, 500
#: Bytes of text whose words are counted at once.
COUNTED = 8 << 20


def _postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word, text and count of every distinct word in a text, sorted by word and text; and the words in each text."""
    hashes, first = word_hashes(texts)
    words, rows = hashes.view(np.int64), np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((rows, words))
    words, rows = words[order], rows[order]
    new = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])])[: len(words)])
    return words[new], rows[new], np.diff(np.append(new, len(words))), np.diff(first)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word occurs; without a word, the number of all words."""
    for batch in slices(batches, limit=COUNTED):
        words, _, _, lengths = _postings(batch.column("text"))
        words, n = np.unique(words, return_counts=True)
        total = np.arange(len(words) + 1) == len(words)
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(np.append(words, 0), mask=total), "n": pa.array(np.append(n, lengths.sum()))}
        )


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=COUNTED):
        words, rows, counts, _ = _postings(batch.column("text"))
        yield pa.RecordBatch.from_pydict(
            {"query": batch.column("query").take(pa.array(rows)), "word": pa.array(words), "times": pa.array(counts)}
        )


def _index(mean_length: float):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, SHARD):
                part = batch.slice(low, SHARD)
                words, rows, counts, lengths = _postings(part.column("text"))
                impact = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[rows] / mean_length))
                terms, start = np.unique(words, return_index=True)
                columns = {
                    "terms": terms,
                    "starts": np.append(start, len(words)).astype(np.int64),
                    "rows": rows.astype(np.int16),
                    "impacts": impact.astype(np.float64),
                }
                shard = {name: pa.array([x.tobytes()], pa.binary()) for name, x in columns.items()}
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id"))
                yield pa.RecordBatch.from_pydict({"ids": ids, **shard})

    return build


class _Shard:
    """An inverted index of some texts, with each word's largest impact in every block of them."""

    def __init__(self, terms: bytes, starts: bytes, rows: bytes, impacts: bytes, size: int) -> None:
        self.terms, self.starts = np.frombuffer(terms, np.int64), np.frombuffer(starts, np.int64)
        self.rows, self.impacts = np.frombuffer(rows, np.int16).astype(np.int64), np.frombuffer(impacts, np.float64)
        self.size, self.blocks = size, -(-size // BLOCK)
        self.largest = np.zeros(len(self.terms) * self.blocks)
        place = np.repeat(np.arange(len(self.terms)), np.diff(self.starts)) * self.blocks + self.rows // BLOCK
        if len(place):
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            self.largest[place[first]] = np.maximum.reduceat(self.impacts, first)
        self.largest = self.largest.reshape(len(self.terms), self.blocks)

    def top(self, words: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores that can be among the ``k`` best, ties included.

        The block with the highest bound is scored first. Its k-th score then rules
        out every block whose bound is lower.
        """
        at = np.searchsorted(self.terms, words)
        found = at < len(self.terms)
        found[found] = self.terms[at[found]] == words[found]
        at, weights = at[found], weights[found]
        if not len(at):
            return np.zeros(0, np.int64), np.zeros(0)
        bounds = weights @ self.largest[at]
        counts = self.starts[at + 1] - self.starts[at]
        posting = np.repeat(self.starts[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        rows, weight = self.rows[posting], np.repeat(weights, counts)
        best = int(np.argmax(bounds))
        own = rows // BLOCK == best
        scores = np.bincount(rows[own], weight[own] * self.impacts[posting[own]], self.size)
        least = np.partition(scores, -k)[-k] if self.size > k else 0.0
        open_ = bounds >= least * (1 - 1e-9)
        open_[best] = False
        if open_.any():
            rest = open_[rows // BLOCK]
            scores += np.bincount(rows[rest], weight[rest] * self.impacts[posting[rest]], self.size)
            least = np.partition(scores, -k)[-k] if self.size > k else 0.0
        chosen = np.flatnonzero((scores >= least) & (scores > 0))
        return chosen, scores[chosen]


def _searched(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column("ids")[i].values
                shard = _Shard(*(batch.column(c)[i].as_py() for c in ("terms", "starts", "rows", "impacts")), len(ids))
                names, rows, scores = [], [], []
                for query in batch.column("queries")[i]:
                    words, weights = query["words"].values.field(0).to_numpy(), query["words"].values.field(1).to_numpy()
                    found, score = shard.top(words, weights, k)
                    names += [query["query"].as_py()] * len(found)
                    rows.append(found)
                    scores.append(score)
                yield pa.RecordBatch.from_pydict(
                    {
                        "query": pa.array(names, pa.int64()),
                        "match": ids.take(pa.array(np.concatenate(rows))),
                        "score": pa.array(np.concatenate(scores)),
                    }
                )

    return search


@contextmanager
def _row_by_row(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python one at a time: each holds a whole shard, and a batch of them would fill a worker."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def search_texts(
    docs: DataFrame, queries: Column, k: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` best matches in ``docs`` for each of its rows that ``queries`` selects.

    Columns: ``query_id``, ``match_id``, ``score`` (BM25 over whole texts) and ``place`` from 1;
    equal scores are placed by id. A row matches itself. Ids are integers.

    Word frequencies count over all texts, so scores in different shards compare. Blocks
    of queries meet every shard, which skips the blocks of texts that cannot
    reach its k best, and the shards' results are merged exactly. The work grows with
    queries times texts. Texts without a shared word do not match; null and empty
    ones match nothing. Rows without an id are no queries. Repeated rows match
    each on its own. An empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = docs.where(queries).select(F.col(id_col).cast("long").alias("query"), F.col(text_col).alias("text"))
    asked = asked.where("query is not null").dropDuplicates(["query"])
    frequencies = rows.select("text").mapInArrow(_frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequencies = stored(frequencies, "frequencies")
    n, total = rows.count(), frequencies.where("word is null").first()
    shards = stored(
        rows.mapInArrow(
            _index(max(total["n"], 1) / n if total else 1.0),
            "ids array<long>, terms binary, starts binary, rows binary, impacts binary",
        ),
        "index",
    )
    weight = F.col("times") * F.log(1 + (n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    words = asked.mapInArrow(_query_words, "query long, word long, times long").join(frequencies, "word")
    blocks = -(-asked.count() // QUERIES) or 1
    blocked = (
        words.groupBy("query")
        .agg(F.array_sort(F.collect_list(F.struct("word", weight.alias("weight")))).alias("words"))
        .groupBy(F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("query", "words")).alias("queries"))
    )
    pairs = shards.crossJoin(stored(blocked, "queries").drop("block"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "match"))
    with _row_by_row(docs.sparkSession):
        found = pairs.mapInArrow(_searched(k), "query long, match long, score double")
        best = stored(found.withColumn("place", place).where(F.col("place") <= k), "matches")
    return best.select(F.col("query").alias("query_id"), F.col("match").alias("match_id"), "score", "place")
