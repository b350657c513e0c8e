"""Passages that repeat a few words over and over, and texts without the repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.llm.batches import slices
from lexpulse.llm.words import text_bytes, word_bounds


def periodic_runs(words: np.ndarray, first: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs, by start and then period.

    ``words`` numbers the words of all texts in a row; ``first`` has each text's first word (plus the total).

    The lag from a word to its earlier occurrence names a diagonal, and consecutive words
    with one lag add to its match length. Where that ends, the run is put out if it is long enough.
    To keep the diagonals few, words are taken together in windows of 1, 2, 4, ... words:
    a run of period q shows in windows of q to 2q - 1 words, where its words' nearest earlier
    occurrence lies exactly q back. Windows that occur once are dropped, with all longer ones over them.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at, key = np.arange(len(words)), text * (int(words.max(initial=0)) + 1) + words
    found, size, longest = [], 1, int(np.diff(first).max(initial=0))
    while len(at) and size * times <= 2 * longest:
        order = np.argsort(key, kind="stable")
        same = np.append(False, key[order[1:]] == key[order[:-1]])
        lag = np.zeros(len(words), dtype=np.int64)
        places = at[order]
        lag[places[same]] = (places[1:] - places[:-1])[same[1:]]
        lag[(2 * lag <= size) | (lag > size)] = 0
        starts = np.flatnonzero((lag != 0) & (lag != np.append(0, lag[:-1])))
        ends = np.flatnonzero((lag != 0) & (lag != np.append(lag[1:], 0)))
        period, length = lag[starts], ends - starts + lag[starts] + size
        long = length >= np.maximum(least, times * period)
        found.append(np.stack([starts - period, length, period])[:, long])

        again = same | np.append(same[1:], False)
        number = np.full(len(words) + size, -1)
        number[places[again]] = np.cumsum(~same)[again]
        at = np.flatnonzero((number[:-size] >= 0) & (number[size:] >= 0))
        at = at[text[at] == text[at + size]]
        key = number[at] * (len(words) + 1) + number[at + size]
        size *= 2
    runs = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def _described(least: int, times: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, offsets = text_bytes(batch.column("text"))
            starts, ends, first = word_bounds(raw, offsets)
            bounds = np.stack([starts, ends], axis=1).ravel().astype(np.int64)
            parts = pa.LargeStringArray.from_buffers(max(len(bounds) - 1, 0), pa.py_buffer(bounds), pa.py_buffer(raw))
            words = parts.take(pa.array(2 * np.arange(len(starts))))
            start, length, period = periodic_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), first, least, times)

            depth = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            kept = np.cumsum(depth)[:-1] == 0
            kept_first = pa.array(np.append(0, np.cumsum(kept))[first], pa.int32())
            texts = pc.binary_join(pa.ListArray.from_arrays(kept_first, words.filter(pa.array(kept)).cast(pa.string())), " ")

            own = np.searchsorted(start, first)
            shift = np.repeat(first[:-1], np.diff(own))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - shift, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "n_words": pa.array(np.diff(first)),
                    "runs": pa.ListArray.from_arrays(pa.array(own, pa.int32()), runs),
                    "text": texts,
                }
            )

    return describe


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6, times: int = 4
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_words``, its ``runs`` and its ``text`` without repeats.

    A run is a stretch of at least ``least`` words in which words ``period`` apart are the same, at
    least ``times`` (3 or more) periods long, and as long as it can be; ``period`` is its smallest. ``runs`` has
    ``start`` (from 0), ``length`` and ``period`` in words, by start and then period. A run's words after its first
    period are dropped. The words left are joined by one space; case counts.

    Null and empty texts have no words, no runs and an empty text. Repeated rows get equal results. An
    empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    run = "struct<start: long, length: long, period: long>"
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs array<{run}>, text string"
    return rows.mapInArrow(_described(least, times), schema).withColumnRenamed("id", id_col)


def run_digests(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``collapse_runs``: how many runs, the one with most repeats, and digests of all runs and of the text.

    ``exponent_milli`` is the run's length over its period in thousandths, rounded down. Of runs with equally many
    repeats the first counts. Without runs the four columns of the run are null.
    """
    most = F.expr(
        "aggregate(runs, cast(null as struct<start: long, length: long, period: long>),"
        " (best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best))"
    )
    lines = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    return collapsed.withColumn("most", most).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
