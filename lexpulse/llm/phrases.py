"""Phrases whose words keep together, found by dynamic itemset counting.

The texts are dealt to shards, which are scanned in turn, over and over. Words are
counted from the first scan on. A longer phrase is counted from the scan after
both phrases of one word less (without its last word, and without its first)
have reached the threshold, and for exactly one cycle of all shards. So phrases of
all lengths are counted in the same scans, and their counts are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexpulse.llm.batches import slices
from lexpulse.llm.storage import stored
from lexpulse.llm.words import hash_spans, mix, text_bytes, word_bounds

LONGEST = 4
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[9, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NEVER = 255
#: Bytes of the table that says when phrases reached the threshold, at most; a fuller table lets more phrases be counted in vain.
_MOST_SLOTS = 1 << 26


def _keyed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in a row; each word's start, end, text and key, which equal words of a language share."""
    raw, offsets = text_bytes(batch.column("text"))
    starts, ends, first = word_bounds(raw, offsets, _BETWEEN)
    langs = batch.column("lang").dictionary_encode()
    seeds = [hashlib.blake2b(x.encode(), digest_size=8).digest() for x in langs.dictionary.to_pylist()]
    text = np.repeat(np.arange(batch.num_rows), np.diff(first))
    seeds = np.frombuffer(b"".join(seeds), np.uint64)[langs.indices.to_numpy()[text]]
    return raw, starts, ends, text, np.maximum(mix(hash_spans(raw, starts, ends) ^ seeds), np.uint64(1))


def _encoded(shards: int):
    """The texts of each language as the keys of their words, 0 between pieces."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(slices(batches), TaskContext.get().partitionId()):
            raw, starts, _, text, words = _keyed(batch)
            piece = np.cumsum(_BREAK[raw])[starts] + text
            langs = batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[text]
            parts, sizes = [], []
            for i in range(len(langs.dictionary)):
                own, pieces = words[lang == i], piece[lang == i]
                sizes.append(len(own))
                parts.append(np.insert(own, np.flatnonzero(pieces[1:] != pieces[:-1]) + 1, 0).tobytes())
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array(np.full(len(parts), turn % shards), pa.int32()),
                    "words": pa.array(parts, pa.binary()),
                    "lang": langs.dictionary,
                    "n": pa.array(sizes, pa.int64()),
                }
            )

    return encode


def _spelling(wanted: np.ndarray):
    """The spelling of the words whose slots are ``wanted``, once per task."""
    bits = len(wanted).bit_length() - 1

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for batch in slices(batches):
            raw, starts, ends, _, words = _keyed(batch)
            chosen = np.flatnonzero(wanted[_slots([words], bits)])
            found, at = np.unique(words[chosen], return_index=True)
            new = ~np.isin(found, known, assume_unique=True)
            known, found, at = np.union1d(known, found[new]), found[new], chosen[at[new]]
            lower = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
            spelt = [lower[a:b].tobytes().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.RecordBatch.from_pydict({"key": _phrases([found]), "word": pa.array(spelt, pa.string())})

    return spell


def _phrases(words: list[np.ndarray]) -> pa.Array:
    """Phrases as bytes, eight for each word."""
    size = 8 * len(words)
    data = np.ascontiguousarray(np.stack(words, axis=1))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(data), [None, pa.py_buffer(data)]).cast(pa.binary())


def _slots(words: list[np.ndarray], bits: int) -> np.ndarray:
    """Where the table keeps phrases."""
    key = words[0]
    for word in words[1:]:
        key = mix(key * _STEP + word)
    return (mix(key) >> np.uint64(64 - bits)).astype(np.int64)


def _counted(scan: int, shards: int, reached: np.ndarray):
    """Counts in one shard of the phrases that are due, and the scan since which each is counted; single words with their language."""
    bits = len(reached).bit_length() - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, lang in ((x, y) for batch in batches for x, y in zip(batch.column("words"), batch.column("lang"))):
            words = np.frombuffer(text.as_buffer(), np.uint64)
            inside, since, key = words != 0, np.zeros(len(words), np.uint8), words
            for length in range(1, LONGEST + 1):
                if length > 1:
                    # A phrase is due from the scan after both shorter ones reached the threshold.
                    since = reached[(mix(key) >> np.uint64(64 - bits)).astype(np.int64)]
                    since = np.maximum(since[:-1], since[1:])
                    inside = inside[:-1] & (words[length - 1 :] != 0)
                    key = mix(key[:-1] * _STEP + words[length - 1 :])
                due = np.flatnonzero(inside & (since <= scan) & (scan < since.astype(np.int64) + shards))
                _, first, n = np.unique(key[due], return_index=True, return_counts=True)
                at = due[first]
                yield pa.RecordBatch.from_pydict(
                    {
                        "phrase": _phrases([words[at + i] for i in range(length)]),
                        "since": pa.array(since[at], pa.int32()),
                        "lang": pa.repeat(lang, len(at)) if length == 1 else pa.nulls(len(at), pa.string()),
                        "n": pa.array(n),
                    }
                )

    return count


def _marked(bits: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x.as_buffer()) for x in batch.column("phrase")])
            for size in np.unique(sizes):
                some = batch.column("phrase").filter(pa.array(sizes == size)).to_pylist()
                words = np.frombuffer(b"".join(some), np.uint64).reshape(-1, size // 8)
                yield pa.RecordBatch.from_pydict({"slot": pa.array(_slots(list(words.T), bits))})

    return mark


def _reached(frequent: DataFrame, bits: int) -> np.ndarray:
    """The slots of the given phrases, gathered as bitmaps."""
    slots = frequent.select("phrase").mapInArrow(_marked(bits), "slot long").select((F.col("slot") + 1).alias("slot"))
    maps = slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    found = [np.zeros(0, np.int64)]
    for row in maps.toArrow().to_pylist():
        found.append((row["bucket"] - 1) * 32768 + np.flatnonzero(np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")))
    return np.concatenate(found)


def _frequent(texts: DataFrame, bits: int, least: int, shards: int) -> DataFrame:
    """``phrase``, ``lang`` (of single words) and ``n`` of all phrases that occur at least ``least`` times; ``texts`` has ``shard`` and ``words``."""
    reached = np.full(1 << bits, _NEVER, dtype=np.uint8)
    scan, latest, done, open_ = 0, 0, [], None
    while scan < latest + shards:
        rows = texts.where(F.col("shard") == scan % shards).select("words", "lang")
        found = rows.mapInArrow(_counted(scan, shards, reached), "phrase binary, since int, lang string, n long")
        found = found if open_ is None else found.unionByName(open_)
        counts = found.groupBy("phrase", "since", "lang").agg(F.sum("n").alias("n"))
        # A phrase whose cycle ends is kept only if it is frequent.
        ends = F.col("since") == scan - shards + 1
        counts = stored(counts.where(~ends | (F.col("n") >= least)), "phrase_counts", codec="zstd")
        done.append(counts.where(ends).select("phrase", "lang", "n"))
        open_ = counts.where(~ends)
        slots = _reached(counts.where((F.col("n") >= least) & (F.length("phrase") < 8 * LONGEST)), bits)
        slots = slots[reached[slots] == _NEVER]
        scan += 1
        if len(slots):
            reached[slots] = latest = scan
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def mine_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 30,
    contained: int = 80,
    top: int = 2000,
    shards: int = 3,
) -> DataFrame:
    """The phrases of two to four words that best keep together, ``top`` of each language.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its occurrences, at least ``least``),
    ``l`` and ``r`` (those of its two parts), ``n`` (the language's words) and ``score``,
    2,000,000 a / (l + r) rounded down, at the cut that scores lowest. Equal scores are
    ranked by ``a``, then by phrase. A phrase inside a longer one that has at least
    ``contained`` percent of its occurrences is left out.

    Whole texts count, A-Z as a-z. Words lie between spaces and tabs, and phrases do not
    cross a line end or one of ``.,;:!?``. A null language counts as ``und``. Null and empty texts have
    no words. Repeated rows count each. Without a frequent phrase the result is empty.
    Other columns are ignored. ``shards`` changes the work, never the result.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    encoded = stored(rows.mapInArrow(_encoded(shards), "shard int, words binary, lang string, n long"), "phrase_texts", folders="shard", codec="zstd")
    sizes = encoded.groupBy("lang").agg(F.sum("n").alias("n"))
    words = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    bits = min(max((words // 8).bit_length(), 16), _MOST_SLOTS.bit_length() - 1)
    counts = stored(_frequent(encoded, bits, least, shards), "frequent_phrases")

    found = counts.where(F.length("phrase") > 8).select("phrase", F.col("n").alias("a"))
    scored = _weakest_cut(found, counts).join(_contained(found, contained), "phrase", "left_anti")
    langs = counts.where("lang is not null").select(F.col("phrase").alias("word"), "lang")
    scored = scored.withColumn("word", F.expr("substring(phrase, 1, 8)")).join(langs, "word").drop("word")
    # Only phrases that can be among the first, ties included, need their spelling.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    scored = stored(scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place"), "scored_phrases")
    ranked = _spelt(scored, rows, bits).withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "text")))
    ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")


def _weakest_cut(found: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with the occurrences of its two parts at the cut that scores lowest."""
    cuts = found.select("phrase", "a", F.explode(F.expr("sequence(1, int(length(phrase) / 8) - 1)")).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring(phrase, 1, 8 * k)")).withColumn("right", F.expr("substring(phrase, 8 * k + 1)"))
    left = counts.select(F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select(F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("2000000BD * cast(a as decimal(20)) div cast(l + r as decimal(20))")
    cuts = cuts.join(left, "left").join(right, "right").withColumn("score", score)
    return cuts.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("phrase", "a", "cut.*")


def _contained(found: DataFrame, percent: int) -> DataFrame:
    """The phrases that mostly occur inside one longer phrase."""
    inner = "flatten(transform(sequence(2, {0} - 1), size -> transform(sequence(1, {0} - size + 1), i -> substring(phrase, 8 * i - 7, 8 * size))))"
    longer = found.where(F.length("phrase") > 16).select("a", F.explode(F.expr(inner.format("int(length(phrase) / 8)"))).alias("phrase"))
    longer = longer.groupBy("phrase").agg(F.max("a").alias("longer"))
    mostly = F.expr(f"cast(longer as decimal(20)) * 100 >= cast(a as decimal(20)) * {percent}")
    return found.join(longer, "phrase").where(mostly).select("phrase")


def _spelt(phrases: DataFrame, texts: DataFrame, bits: int) -> DataFrame:
    """Phrases with their ``text``, from reading ``texts`` once more for the spelling of their words."""
    places = phrases.select("phrase", F.explode(F.expr("sequence(0, int(length(phrase) / 8) - 1)")).alias("i"))
    places = places.withColumn("key", F.expr("substring(phrase, 8 * i + 1, 8)"))
    wanted = np.zeros(1 << bits, dtype=bool)
    wanted[_reached(places.select(F.col("key").alias("phrase")).distinct(), bits)] = True
    words = texts.mapInArrow(_spelling(wanted), "key binary, word string")
    words = words.groupBy("key").agg(F.min("word").alias("word"))
    spelt = places.join(words, "key").groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("words"))
    return phrases.join(spelt.select("phrase", F.array_join("words.word", " ").alias("text")), "phrase")
