"""Log-probabilities of texts under a log-bilinear neural language model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.llm.batches import slices
from lexpulse.llm.storage import stored
from lexpulse.llm.words import mix, word_hashes

#: Words with a class of their own in the neural model; others share one and are told apart by the word before.
CLASSES = 1000
#: Words whose counts are sent to every task; the counts of all others are joined.
KNOWN = 100_000
_END, _RARE = 0, 1
#: Every context counts as seen so often with classes by their frequency, which keeps rare contexts near it.
_PRIOR = 20
#: The classes foretell so many tokens after each word, besides those counted there.
_BACKED = 20
#: About so many tokens share a part, which one task holds at a time. A pair, one of whose words has no class,
#: makes up less than one token in ``CLASSES``.
_PART = 1 << 20
#: Tokens in a row on their way to the task of their part and back.
_PIECE = 1024
#: About so many tokens and texts make a block, whose tokens leave together, so that rows stay full however many parts there are.
_BLOCK = 1 << 20
#: Logarithms of foretold probabilities are rounded to one in so many.
_STEPS = 2000
_SUMS = ["id", "n_tokens", "n_known", "base", "score"]
#: What a row holds of a text, and of the tokens of a part once they are counted.
_TEXT, _COUNTED = ["block", "row", *_SUMS], ["at", "foretold", "followed", "found"]


@dataclass(frozen=True)
class LanguageModel:
    """Counts of the most frequent words, most frequent first, log10 probabilities of classes, and how often a rare word follows each."""

    words: np.ndarray
    counts: np.ndarray
    log_probs: np.ndarray
    rare_after: np.ndarray
    texts: int
    tokens: int
    types: int

    @property
    def rare_mass(self) -> int:
        """All counts of words without a class, each type counted once more, and one for unseen words."""
        own = self.counts[:CLASSES]
        return self.tokens - self.texts - int(own.sum()) + max(0, self.types - 1 - len(own)) + 1


class _Ranks:
    """Looks up the rank of words among the most frequent ones."""

    def __init__(self, words: np.ndarray) -> None:
        self.order = np.argsort(words)
        self.sorted = words[self.order]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Ranks from 0; -1 for other words."""
        if not len(self.sorted):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], -1)


class _Totals:
    """How often each key occurs."""

    def __init__(self, keys: np.ndarray) -> None:
        keys, n = np.unique(keys, return_counts=True)
        self.ranks, self.n = _Ranks(keys), np.append(n, 0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key; 0 for others."""
        return self.n[self.ranks.of(keys)]


def _contexts(ranks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token its context and class, and each text's first token.

    The context is the last word with a class, and whether a rare word came between.
    A text's end is a token too, and what the next text starts from.
    """
    classes = np.where((ranks >= 0) & (ranks < CLASSES), ranks + 2, _RARE)
    classes = np.concatenate([[_END], np.insert(classes, first[1:], _END)])
    last = np.maximum.accumulate(np.where(classes != _RARE, np.arange(len(classes)), 0))
    context = 2 * classes[last[:-1]] + (classes[:-1] == _RARE)
    return context, classes[1:], first[:-1] + np.arange(len(first) - 1)


def _word_pairs(hashes: np.ndarray, ranks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token a key of it and the word before, and whether one of them has no class of its own."""
    words = np.concatenate([[_END], np.insert(hashes, first[1:], _END)]).view(np.uint64)
    rare = np.concatenate([[False], np.insert((ranks < 0) | (ranks >= CLASSES), first[1:], False)])
    return (mix(words[:-1]) ^ words[1:]).view(np.int64), rare[:-1] | rare[1:]


def _pieces(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut at ``ends``."""
    size = values.nbytes // max(len(values), 1)
    offsets = pa.py_buffer(((ends - ends[0]) * size).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(values[ends[0] : ends[-1]].tobytes())])


def _short(hashes: np.ndarray) -> np.ndarray:
    """Six bytes of each hash: within a part, one pair in a hundred million is taken for another."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :6]


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.int64).ravel()


def _met(part: int, learnt: np.ndarray, pair: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """How often the word pair of every token of one part, and its word, occur among the tokens learnt from."""
    count = lambda keys: _Totals(keys[learnt]).of(keys)
    # In even parts the model holds the counts of the words themselves.
    return count(pair), count(word) if part % 2 else None


def _mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of texts as they are, and those of tokens with what is counted in their part; rows come by part."""
    part, held, blank = None, [], None

    def ended() -> Iterator[pa.RecordBatch]:
        if held:
            blocks, at, foretold, sizes, *tokens = zip(*held)
            followed, found = _met(part, *map(np.concatenate, tokens))
            ends = np.append(0, np.cumsum(np.concatenate(sizes)))
            n = len(ends) - 1
            columns = {
                "block": pa.array(np.concatenate(blocks)),
                "id": pa.nulls(n, blank),
                **{c: pa.nulls(n, pa.int64()) for c in ("row", "n_tokens", "n_known")},
                **{c: pa.nulls(n, pa.float64()) for c in ("base", "score")},
                "at": pa.concat_arrays(at),
                "foretold": pa.concat_arrays(foretold),
                "followed": _pieces(followed.astype(np.uint32), ends),
                "found": pa.nulls(n, pa.binary()) if found is None else _pieces(found.astype(np.uint32), ends),
            }
            yield pa.RecordBatch.from_pydict({c: columns[c] for c in (*_TEXT, *_COUNTED)})

    for batch in batches:
        blank = batch.schema.field("id").type
        texts = batch.column("pair").is_null()
        alone = batch.filter(texts)
        nothing = pa.nulls(alone.num_rows, pa.binary())
        yield pa.RecordBatch.from_pydict({**{c: alone.column(c) for c in _TEXT}, **{c: nothing for c in _COUNTED}})
        batch = batch.filter(pc.invert(texts))
        if batch.num_rows == 0:
            continue
        parts, blocks, learnt = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "block", "learnt"))
        bounds = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
        for low, high in zip(bounds[:-1], bounds[1:]):
            if parts[low] != part:
                yield from ended()
                part, held = parts[low], []
            data = {c: b"".join(v.as_buffer() for v in batch.column(c)[low:high] if v.is_valid) for c in ("pair", "word")}
            at, foretold = (batch.column(c)[low:high] for c in ("at", "foretold"))
            sizes = pc.binary_length(at).to_numpy() // 4
            own = np.repeat(learnt[low:high].astype(bool), sizes)
            pair = _long(data["pair"])
            word = _long(data["word"]) if parts[low] % 2 else pair
            held.append((blocks[low:high], at, foretold, sizes, own, pair, word))
    yield from ended()


def _summed(block: pa.Table) -> pa.Table:
    """The texts of one block, with what their counted tokens add to their sums."""
    texts = block.filter(pc.is_valid(block["row"]))
    place = texts["row"].to_numpy() - texts["block"].to_numpy()
    n_known, base, score = (np.zeros(len(place)) for _ in range(3))
    for piece in block.filter(pc.is_null(block["row"])).select(_COUNTED).to_batches():
        for cells in zip(*piece.columns):
            at, foretold, followed, found = (
                np.frombuffer(v.as_buffer(), kind) if v.is_valid else np.zeros(1) for v, kind in zip(cells, ("u4", "u2", "u4", "u4"))
            )
            own = np.log10(found + 1.0)
            gain = np.log10(1 + followed / (_BACKED * 10 ** (foretold / -_STEPS) * (found + 1.0)))
            np.add.at(n_known, at, found > 0)
            np.add.at(base, at, own)
            np.add.at(score, at, own - np.log10(1 + found / _BACKED) + gain)
    added = {"n_known": n_known.astype(np.int64), "base": base, "score": score}
    return pa.table({c: pc.add(texts[c], pa.array(added[c][place])) if c in added else texts[c] for c in _SUMS})


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = np.unique(word_hashes(batch.column("text"))[0].view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": pa.array(words), "n": pa.array(counts)})


def _pairs(frequent: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, width = _Ranks(frequent), CLASSES + 2
        total = np.zeros(2 * width * width, dtype=np.int64)
        for batch in batches:
            hashes, first = word_hashes(batch.column("text"))
            context, target, _ = _contexts(ranks.of(hashes.view(np.int64)), first)
            total += np.bincount(context * width + target, minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs), "n": pa.array(total[pairs])})

    return count


def fit_classes(pairs: np.ndarray, size: int = 32, noise: int = 10, steps: int = 250) -> np.ndarray:
    """Log10 probabilities ``[context, class]`` of a log-bilinear model of the counts ``pairs``.

    The score of class w after the word v is (r_v C + f) r_w + b_w, where f depends on
    whether a rare word came between. Noise-contrastive estimation tells the
    counted pairs from ``noise`` times as many whose class is drawn by frequency alone; it uses
    the expected gradient over all pairs. Each context's scores are normalised at the end.
    """
    n = pairs.shape[1]
    seen = pairs.reshape(n, 2, n).transpose(1, 0, 2).astype(np.float32)
    seen += _PRIOR * seen.sum(axis=(0, 1)) / max(seen.sum(), 1)
    seen /= max(seen.sum(), 1)
    frequency = seen.sum(axis=(0, 1)) + np.float32(1e-7)
    drawn = noise * seen.sum(axis=2, keepdims=True) * frequency
    rng = np.random.default_rng(5)
    values = {
        "r": rng.normal(0, 0.1, (n, size)).astype(np.float32),
        "c": np.eye(size, dtype=np.float32),
        "f": np.zeros((2, 1, size), dtype=np.float32),
        "b": np.log(frequency),
    }
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
    offset = np.log(noise * frequency)
    for step in range(1, steps + 1):
        r, c, f, b = values.values()
        hidden = r @ c + f
        real = 1 / (1 + np.exp(np.minimum(offset - b - hidden @ r.T, 80)))
        slope = real * (seen + drawn) - seen
        back = slope @ r
        gradients = {
            "r": np.einsum("fvw,fvd->wd", slope, hidden, optimize=True) + back.sum(axis=0) @ c.T,
            "c": r.T @ back.sum(axis=0),
            "f": back.sum(axis=1, keepdims=True),
            "b": slope.sum(axis=(0, 1)),
        }
        for k, g in gradients.items():
            mean, square = moments[k]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            rate = 0.03 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            values[k] = values[k] - np.float32(rate) * mean / (np.sqrt(square) + np.float32(1e-9))
    r, c, f, b = values.values()
    scores = (r @ c + f) @ r.T + b
    scores -= scores.max(axis=2, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=2, keepdims=True))
    return (scores / np.log(10)).transpose(1, 0, 2).reshape(2 * n, n).astype(np.float32)


def _held_out(column: str) -> F.Column:
    """One id in seven, and rows without an id: nothing is learnt from them."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 7 == 2, F.lit(True))


def _dealt(block: int, held: list[tuple[np.ndarray, ...]], blank: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The tokens of one block in rows by their part and whether they are learnt from."""
    key = np.concatenate([tokens[0] for tokens in held])
    order = np.argsort(key, kind="stable")
    key = key[order]
    pairs, word, at, foretold = (np.concatenate(x)[order] for x in list(zip(*held))[1:])
    cuts = np.union1d(np.flatnonzero(np.diff(key, prepend=-1)), np.arange(0, len(key), _PIECE))
    cuts = np.append(cuts, len(key))
    for low in range(0, len(cuts) - 1, 10_000):
        ends = cuts[low : low + 10_001]
        own, n = key[ends[:-1]], len(ends) - 1
        words = _pieces(word, ends)
        yield pa.RecordBatch.from_pydict(
            {
                "block": pa.array(np.full(n, block)),
                "row": pa.nulls(n, pa.int64()),
                "id": pa.nulls(n, blank),
                **{c: pa.nulls(n, pa.int64()) for c in ("n_tokens", "n_known")},
                **{c: pa.nulls(n, pa.float64()) for c in ("base", "score")},
                "part": pa.array(own // 2),
                "learnt": pa.array(own % 2 == 1),
                "pair": _pieces(pairs, ends),
                "word": pc.if_else(pa.array(own // 2 % 2 == 1), words, pa.scalar(None, pa.binary())),
                "at": _pieces(at, ends),
                "foretold": _pieces(foretold, ends),
            }
        )


def _scored(model: LanguageModel, parts: int):
    """Sums of every text by what the model holds, and the tokens whose word pairs are still to be counted."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, row = _Ranks(model.words), TaskContext.get().partitionId() << 40
        logs = np.append(np.log10(model.counts + 1.0), 0.0)
        end = np.log10(model.texts + 1.0)
        block, held, size, blank = row, [], 0, None
        for batch in slices(batches):
            hashes, first = word_hashes(batch.column("text"))
            hashes = hashes.view(np.int64)
            rank = ranks.of(hashes)
            context, target, start = _contexts(rank, first)
            sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
            known, own = rank >= 0, logs[rank]
            rare = (rank < 0) | (rank >= CLASSES)
            n_tokens = np.diff(first) + 1
            by_class = model.log_probs[context, target].astype(np.float64)
            by_word = np.insert((own - np.log10(model.rare_mass)) * rare, first[1:], 0.0)
            pairs, chosen = _word_pairs(hashes, rank, first)
            before = np.concatenate([[-1], np.insert(rank, first[1:], -1)])[:-1]
            after_rare = np.concatenate([[False], np.insert(rare, first[1:], False)])[:-1]
            follow = np.where(after_rare, np.append(model.counts, 0)[before], model.rare_after[context // 2]) * chosen
            neural = np.add.reduceat(by_class - np.log10(1 + follow / _BACKED), start)
            numbers = np.arange(row, row + batch.num_rows)
            row += batch.num_rows
            blank = batch.schema.field("id").type
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array(np.full(len(numbers), block)),
                    "row": pa.array(numbers),
                    "id": batch.column("id"),
                    "n_tokens": pa.array(n_tokens),
                    "n_known": pa.array(sums(known) + (model.texts > 0)),
                    "base": pa.array(sums(own) + end - n_tokens * np.log10(model.tokens + model.types + 1)),
                    "score": pa.array(neural + sums(own * rare) - sums(rare) * np.log10(model.rare_mass)),
                    "part": pa.array(numbers % parts),
                    "learnt": batch.column("learnt"),
                    **{c: pa.nulls(len(numbers), pa.binary()) for c in ("pair", "word", "at", "foretold")},
                }
            )
            pairs, word = pairs[chosen], np.insert(hashes, first[1:], _END)[chosen]
            at = np.repeat(np.arange(batch.num_rows), n_tokens)[chosen]
            foretold = np.clip(-_STEPS * (by_class * after_rare + by_word)[chosen], 0, 65535).round().astype(np.uint16)
            # A word whose count the model lacks meets all its pairs in one part, so their sum is its count.
            unknown = np.insert(~known, first[1:], False)[chosen]
            part = np.where(unknown, word, pairs).view(np.uint64) % np.uint64(parts)
            part = 2 * part.astype(np.int64) + unknown
            learnt = batch.column("learnt").to_numpy(zero_copy_only=False)[at]
            held.append((2 * part + learnt, _short(pairs), _short(word), (at + numbers[0] - block).astype(np.uint32), foretold))
            size += len(at) + len(numbers)
            if size >= _BLOCK:
                yield from _dealt(block, held, blank)
                block, held, size = row, [], 0
        if held:
            yield from _dealt(block, held, blank)

    return score


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its log10 probability under a model learnt from six in seven of them.

    Columns: ``id_col``, ``held_out`` (not learnt from), ``n_tokens``, ``n_known`` (found in
    training), ``train_tokens``, ``base_score`` (by word frequency alone) and ``score``.

    Tokens are a text's words and one end. All training texts are counted. The
    most frequent words have a class in a log-bilinear model; others share a
    class and its probability by their frequency, with a share for unseen words. Where the
    word or the one before has no class of its own, this is mixed with how often the one
    followed the other, so every word has its context, and the probabilities after any
    context sum to 1. The model and the most frequent counts have a fixed size and are sent
    to all tasks; the counts of other words and of word pairs grow with the texts. Tokens that
    need them are dealt to parts, which hold all that share a pair, and are counted there.

    Null and empty texts are a lone end. Rows without an id are held out. Repeated
    rows get equal scores, and each counts in training. Without training texts every
    ``base_score`` is 0. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    training = rows.where(~_held_out("id"))
    counts = training.select("text").mapInArrow(_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("types")).first()
    texts = training.count()
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN).toArrow()
    words, known = top.column("word").to_numpy(), top.column("n").to_numpy()

    width = CLASSES + 2
    pairs = training.select("text").mapInArrow(_pairs(words[:CLASSES]), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = pairs.toArrow()
    seen = np.zeros(2 * width * width, dtype=np.int64)
    seen[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    model = LanguageModel(
        words, known, fit_classes(seen.reshape(2 * width, width)), seen.reshape(width, 2, width)[:, 0, _RARE], texts, total["n"] + texts, total["types"] + (texts > 0)
    )

    sums = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, base double, score double"
    cells = "learnt boolean, pair binary, word binary, at binary, foretold binary"
    parts = 1 + model.tokens // _PART
    scored = rows.withColumn("learnt", ~_held_out("id")).mapInArrow(_scored(model, parts), f"block long, row long, {sums}, part long, {cells}")
    counted = scored.repartition("part").sortWithinPartitions("part")
    counted = counted.mapInArrow(_mixed, f"block long, row long, {sums}, at binary, foretold binary, followed binary, found binary")
    texts_scored = counted.groupBy("block").applyInArrow(_summed, sums)
    return texts_scored.select(
        F.col("id").alias(id_col),
        _held_out("id").alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )
