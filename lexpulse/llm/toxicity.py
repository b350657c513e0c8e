"""A toxicity classifier learnt from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lexpulse.llm.batches import slices
from lexpulse.llm.words import hash_spans, text_bytes, word_bounds

#: Training uses about so many confirmed toxic texts at most, and so many unlabelled ones, chosen by a hash of their ids.
MOST_ROWS = 8_000
#: The model weighs so many words at most: those that tell toxic texts best. With more it learns unlabelled texts by heart.
MOST_WORDS = 150
#: Words are dealt to so many features.
FEATURES = 1 << 22
#: Weight of the squared weights in training.
PENALTY = 1e-5
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[128:] = _BETWEEN[65:91] = _BETWEEN[97:123] = False


def _features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text: its words of letters, A-Z as a-z."""
    raw, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(raw, offsets, _BETWEEN)
    places = (hash_spans(raw, starts, ends) >> np.uint64(42)).astype(np.int32)
    return [np.unique(places[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the presence of words."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(FEATURES, dtype=np.float32)
        table[self.words] = self.weights
        return table

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = np.array([self._table[own].sum(dtype=np.float64) for own in _features(texts)]) + self.bias
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-margins))


def _presence(sets: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """Which of the sorted ``words`` each text holds, and a last column of ones."""
    x = np.zeros((len(sets), len(words) + 1), dtype=np.float32)
    x[:, -1] = 1
    for row, own in enumerate(sets):
        x[row, np.flatnonzero(np.isin(words, own, assume_unique=True))] = 1
    return x


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 1000) -> ToxicityModel:
    """Fit by non-negative positive-unlabelled learning.

    ``toxic`` are the features of confirmed toxic texts, ``unlabelled`` those of texts of
    either kind, of which the share ``prior`` is toxic. The risk is
    prior * R(toxic as toxic) + max(0, R(unlabelled as clean) - prior * R(toxic as clean)).
    While the second part is below 0, the model has learnt single unlabelled texts by
    heart, and steps lead back. Features are the words whose share among toxic
    texts differs clearly from that among unlabelled ones. Without toxic texts every
    score is 0.
    """
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), -np.inf if not toxic else 0.0)
    n, n_toxic, prior = len(unlabelled), len(toxic), min(max(prior, 1e-6), 1 - 1e-6)
    among_all, among_toxic = (np.bincount(np.concatenate(sets), minlength=FEATURES) for sets in (unlabelled, toxic))
    share = among_all / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1 / n) / n_toxic)
    clear = np.abs(among_toxic / n_toxic - share) / spread
    clear[(clear <= 6) | (among_all + among_toxic < min(5, n))] = 0
    best = np.argsort(-clear, kind="stable")[:MOST_WORDS]
    words = np.sort(best[clear[best] > 0]).astype(np.int32)
    x, positive = _presence(unlabelled, words), _presence(toxic, words)
    w, mean, square = (np.zeros(x.shape[1]) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        margins, own = (np.clip(z @ w.astype(np.float32), -50, 50).astype(np.float64) for z in (x, positive))
        p_all, p_toxic = 1 / (1 + np.exp(-margins)), 1 / (1 + np.exp(-own))
        as_clean = np.logaddexp(0, margins).mean() - prior * np.logaddexp(0, own).mean()
        gradient = p_all.astype(np.float32) @ x / n - prior * (p_toxic.astype(np.float32) @ positive) / n_toxic
        if as_clean >= 0:
            gradient = gradient + prior * ((p_toxic - 1).astype(np.float32) @ positive) / n_toxic
        else:
            gradient = -gradient
        gradient[:-1] += PENALTY * w[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(words, w[:-1].astype(np.float32), float(w[-1]))


def _collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [s.tobytes() for s in _features(batch.column("text"))]
        yield pa.RecordBatch.from_pydict({"words": pa.array(sets, pa.binary())})


def held_out(id_col: str) -> F.Column:
    """Whether a row's label is never learnt from: one id in five, and rows without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def _drawn(n: int, seed: int) -> F.Column:
    """Whether a row is among about ``MOST_ROWS`` of ``n``, by a hash of its ``id``."""
    return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < int(1_000_000 * min(1, MOST_ROWS / max(n, 1)))


def _confirmed(texts: DataFrame, toxic: DataFrame, n: int) -> DataFrame:
    """The texts of about ``MOST_ROWS`` of the ``n`` ids in ``toxic``. So few ids are sent to the texts, which stay where they are."""
    ids = toxic.select(F.col("id").cast(texts.schema["id"].dataType)).where(_drawn(n, 1))
    return texts.join(F.broadcast(ids), "id", "left_semi")


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from confirmed toxic texts and from unlabelled ones, none of them held out.

    ``labels`` has ``id_col`` and ``toxic``; an id with several labels is toxic if any says
    so, and null labels count for nothing. Labels serve to name the toxic texts and
    to estimate their share among all, so labelled texts must be no likelier to be
    toxic than others. The unlabelled texts are drawn from all of
    ``docs``, whatever their labels. Of either kind about ``MOST_ROWS`` are used at most.
    """
    known = labels.where(~held_out(id_col) & F.col("toxic").isNotNull()).groupBy(F.col(id_col).alias("id"))
    known = known.agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = known.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    texts = docs.where(~held_out(id_col)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def features(rows: DataFrame) -> list[np.ndarray]:
        found = rows.select("text").mapInArrow(_collected, "words binary").toArrow()
        return [np.frombuffer(s.as_buffer(), np.int32) for s in found.column("words")]

    toxic = features(_confirmed(texts, known.where("toxic = 1"), counts["toxic"]))
    return fit(toxic, features(texts.where(_drawn(texts.count(), 2))), counts["toxic"] / max(counts["n"], 1))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    others: Sequence[str] = (),
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from 0.5), ``others``.

    Only the text counts; null counts as empty. Repeated rows get equal scores, an
    empty table none. ``others`` are columns of ``docs`` to return, the text among them
    if wanted; the rest are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = pa.array(model.scores(batch.column("text")), pa.float64())
            yield batch.select(kept).append_column("score", score)

    # A text that is wanted back is sent once.
    names = {c: "text" if c == text_col else f"other_{c}" for c in others}
    rows = docs.select(
        F.col(text_col).alias("text"), F.col(id_col).alias("id"), *(F.col(c).alias(name) for c, name in names.items() if c != text_col)
    )
    kept = [c for c in rows.columns if c != "text" or text_col in others]
    out = rows.mapInArrow(scored, StructType([*(rows.schema[c] for c in kept), StructField("score", DoubleType())]))
    return out.select(
        F.col("id").alias(id_col),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        *(F.col(name).alias(c) for c, name in names.items()),
    )
