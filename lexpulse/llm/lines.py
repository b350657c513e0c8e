"""Removal of lines that an earlier document already holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.llm.storage import stored

#: Shorter lines (in characters, without white space at the ends) are never removed.
LEAST_CHARS = 10
#: So many runs of one level are merged into one run of the next.
FAN_IN = 3


def _key(line: bytes) -> bytes | None:
    """What equal lines share: 16 bytes, or None for a line too short to count."""
    line = line.strip().lower()
    if len(line) < LEAST_CHARS or len(line) < 4 * LEAST_CHARS and len(line.decode("utf-8", "replace")) < LEAST_CHARS:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in column.cast(pa.large_binary()))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, keys = [], []
        for row, text in enumerate(_texts(batch.column("text"))):
            own = {_key(line) for line in text.split(b"\n")} - {None}
            rows += [row] * len(own)
            keys += own
        ids = batch.column("id").take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_pydict({"id": ids, "key": pa.array(keys, pa.binary())})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, lines, dropped = [], [], []
        for text, gone in zip(_texts(batch.column("text")), batch.column("gone")):
            parts = text.split(b"\n")
            gone = set(gone.as_py() or ())
            kept = [line for line in parts if _key(line) not in gone] if gone else parts
            texts.append(b"\n".join(kept))
            lines.append(len(parts))
            dropped.append(len(parts) - len(kept))
        columns = {name: batch.column(name) for name in batch.schema.names if name not in ("text", "gone")}
        columns |= {
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_lines": pa.array(lines, pa.int64()),
            "n_dropped": pa.array(dropped, pa.int64()),
        }
        yield pa.RecordBatch.from_pydict(columns)


class LineRuns:
    """All line keys seen so far, as sorted runs in levels.

    A batch adds one run to the first level. When a level has ``FAN_IN`` runs they
    are merged into one of the next, so the number of runs grows with the
    logarithm of the batches and each key is rewritten as seldom.
    """

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose key no run holds."""
        for run in (run for level in self.levels for run in level):
            keys = keys.join(run.select("key"), "key", "left_anti")
        return keys

    def add(self, run: DataFrame) -> None:
        """Add a batch's new keys and compact the levels that are full."""
        self.levels[0].append(run)
        for i, level in enumerate(self.levels):
            if len(level) == FAN_IN:
                merged = level[0]
                for other in level[1:]:
                    merged = merged.unionByName(other)
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(_run(merged))
                self.levels[i] = []


def _run(keys: DataFrame) -> DataFrame:
    return stored(keys.repartition("key").sortWithinPartitions("key"), "run")


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    others: Sequence[str] = (),
    batches: int = 4,
) -> DataFrame:
    """Each row of ``docs`` without the lines that a document of a smaller id holds.

    Columns: ``id_col``, ``others``, ``text_col``, ``n_lines`` (before) and ``n_dropped``.
    Lines are equal if they are so without white space at their ends and with A-Z as
    a-z; lines under ten characters are never dropped. The document with the smallest
    id keeps all its copies of a line, and so do further rows of that id.

    Ids are taken in ``batches`` ascending ranges. A batch merge-anti-joins its keys
    with the runs of earlier batches (see ``LineRuns``) and adds the new ones.
    Null and empty texts are one empty line. A row without an id comes after all
    others: it loses the lines that rows with ids hold, and takes none from others.
    Columns not named in ``others`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(F.col(c).alias(f"other_{c}") for c in others))
    id_type = rows.schema["id"].dataType.simpleString()
    keys = stored(rows.select("id", "text").mapInArrow(_keys, f"id {id_type}, key binary"), "line_keys")
    shares = [i / batches for i in range(1, batches)]
    cuts = keys.agg(F.percentile_approx("id", shares, 1000).alias("cuts")).first()["cuts"] if shares else None
    edges = [None, *sorted(set(cuts or [])), None]

    runs, gone = LineRuns(), None
    for low, high in zip(edges, edges[1:]):
        batch = keys
        if low is not None:
            batch = batch.where((F.col("id") > low) | F.col("id").isNull())
        if high is not None:
            batch = batch.where(F.col("id") <= high)
        first = runs.unseen(batch.groupBy("key").agg(F.min("id").alias("first"), F.lit(True).alias("new")))
        run = _run(first)
        late = F.col("new").isNull() | F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
        found = batch.join(run, "key", "left").where(late).select("id", "key")
        gone = found if gone is None else gone.unionByName(found)
        runs.add(run.select("key"))

    gone = gone.groupBy(F.col("id").alias("gone_id")).agg(F.collect_set("key").alias("gone"))
    joined = rows.join(gone, rows["id"].eqNullSafe(gone["gone_id"]), "left").drop("gone_id")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items() if name != "text")
    out = joined.mapInArrow(_without, f"{schema}, text string, n_lines long, n_dropped long")
    return out.select(
        F.col("id").alias(id_col),
        *(F.col(f"other_{c}").alias(c) for c in others),
        F.col("text").alias(text_col),
        "n_lines",
        "n_dropped",
    )
