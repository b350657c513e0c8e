"""Groups of near-duplicate embeddings by spherical-cap filters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from lexpulse.llm.components import components, spanning
from lexpulse.llm.storage import stored

#: A filter's direction joins one of up to ``CODE`` random directions for each of two halves;
#: short vectors have four directions a component, or close ones would share no filter.
CODE = 256
#: How many filters a vector exceeds: each vector's threshold is its own, so none has few
#: filters. Of 20,000 pairs with a cosine of 0.90 to 0.905, 2 share no filter.
CAPS = 48
#: Vectors whose filters are listed at once, which bounds a task's memory.
_ROWS = 1024
#: At most about so many vectors of a filter make a block.
_BLOCK = 1000
#: Filters of a block's vectors that are compared at once.
_COLUMNS = 4096
_KEYS = ("size", "cap", "low", "high")


@cache
def _code(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and the directions for the two halves of a vector."""
    rng = np.random.default_rng(31)
    rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
    halves = []
    for size in (width // 2, width - width // 2):
        words = rng.standard_normal((min(CODE, max(4 * width, 8)), max(size, 1)))[:, :size]
        norms = np.linalg.norm(words, axis=1, keepdims=True)
        halves.append(words / np.where(norms == 0, 1, norms) * np.sqrt(size))
    return rotation, *halves


def filters(unit: np.ndarray) -> np.ndarray:
    """The ``CAPS`` filters that each row of ``unit`` exceeds, in rising order.

    A product with a filter is the sum of two products with half directions. With the
    half products in falling order, a sum at places r and s is beaten by all sums
    at earlier places, so only places with (r + 1)(s + 1) <= ``CAPS`` are visited.
    """
    rotation, left, right = _code(unit.shape[1])
    turned = unit @ rotation
    half = unit.shape[1] // 2
    places = np.arange(1, min(CAPS, len(left)) + 1)
    r, s = np.nonzero(np.outer(places, places) <= CAPS)
    products, orders = [], []
    for part, words in ((turned[:, :half], left), (turned[:, half:], right)):
        product = part @ words.T
        orders.append(np.argsort(-product, axis=1, kind="stable")[:, :CAPS])
        products.append(np.take_along_axis(product, orders[-1], axis=1))
    largest = np.argsort(-(products[0][:, r] + products[1][:, s]), axis=1, kind="stable")[:, :CAPS]
    first, second = np.take_along_axis(orders[0], r[largest], axis=1), np.take_along_axis(orders[1], s[largest], axis=1)
    return np.sort(first * CODE + second, axis=1).astype(np.uint16)


def _units(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1; those without a direction become not finite."""
    with np.errstate(all="ignore"):
        scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
        return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _named(kind: type):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors as bytes, and a digest that equal directions share; null for those that link with nothing."""
        for batch in batches:
            nodes, raws = [], []
            for vector in batch.column("vector").to_pylist():
                raw = node = None
                if vector and None not in vector:
                    v = np.array([vector], dtype=kind)
                    unit = _units(v)
                    if np.isfinite(v).all() and np.isfinite(unit).all():
                        raw, node = v.tobytes(), hashlib.blake2b(unit.tobytes(), digest_size=16).digest()
                raws.append(raw)
                nodes.append(node)
            yield pa.RecordBatch.from_pydict(
                {"id": batch.column("id"), "node": pa.array(nodes, pa.binary()), "raw": pa.array(raws, pa.binary())}
            )

    return name


def _filtered(kind: type):
    def exceed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(low, _ROWS) for batch in batches for low in range(0, batch.num_rows, _ROWS)):
            lengths = np.array([len(v.as_buffer()) for v in batch.column("raw")])
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                own = [caps.tobytes() for caps in filters(_units(_matrix(part.column("raw"), kind)))]
                kept = {c: part.column(c) for c in ("node", "copies", "raw")}
                size = pa.array(np.full(part.num_rows, length), pa.int32())
                yield pa.RecordBatch.from_pydict({"size": size, **kept, "caps": pa.array(own, pa.binary())})

    return exceed


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sizes = np.repeat(batch.column("size").to_numpy().astype(np.int64), CAPS)
            found = _matrix(batch.column("caps"), np.uint16).ravel()
            keys, n = np.unique(sizes * CODE * CODE + found, return_counts=True)
            size, cap = (pa.array(x.astype(np.int32)) for x in np.divmod(keys, CODE * CODE))
            yield pa.RecordBatch.from_pydict({"size": size, "cap": cap, "n": pa.array(n)})


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector under every filter that it exceeds."""
    for batch in (batch.slice(low, _ROWS) for batch in batches for low in range(0, batch.num_rows, _ROWS)):
        found = _matrix(batch.column("caps"), np.uint16).ravel().astype(np.int32)
        rows = pa.array(np.repeat(np.arange(batch.num_rows), CAPS))
        columns = {c: batch.column(c).take(rows) for c in ("size", "node", "copies", "raw", "caps")}
        yield pa.RecordBatch.from_pydict({"cap": pa.array(found), **columns})


def _new_pairs(close: np.ndarray, caps: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``close`` that share no filter before ``cap``."""
    i, j = np.nonzero(close)
    rows = np.unique(np.concatenate([i, j]))
    common = np.zeros((len(rows), len(rows)), dtype=np.float32)
    earlier, column, held = np.unique(caps[rows], return_inverse=True, return_counts=True)
    known = np.flatnonzero((earlier < cap) & (held > 1))
    place = np.full(len(earlier), -1)
    place[known] = np.arange(len(known))
    row, place = np.repeat(np.arange(len(rows)), CAPS), place[column.ravel()]
    for low in range(0, len(known), _COLUMNS):
        some = (place >= low) & (place < low + _COLUMNS)
        shared = np.zeros((len(rows), min(_COLUMNS, len(known) - low)), dtype=np.float32)
        shared[row[some], place[some] - low] = 1
        common += shared @ shared.T
    new = common[np.searchsorted(rows, i), np.searchsorted(rows, j)] == 0
    return i[new], j[new]


def _links(table: pa.Table, least: float, kind: type) -> Iterator[pa.RecordBatch]:
    """Links within the blocks of ``table``, whose rows are sorted by block."""
    keys = np.stack([table.column(c).to_numpy() for c in _KEYS], axis=1)
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
    own, copies, nodes = table.column("own").to_numpy(), table.column("copies").to_numpy(), table.column("node").combine_chunks()
    for size in np.unique(keys[:, 0]):
        first, last = np.searchsorted(keys[:, 0], [size, size + 1])
        part = table.slice(first, last - first)
        units, caps = _units(_matrix(part.column("raw"), kind)), _matrix(part.column("caps"), np.uint16)
        counted, links, joined = [], [], ([], [])
        mine = starts[(starts >= first) & (starts < last)]
        for a, b in zip(mine, np.append(mine[1:], last)):
            x = units[a - first : b - first]
            close = x @ x.T >= least
            np.fill_diagonal(close, False)
            if not close.any():
                continue
            _, cap, low, high = keys[a]
            close = np.triu(close)
            if low != high:
                close &= own[a:b, None] != own[a:b]
            i, j = _new_pairs(close, caps[a - first : b - first], cap)
            n = np.bincount(i, copies[a + j], b - a) + np.bincount(j, copies[a + i], b - a)
            counted.append(a + np.flatnonzero(n))
            links.append(n[n > 0])
            for ends, end in zip(joined, spanning(i, j, b - a)):
                ends.append(a + end)
        if counted:
            one, other, counted = (np.concatenate(x) for x in (*joined, counted))
            yield pa.RecordBatch.from_pydict(
                {
                    "a": pa.concat_arrays([nodes.take(pa.array(counted)), nodes.take(pa.array(one))]),
                    "b": pa.concat_arrays([pa.nulls(len(counted), pa.binary()), nodes.take(pa.array(other))]),
                    "links": pa.array(np.concatenate([*links, np.zeros(len(one))]).astype(np.int64)),
                }
            )


def _linked(least: float, kind: type):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links found in a filter that no earlier common filter finds: sums per vector, and links that join the same ones.

        Rows come sorted by block. The last block of a batch may go on in the next one and waits for it.
        """
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, dtype=bool)
            for c in _KEYS:
                values = batch.column(c).to_numpy()
                new[1:] |= values[1:] != values[:-1]
                new[0] |= bool(waiting) and values[0] != waiting[-1].column(c)[-1].as_py()
            if new.any():
                last = int(np.flatnonzero(new)[-1])
                done = [*waiting, batch.slice(0, last)]
                yield from _links(pa.Table.from_batches(done), least, kind)
                waiting = [batch.slice(last)]
            else:
                waiting.append(batch)
        if waiting:
            yield from _links(pa.Table.from_batches(waiting), least, kind)

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9
) -> DataFrame:
    """One row per row of ``vectors``: ``id_col``, ``n_links``, ``component_id``, ``kept``.

    Two vectors are linked when their cosine is at least ``least``. ``n_links`` counts a
    row's links to other rows, ``component_id`` is the smallest id reachable over links
    and ``kept`` says that it is the row's own.

    Equal directions are one node. Each node is sent once to every spherical-cap filter
    that it exceeds (``CAPS`` of them), and nodes under one filter are compared in blocks of bounded
    size, in double precision. A link counts under the first filter that both share,
    so tasks return sums and joining links instead of pairs.

    Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing, as do vectors of different lengths. Repeated rows link with each other.
    Rows without an id have a null ``component_id`` unless their group holds an id.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    kind = np.float32 if rows.schema["vector"].dataType.elementType == FloatType() else np.float64
    named = stored(rows.mapInArrow(_named(kind), f"id {id_type}, node binary, raw binary"), "vectors")
    nodes = named.where("node is not null").groupBy("node").agg(F.first("raw").alias("raw"), F.count("*").alias("copies"))
    node_caps = "size int, node binary, copies long, raw binary, caps binary"
    exceeding = stored(nodes.mapInArrow(_filtered(kind), node_caps), "caps")
    blocks = exceeding.select("size", "caps").mapInArrow(_counted, "size int, cap int, n long").groupBy("size", "cap")
    blocks = blocks.agg(F.sum("n").alias("n")).where("n > 1").select("size", "cap", F.ceil(F.col("n") / _BLOCK).alias("blocks"))
    # Stored, so that its size is known before the join: vectors are not shuffled to meet a small table.
    dealt = exceeding.mapInArrow(_listed, f"cap int, {node_caps}").join(stored(blocks, "blocks"), ["size", "cap"])
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    dealt = dealt.drop("blocks", "other").repartition(*_KEYS).sortWithinPartitions(*_KEYS)
    found = stored(dealt.mapInArrow(_linked(least, kind), "a binary, b binary, links long"), "links")

    roots = components(found.where("b is not null").select("a", "b"))
    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies").join(links, "node", "left").join(roots, "node", "left")
    known = known.select("node", F.expr("copies - 1 + coalesce(links, 0L)").alias("n_links"), F.coalesce("root", "node").alias("root"))
    joined = named.select("id", "node").join(known, "node")
    least_ids = joined.groupBy("root").agg(F.min("id").alias("component_id"))
    grouped = joined.join(least_ids, "root").select("id", "n_links", "component_id")
    alone = named.where("node is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return grouped.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
