"""Groups of near-duplicate documents by circulant MinHash and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.llm.batches import slices
from lexpulse.llm.components import components, spanning
from lexpulse.llm.storage import stored
from lexpulse.llm.words import mix, shingle_sets

#: Shingle hashes are dealt to this many positions (a power of two).
POSITIONS = 1 << 20
#: Bands of a signature and values in a band. Two sets with a Jaccard similarity of
#: 0.75 share no band once in about 6,000 pairs.
BANDS, ROWS = 32, 5
_SET_BLOCK = 4096
#: At most about so many sets, and bytes of sets, make a block when all are compared.
_BLOCK_SETS, _BLOCK_BYTES = 1000, 1 << 25


@cache
def _shifted() -> np.ndarray:
    """Row p holds the values that the circularly shifted permutations give position p."""
    order = np.random.default_rng(11).permutation(POSITIONS).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: BANDS * ROWS]]), BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All signature coordinates of a set of mixed 64-bit hashes.

    The mixing of the hashes is the first permutation. The second is drawn once;
    coordinate k is its minimum over the set after a circular shift by k.
    """
    table, places = _shifted(), (shingles >> np.uint64(44)).astype(np.int64)
    low = np.full(BANDS * ROWS, POSITIONS, dtype=np.int32)
    for i in range(0, len(places), _SET_BLOCK):
        np.minimum(low, table[places[i : i + _SET_BLOCK]].min(axis=0), out=low)
    return low


def _digest(shingles: np.ndarray) -> bytes:
    """16 bytes that name a set."""
    odd = shingles * np.uint64(0xD6E8FEB86659FD93)
    pair = np.array([shingles.sum(dtype=np.uint64), mix(odd).sum(dtype=np.uint64)], dtype=np.uint64)
    return mix(pair + np.uint64(len(shingles))).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(12).integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"), 5)
        lows = np.array([signature(s) for s in sets], dtype=np.uint64).reshape(-1, BANDS, ROWS)
        keys = mix((lows * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        yield pa.RecordBatch.from_pydict(
            {
                "id": batch.column("id"),
                "text_key": batch.column("text_key"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                "bands": pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(
                    pa.list_(pa.int64())
                ),
            }
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"), 5)
        yield pa.RecordBatch.from_pydict(
            {
                "node": pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
            }
        )


def _alike(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left_set"), batch.column("right_set")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id``, ``kept``, ``text_key``.

    Two documents are linked when their sets of distinct five-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. ``component_id`` is the
    smallest id reachable over links and ``kept`` says that it is the row's own.
    ``text_key`` (``xxhash64`` of the text) tells apart different texts under one id.

    Documents with the same set are one node. Nodes that share a band of their
    circulant MinHash signatures are candidates, and every link is confirmed on
    full sets. Two rounds compare each node with only one partner, which joins
    large groups of copies at a cost in proportion to their size; then
    all candidates that still lie in different groups are compared in blocks.

    Null and empty texts have no shingles and are linked with nothing. A row
    without an id has a null ``component_id`` unless its group holds an id, and is
    never ``kept`` in a group with one. Repeated rows get equal results. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    described = stored(
        keyed.mapInArrow(_describe, f"id {id_type}, text_key long, n_shingles long, node binary, bands array<long>"), "signatures"
    )
    banded = described.where("node is not null").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = stored(banded.join(shared.select("band"), "band").distinct(), "members")

    wanted = described.join(members.select("node").distinct(), "node", "left_semi").select("id").distinct()
    texts = rows.join(wanted, rows["id"].eqNullSafe(wanted["id"]), "left_semi").select("text")
    sets = texts.mapInArrow(_sets, "node binary, shingles binary").where("node is not null")
    sets = stored(sets.dropDuplicates(["node"]), "sets")

    links = groups = None
    for turn in range(3):
        if turn < 2:
            found = _confirmed(_one_partner_each(members, groups, turn), sets, percent)
        else:
            found = _links_across(members, groups, sets, percent)
        links = stored(found if links is None else links.unionByName(found), "confirmed")
        groups = stored(components(links), "groups")

    columns = ["id", "text_key", "n_shingles"]
    named = described.join(groups, "node", "left").select(*columns, F.coalesce("root", "node").alias("root"))
    least = named.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    alone = described.where("node is null").select(*columns, F.col("id").alias("component_id"))
    return (
        named.join(least, "root")
        .select(*columns, "component_id")
        .unionByName(alone)
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
            "text_key",
        )
    )


def _grouped(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Members with the group they lie in so far."""
    if groups is None:
        return members.withColumn("root", F.col("node"))
    return members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _one_partner_each(members: DataFrame, groups: DataFrame | None, turn: int) -> DataFrame:
    """Each node with one candidate of another group: the first, in an order that changes with ``turn``."""
    grouped = _grouped(members, groups).withColumn("place", F.xxhash64(F.lit(turn), "root", "node"))
    first = grouped.groupBy("band").agg(F.min(F.struct("place", "node", "root")).alias("first"))
    pairs = grouped.join(first, "band").where("root <> first.root")
    return pairs.groupBy(F.col("node").alias("a")).agg(F.min("first").alias("first")).select("a", F.col("first.node").alias("b"))


def _links_across(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different groups, from comparing all candidates of each band that still holds several.

    A band's members are dealt to blocks of bounded size, and every two blocks meet
    in one task, which returns one link less than the groups that it joins.
    """
    grouped = _grouped(members, groups)
    mixed = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rest = stored(grouped.join(mixed.select("band"), "band").join(sets, "node"), "open")
    size = F.greatest(F.count("*") / _BLOCK_SETS, F.sum(F.length("shingles")) / _BLOCK_BYTES)
    rest = rest.join(rest.groupBy("band").agg(F.ceil(size).alias("blocks")), "band")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = rest.select("*", own.alias("own"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
    dealt = dealt.select(
        "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "root", "shingles"
    )
    return dealt.groupBy("band", "low", "high").applyInArrow(_linked(percent), "a binary, b binary")


def _linked(percent: int):
    def compare(block: pa.Table) -> pa.Table:
        _, first, roots = np.unique(np.array(block.column("root").to_pylist(), dtype="S16"), return_index=True, return_inverse=True)
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = seen[column] > 1
        row, column = row[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
            a, b = np.searchsorted(column, [low, low + 2048])
            part = np.zeros((len(sets), 2048), dtype=np.float32)
            part[row[a:b], column[a:b] - low] = 1
            common += part @ part.T
        alike = 100 * common >= percent * (sizes[:, None] + sizes - common)
        x, y = np.nonzero(alike & (roots[:, None] < roots))
        groups = block.column("root").take(pa.array(first))
        return pa.table([groups.take(pa.array(ends)) for ends in spanning(roots[x], roots[y], len(first))], names=["a", "b"])

    return compare


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right_set"))
    size = F.length("left_set") * 100 >= F.length("right_set") * percent
    size &= F.length("right_set") * 100 >= F.length("left_set") * percent
    return pairs.join(left, "a").join(right, "b").where(size).mapInArrow(_alike(percent), "a binary, b binary")
