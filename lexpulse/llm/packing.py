"""Packing of tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lexpulse.llm.storage import stored
from lexpulse.llm.words import gathered, space_parts

Filling = tuple[tuple[int, int], ...]


#: How a byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary of a ``tokenizers`` file for the faster encoder, and the bytes in each token."""
    spec = json.loads(open(path, encoding="utf-8").read())
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Such files write bytes without a printable form as the code points from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    sizes = np.zeros(max(*ranks.values(), *special.values()) + 1, dtype=np.int64)
    for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
        sizes[i] = len(token)
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), sizes


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and each text's first position (plus the total).

    Such a vocabulary never joins what stands before a single space with what
    follows, so texts are cut there and each distinct part is encoded once.
    Other texts are encoded whole.
    """
    encoding, token_bytes = _encoding(path)
    encode = lambda text: encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())
    parts, first, text_first = space_parts(texts)
    inner = parts.filter(pa.array(~first)).dictionary_encode()
    inner_ids = encode("".join(inner.dictionary.to_pylist()))
    ends = np.cumsum(pc.binary_length(inner.dictionary).to_numpy())
    inner_sizes = np.diff(np.searchsorted(np.cumsum(token_bytes[inner_ids]), ends, side="right"), prepend=0)
    outer = [encode(text) for text in parts.filter(pa.array(first)).to_pylist()]
    sizes = np.concatenate([inner_sizes, np.fromiter(map(len, outer), np.int64, len(outer))])
    flat = np.concatenate([inner_ids, *outer])
    index = np.empty(len(parts), dtype=np.int64)
    index[~first] = inner.indices.to_numpy()
    index[first] = len(inner_sizes) + np.arange(len(outer))
    taken, ends = gathered(flat, sizes, index)
    return taken, ends[text_first]


def _pieces(path: str, room: int, end_id: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId(), np.zeros(room + 1, dtype=np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, 5000):
                part = batch.slice(low, 5000)
                ids, first = token_ids(part.column("text"), path)
                rows: dict[str, list] = {k: [] for k in ("row", "piece", "start", "length", "crc", "place", "ids")}
                for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    start, stop = 0, len(own) % room or room
                    for piece in range(-(-len(own) // room)):
                        rows["row"].append(row)
                        rows["piece"].append(piece)
                        rows["start"].append(start)
                        rows["length"].append(stop - start)
                        rows["crc"].append(zlib.crc32(own[start:stop].tobytes()))
                        rows["place"].append(int(seen[stop - start]))
                        if with_ids:
                            rows["ids"].append(own[start:stop].astype(np.int32))
                        seen[stop - start] += 1
                        start, stop = stop, stop + room
                out = {
                    "id": part.column("id").take(pa.array(rows["row"], pa.int64())),
                    "piece": pa.array(rows["piece"], pa.int32()),
                    "start": pa.array(rows["start"], pa.int64()),
                    "length": pa.array(rows["length"], pa.int64()),
                    "ids_crc32": pa.array(rows["crc"], pa.int64()),
                    "block": pa.array([block] * len(rows["row"]), pa.int32()),
                    "place": pa.array(rows["place"], pa.int64()),
                }
                if with_ids:
                    out["ids"] = pa.array(rows["ids"], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(out)

    return cut


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    room: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Columns: ``id_col``, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit integers),
    ``sequence_id``, ``offset`` and, if ``with_ids``, the token ``ids``.

    A document is its token ids and ``end_id``. One longer than ``room`` is cut into
    pieces of exactly ``room`` tokens, but for the first, which may be shorter.
    Sequences have no gaps and hold at most ``room`` tokens. Null and empty texts
    are a lone ``end_id``. Ids may be null or repeated; every row is packed. An
    empty table gives an empty result. Other columns are ignored. ``tokenizer_file``
    defaults to the byte-level vocabulary in the folder that TOKENIZER_DIR names.

    Only the number of pieces of each length, at most ``room`` counts, is planned on
    the driver; pieces then look up their place, wherever they lie.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, "
        f"block int, place long{', ids array<int>' if with_ids else ''}"
    )
    pieces = stored(rows.mapInArrow(_pieces(path, room, end_id, with_ids), schema), "pieces")
    counts = stored(pieces.groupBy("block", "length").agg(F.count("*").alias("n")), "lengths")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        slot_ranges(plan_fillings(totals, room)),
        T.StructType([T.StructField(c, T.LongType()) for c in ("length", "low", "high", "each", "first", "inside")]),
    )
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("block", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["block", "length"]).withColumn("rank", F.col("before") + F.col("place"))
    # The ranges follow from at most `room` counts, so their number is bounded.
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= low and rank < high")
    return placed.select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.expr("first + (rank - low) div each").alias("sequence_id"),
        F.expr("inside + (rank - low) % each * length").alias("offset"),
        *(["ids"] if with_ids else []),
    )


def slot_ranges(plan: list[tuple[Filling, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length and filling: the ranks it takes, how many each sequence holds, and where they go."""
    out, used, sequence = [], {}, 0
    for filling, times in plan:
        inside = 0
        for length, each in filling:
            low = used.get(length, 0)
            used[length] = high = low + each * times
            out.append((length, low, high, each, sequence, inside))
            inside += length * each
        sequence += times
    return out


def plan_fillings(counts: dict[int, int], room: int, most_nodes: int = 3000) -> list[tuple[Filling, int]]:
    """Fillings ``((length, how many), ...)`` with how often each is used, for all pieces of ``counts``.

    Bin completion: take the largest length left, list the fillings of the room
    around it that no other dominates, and use one as often as the counts allow.
    The first descent takes the tightest filling each time and is the first
    incumbent. Later descents leave it at one more point each; a branch ends once
    its waste rules out fewer sequences than the incumbent has. The search stops
    at the lower bound or after ``most_nodes`` steps.
    """
    total = sum(length * n for length, n in counts.items())
    least = max(-(-total // room), sum(n for length, n in counts.items() if 2 * length > room))
    best: list[tuple[Filling, int]] = []
    fewest, nodes = float("inf"), 0
    branches: list[tuple[dict[int, int], list[tuple[Filling, int]], int, int]] = [(dict(counts), [], 0, 0)]
    while branches and fewest > least and (nodes < most_nodes or not best):
        left, plan, sequences, waste = branches.pop()
        while left:
            if waste > (fewest - 1) * room - total:
                break
            nodes += 1
            options = completions(left, room)
            if best and nodes >= most_nodes:
                break
            for filling in options[1:3]:
                if len(branches) < 200:
                    branches.append(_used(left, plan, sequences, waste, filling, room))
            left, plan, sequences, waste = _used(left, plan, sequences, waste, options[0], room)
        else:
            if sequences < fewest:
                best, fewest = plan, sequences
    return best


def _used(left, plan, sequences, waste, filling: Filling, room: int):
    times = min(left[length] // n for length, n in filling)
    left = {k: v for k, v in left.items()}
    for length, n in filling:
        left[length] -= n * times
        if not left[length]:
            del left[length]
    spare = room - sum(length * n for length, n in filling)
    return left, [*plan, (filling, times)], sequences + times, waste + spare * times


def completions(left: dict[int, int], room: int, most: int = 400) -> list[Filling]:
    """Fillings around the largest length, tightest first, without dominated ones.

    A filling is dominated if a length that it leaves out fits in place of a smaller
    one of its own. Fewer and larger pieces come first, and an exact fit ends the search.
    """
    lengths = sorted(left, reverse=True)
    found: list[tuple[int, int, Filling]] = []
    steps = 0

    def extend(start: int, space: int, chosen: list[tuple[int, int]]) -> bool:
        nonlocal steps
        steps += 1
        fits = next((i for i in range(start, len(lengths)) if lengths[i] <= space), None)
        if fits is None:
            if not _dominated(lengths, left, chosen, space):
                found.append((space, sum(n for _, n in chosen), tuple(chosen)))
            return space == 0
        if space in left and lengths[fits] == space:
            return extend(len(lengths), 0, [*chosen, (space, 1)])
        for i in range(fits, len(lengths)):
            if steps > most:
                break
            length = lengths[i]
            if i > fits and length * 2 < lengths[fits] and found:
                break
            n = min(left[length], space // length)
            if extend(i + 1, space - n * length, [*chosen, (length, n)]):
                return True
        return False

    top = lengths[0]
    n = min(left[top], room // top)
    extend(1, room - n * top, [(top, n)])
    if not found:
        found.append((room - n * top, n, ((top, n),)))
    return [filling for _, _, filling in sorted(found)]


def _dominated(lengths: list[int], left: dict[int, int], chosen: list[tuple[int, int]], space: int) -> bool:
    held = dict(chosen)
    return any(
        any(small < length <= small + space and left[length] > held.get(length, 0) for length in lengths)
        for small, _ in chosen[1:]
    )
