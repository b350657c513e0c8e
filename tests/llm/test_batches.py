"""Slices keep all rows in order, and a block of near copies returns only links that join them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lexpulse.llm import minhash
from lexpulse.llm.batches import slices
from lexpulse.llm.components import spanning


def test_slices_hold_all_rows_in_order():
    texts = ["a" * 50, None, "", "b" * 200, "c", "d" * 99, None]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(x, pa.string())}) for x in (texts, [], texts[2:])]
    for limit in (1, 60, 100, 10_000):
        parts = list(slices(batches, limit=limit))
        assert [t for p in parts for t in p.column("text").to_pylist()] == texts + texts[2:]
        assert all(p.num_rows for p in parts)
        assert all(len("".join(filter(None, p.column("text").to_pylist()[1:]))) <= limit for p in parts)
    lists = pa.RecordBatch.from_pydict({"ids": pa.array([[1, 2], None, [], [3] * 9])})
    assert [p.num_rows for p in slices([lists], "ids", 5)] == [3, 1]


def test_spanning_links_join_the_same_rows():
    i, j = np.array([0, 1, 2, 5, 5, 3]), np.array([1, 2, 0, 6, 7, 3])
    assert sorted(zip(*(x.tolist() for x in spanning(i, j, 8)))) == [(1, 0), (2, 0), (6, 5), (7, 5)]


def test_a_block_of_near_copies_returns_one_link_less_than_its_groups():
    own = np.arange(100, dtype=np.uint64)
    sets = [np.append(own, np.uint64(1000 + i)).tobytes() for i in range(400)]
    names = [i.to_bytes(16, "big") for i in range(1, 401)]
    found = minhash._linked(75)(pa.table({"node": names, "root": names, "shingles": sets}))
    assert found.num_rows == 399
