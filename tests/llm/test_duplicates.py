"""Duplicate lines, documents and vectors, each compared with a plain computation over small rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from lexpulse.llm.lines import drop_repeated_lines
from lexpulse.llm.minhash import near_duplicates
from lexpulse.llm.vectors import filters, near_duplicate_vectors


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def _roots(n: int, links: list[tuple[int, int]]) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_all_pairs_compared(spark):
    base = _words(1, 120)
    texts = [" ".join(base)]
    for i in range(40):  # a chain: each text differs from the one before in two words
        base = [*base[: 3 * i], f"new{i}", *base[3 * i + 1 :]]
        texts.append(" ".join(base))
    texts += [texts[0].upper(), texts[3] + "\n", " ".join(_words(2, 80)), "two words", "Two  Words", "", None, " \t\n"]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    roots = _roots(len(sets), links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = sorted(map(tuple, near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept").collect()))
    assert got == [(i, len(s), roots[i], roots[i] == i) for i, s in enumerate(sets)]


def test_near_duplicates_of_rows_without_ids_and_of_nothing(spark):
    text = " ".join(_words(3, 30))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (None, None)], "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in near_duplicates(docs).select("doc_id", "component_id", "kept").collect())))
    assert got == sorted(map(str, [(None, 7, False), (7, 7, True), (7, 7, True), (None, None, True)]))
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_repeated_lines_stay_in_the_first_document(spark, batches):
    rng = random.Random(4)
    lines = [f"line number {i} of the pool" for i in range(30)] + ["short", "", "  Line Number 3 of the POOL\t", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(6)))) for i in range(60)] + [(60, None), (5, lines[1])]
    key = lambda line: "".join(c.lower() if c < "\x7f" else c for c in line.strip(" \t\n\v\f\r"))
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(i, first.get(key(line), i))
    expected = []
    for i, text in rows:
        own = (text or "").split("\n")
        kept = [line for line in own if len(key(line)) < 10 or first[key(line)] == i]
        expected.append((i, "\n".join(kept), len(own), len(own) - len(kept)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_lines int")
    assert sorted(map(tuple, drop_repeated_lines(docs, batches=batches).collect())) == sorted(expected)
    assert drop_repeated_lines(docs.limit(0), batches=batches).count() == 0


def test_vectors_equal_all_pairs_compared(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    rows = [c + rng.standard_normal(16) * s for c in centres for s in (0.0, 0.1, 0.2, 0.3, 0.45)]
    rows += [rows[0] * 3, np.zeros(16)]
    unit = np.array(rows) / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)
    close = np.triu(unit @ unit.T >= 0.9, 1)
    links = [(int(a), int(b)) for a, b in np.argwhere(close)]
    roots, degree = _roots(len(rows), links), (close | close.T).sum(axis=1)
    odd = [None, [], [math.nan] * 16, [None, 1.0], [math.inf, 1.0]]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(100 + i, v) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, near_duplicate_vectors(vectors).collect()))
    expected = [(i, int(degree[i]), roots[i], roots[i] == i) for i in range(len(rows))]
    assert got == expected + [(100 + i, 0, 100 + i, True) for i in range(len(odd))]
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_barely_close_vectors_share_a_filter():
    rng = np.random.default_rng(6)
    a, b = rng.standard_normal((2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = rng.uniform(0.9, 0.905, (2000, 1))
    own = [filters(v) for v in (a, cosine * a + np.sqrt(1 - cosine**2) * b)]
    assert sum(len(np.intersect1d(x, y)) > 0 for x, y in zip(*own)) >= 1998


def test_links_in_large_filters_and_over_batches(spark, monkeypatch):
    monkeypatch.setattr("lexpulse.llm.vectors._BLOCK", 40)
    rng = np.random.default_rng(8)
    rows = np.concatenate([c + rng.standard_normal((150, 8)) * 0.25 for c in rng.standard_normal((3, 8))]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    close = np.triu(unit @ unit.T >= 0.9, 1)
    roots, degree = _roots(len(rows), [(int(a), int(b)) for a, b in np.argwhere(close)]), (close | close.T).sum(axis=1)
    vectors = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = sorted(map(tuple, near_duplicate_vectors(vectors).collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == [(i, int(degree[i]), roots[i], roots[i] == i) for i in range(len(rows))]
