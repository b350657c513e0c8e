"""Runs of repeated words equal those found by trying every stretch and period."""

from __future__ import annotations

import hashlib
import random
import re

from lexpulse.llm.runs import collapse_runs, run_digests


def runs_by_trial(words, least=6, times=4):
    """All maximal runs, from comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, times * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def invented_texts(seed, n=400):
    """Random words, most of them with repeated stretches inside one another; all invented."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = []
        while len(words) < rng.randrange(1, 80):
            part = [rng.choice("abcA") for _ in range(rng.randrange(1, 9))]
            part = part * rng.choice([1, 1, 2, 4, 6]) if rng.random() < 0.7 else (part * 3 + ["é"]) * rng.choice([1, 4, 5])
            words += part + part[: rng.randrange(len(part))]
        texts.append("".join(w + rng.choice([" ", "\n", " \t", "\x0b"]) for w in words))
    return texts


def test_equals_trying_every_stretch(spark):
    odd = [None, "", " \n ", "x", "x " * 5, "x " * 6, "x " * 50_000, "a b " * 3, "a b " * 4, ("p q " * 300 + "r ") * 9]
    texts = [*invented_texts(1), *odd, *odd[5:7]]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, id int")
    found = collapse_runs(docs)
    assert found.columns == ["doc_id", "n_words", "runs", "text"]
    rows = {r["doc_id"]: r for r in found.collect()}
    digests = {r["doc_id"]: r for r in run_digests(found).collect()}
    assert len(rows) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 50_000, 1)] if len(words) == 50_000 else runs_by_trial(words)
        assert rows[i]["n_words"] == len(words)
        assert [tuple(r) for r in rows[i]["runs"]] == runs, text
        assert rows[i]["text"] == without_repeats(words, runs)
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert tuple(digests[i])[1:6] == (len(runs), *most, most[0] if most[0] is None else 1000 * most[1] // most[2])
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert digests[i]["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert digests[i]["collapsed_sha256"] == hashlib.sha256(rows[i]["text"].encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert run_digests(collapse_runs(docs)).collect() == []
