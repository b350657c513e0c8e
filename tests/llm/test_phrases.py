"""Phrase mining equals counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lexpulse.llm.phrases import mine_phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def counted_plainly(rows, least, top=2000):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    own = counts.setdefault(lang, Counter())
                    own[tuple(words[i : i + size])] += 1
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            inside = any(
                len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in found.items()
            )
            if not inside:
                score, _, l, r = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def invented_texts(seed, n=120):
    """Random words with some fixed phrases among them; all invented."""
    rng = random.Random(seed)
    words = ["alfa", "Beta", "gamma", "delta", "épsilon", "zeta"]
    fixed = ["one two three four", "one two three", "red fox", "RED fox runs", "same same same same same"]
    rows = []
    for i in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(40))]
        text = "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "fr", None])))
    return [*rows, (None, "en"), ("", None), (" .,; ", "xx"), *rows[:5]]


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_equals_plain_counting(spark, shards):
    rows = invented_texts(shards)
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "2 as phrase", "3 as shard").repartition(5)
    found = mine_phrases(docs, least=8, shards=shards)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == counted_plainly(rows, 8)


def test_keeps_the_best_of_each_language(spark):
    rows = invented_texts(9, 200)
    found = mine_phrases(spark.createDataFrame(rows, "text string, lang string"), least=5, top=7)
    assert sorted(map(tuple, found.collect())) == counted_plainly(rows, 5, 7)


def test_empty_table_and_texts_without_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert mine_phrases(empty).collect() == []
    assert mine_phrases(spark.createDataFrame([("a b c", "en"), (None, None)], empty.schema)).collect() == []
