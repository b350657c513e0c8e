"""Toxicity, language model and search over small invented texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lexpulse.llm import language_model, search, toxicity
from lexpulse.llm.language_model import fit_classes, score_texts
from lexpulse.llm.search import search_texts
from lexpulse.llm.toxicity import score_toxicity, train_toxicity


def _texts(n: int, seed: int = 7) -> list[str]:
    """Sentences in two made-up languages that share no word."""
    rng = random.Random(seed)
    return [" ".join(f"{'ab'[i % 2]}{int(rng.paretovariate(0.7)) % 500}" for _ in range(40)) for i in range(n)]


def test_toxicity_finds_held_out_texts(spark):
    rng = random.Random(8)
    insults = ["grobnik", "Zlatch", "purvik"]  # made up for the test
    rows = []
    for i, text in enumerate(_texts(600)):
        toxic = i % 6 == 0
        rows.append((i, f"{text} {rng.choice(insults)}, {rng.choice(insults)}!" if toxic else text, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.drop("toxic"), table.drop("text"))
    got = score_toxicity(table, model).collect()
    held = [r for r in got if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert all(r["predicted"] == int(r["doc_id"] % 6 == 0) for r in held)
    # Most texts have no label or a null one; they still show what texts of either kind look like.
    few = table.selectExpr("doc_id", "if(doc_id % 5 = 3, null, toxic) AS toxic").where("doc_id % 5 > 1")
    sparse = score_toxicity(table, train_toxicity(table.drop("toxic"), few)).where("held_out").collect()
    assert sum(r["predicted"] == int(r["doc_id"] % 6 == 0) for r in sparse) >= 0.95 * len(sparse)
    odd = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert [r["predicted"] for r in score_toxicity(odd, model).collect()] == [0, 0]
    none = train_toxicity(odd, table.drop("text").limit(0))
    assert {r["score"] for r in score_toxicity(odd, none).collect()} == {0.0}


def test_language_model_counts_and_beats_word_frequency(spark):
    texts = [*_texts(400), None, "never seen before", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in score_texts(docs).collect()}
    tokens = [[*(t or "").split(), "\n"] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for own, out in zip(tokens, held) if not out for w in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(base)
    out = [r for r in rows.values() if r["held_out"] and r["doc_id"] < 400]
    assert sum(r["score"] for r in out) > sum(r["base_score"] for r in out) + 0.1 * sum(r["n_tokens"] for r in out)
    assert score_texts(docs.limit(0)).count() == 0


def test_language_model_knows_what_follows_rare_words(spark):
    rng = random.Random(9)
    texts = [" ".join(f"x{i} y{i}" for i in rng.choices(range(3000), k=20)) for _ in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = score_texts(docs).where("held_out").collect()
    assert sum(r["score"] - r["base_score"] for r in out) > 0.8 * sum(r["n_tokens"] for r in out)


def test_scores_do_not_depend_on_which_counts_are_sent(spark, monkeypatch):
    rng = random.Random(10)
    texts = [" ".join(f"z{int(rng.paretovariate(0.4)) % 5000}" for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (7, texts[7])], "doc_id long, text string")
    scores = lambda: sorted((r["doc_id"] or -1, r["n_known"], r["base_score"], r["score"]) for r in score_texts(docs).collect())
    whole = scores()
    monkeypatch.setattr(language_model, "KNOWN", language_model.CLASSES + 50)
    monkeypatch.setattr(language_model, "_PART", 900)
    for one, other in zip(whole, scores(), strict=True):
        assert one == pytest.approx(other, rel=1e-4)


def test_counted_tokens_return_in_few_rows(spark, monkeypatch):
    rng = random.Random(10)
    texts = [" ".join(f"z{int(rng.paretovariate(0.4)) % 5000}" for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    made, mixed = spark.sparkContext.accumulator(0), language_model._mixed

    def counting(batches):
        for batch in mixed(batches):
            made.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(language_model, "_mixed", counting)
    monkeypatch.setattr(language_model, "_PART", 900)
    assert len(score_texts(docs).collect()) == 300
    assert 300 < made.value < 600


def test_class_probabilities_sum_to_one():
    pairs = np.random.default_rng(9).integers(0, 50, (40, 20))
    assert np.allclose((10.0 ** fit_classes(pairs, steps=20)).sum(axis=1), 1, atol=1e-4)


def test_search_equals_scoring_every_text(spark):
    texts = [*_texts(300), "", None, "a1 a1 a1", "a1 a1 a1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = search_texts(docs, docs["doc_id"] % 50 == 0, k=5).collect()
    bags = [Counter((t or "").split()) for t in texts]
    found = Counter(w for bag in bags for w in bag)
    mean = sum(sum(bag.values()) for bag in bags) / len(bags)
    idf = {w: math.log(1 + (len(bags) - n + 0.5) / (n + 0.5)) for w, n in found.items()}
    for query in range(0, len(texts), 50):
        scores = []
        for i, bag in enumerate(bags):
            norm = 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean)
            score = sum(n * idf[w] * bag[w] * 2.2 / (bag[w] + norm) for w, n in bags[query].items() if bag[w])
            if score:
                scores.append((-score, i))
        own = sorted((r for r in got if r["query_id"] == query), key=lambda r: r["place"])
        assert [r["score"] for r in own] == pytest.approx([-s for s, _ in sorted(scores)[:5]])
    assert search_texts(docs.limit(0), docs["doc_id"] % 50 == 0).count() == 0


def test_search_hands_shards_to_python_one_at_a_time(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {"query": pa.array([0]), "match": pa.array([0]), "score": pa.array([float(batch.num_rows)])}
            )

    monkeypatch.setattr(search, "SHARD", 20)
    monkeypatch.setattr(search, "QUERIES", 5)
    monkeypatch.setattr(search, "_searched", lambda k: sizes)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    docs = spark.createDataFrame(list(enumerate(_texts(300))), "doc_id long, text string")
    assert {r["score"] for r in search_texts(docs, docs["doc_id"] % 10 == 0, k=50).collect()} == {1.0}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_confirmed_toxic_texts_are_found_without_moving_texts(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "id long, text string")
    ids = spark.createDataFrame([(3,), (4,), (99,)], "id int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = toxicity._confirmed(texts, ids, 3)
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["text"] for r in found.collect()) == ["text 3", "text 4"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
