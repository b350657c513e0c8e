"""The four stages from raw documents to packed sequences, each against a plain computation."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Clean, toxic and copied documents, one without a text and one without an id; all made up for the test."""
    rng = random.Random(4)
    texts = []
    for i in range(360):
        lines = [" ".join(f"w{rng.randrange(3000)}" for _ in range(20)) for _ in range(3)]
        if i % 6 == 0:
            lines[1] += " grobnik zlatch purvik"
        if i % 10 == 1:
            lines.append("  This line stands in MANY documents ")
        texts.append("\n".join(lines))
    texts[101] = texts[7] + " one more word"
    texts[103] = texts[7]
    texts[105] = None
    rows = [(i, t, "en", "web", t and len(t)) for i, t in enumerate(texts)] + [(None, "no id here", None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 6 == 0)) for i in range(360) if i % 5 > 1]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _by_id(df) -> dict:
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_stages_equal_plain_computation(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = _by_id(docs)

    clean = corpus_pipeline.without_toxic(spark, docs, folder)
    kept = _by_id(clean)
    assert clean.columns == docs.columns
    assert kept == {i: r for i, r in before.items() if i is None or i % 6}

    lines = corpus_pipeline.without_repeated_lines(spark, clean, folder)
    seen, expected = set(), {}
    for i in sorted(kept, key=lambda i: (i is None, i)):
        own = (kept[i]["text"] or "").split("\n")
        keys = [line.strip().lower() for line in own]
        expected[i] = "\n".join(line for line, key in zip(own, keys) if len(key) < 10 or key not in seen)
        seen |= set(keys)
    got = _by_id(lines)
    assert {i: r["text"] or "" for i, r in got.items()} == expected
    assert all((r["n_chars"] or 0) == len(r["text"] or "") for r in got.values())

    single = _by_id(corpus_pipeline.without_near_duplicates(spark, clean, folder))
    assert set(kept) - set(single) == {101, 103}
    assert all(single[i] == kept[i] for i in single)


def test_every_remaining_document_is_packed(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in pieces}
    assert {i for i in range(360) if i % 6 and i not in (101, 103)} <= ids and not any(i is not None and i % 6 == 0 for i in ids)
    ends: dict = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048


def test_stages_take_empty_tables(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
