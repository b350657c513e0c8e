"""Packing and SentencePiece pieces against the plain tokenizers."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from lexpulse.llm.packing import pack_documents, plan_fillings
from lexpulse.llm.pieces import decode_pieces, encode_texts

TEXTS = ["a  b   c", "", None, " x\n\n y  ", "a \n b", "▁hi ▁x", "é  b\t c", "end ", "it's  don't", " ", "日本語 です", "the cat " * 900, "x" * 9000]


def _docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1)], "doc_id long, text string, offset int")


def test_pieces_hold_all_ids_and_sequences_have_no_gap(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(_docs(spark), room=512).collect()
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(np.cumsum([0, *(r["length"] for r in own)])[:-1])
        assert [r["length"] for r in own[1:]] == [512] * (len(own) - 1) and sum(r["length"] for r in own) == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in own)
    for sequence in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [a for a, _ in own] == list(np.cumsum([0, *(n for _, n in own)])[:-1]) and sum(n for _, n in own) <= 512
    assert pack_documents(_docs(spark).limit(0)).count() == 0


def test_plans_place_every_piece_in_close_to_the_fewest_sequences():
    rng = random.Random(6)
    for most in (90, 300, 1000):
        counts: dict[int, int] = {}
        for _ in range(400):
            length = rng.randint(1, most)
            counts[length] = counts.get(length, 0) + 1
        used: dict[int, int] = {}
        plan = plan_fillings(counts, 1000)
        for filling, times in plan:
            assert sum(length * n for length, n in filling) <= 1000
            for length, n in filling:
                used[length] = used.get(length, 0) + n * times
        assert used == counts
        least = max(-(-sum(k * n for k, n in counts.items()) // 1000), sum(n for k, n in counts.items() if k > 500))
        assert sum(times for _, times in plan) <= least * 1.02 + 1


def test_an_exact_fit_that_the_tightest_first_choice_misses_is_found():
    # 6+4, 5+5 and 4+3+3 fill three sequences of ten.
    assert sum(times for _, times in plan_fillings({6: 1, 5: 2, 4: 2, 3: 2}, 10)) == 3


def test_sentencepiece_ids_are_those_of_the_whole_text_and_decode_to_it(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(_docs(spark))
    rows = {r["doc_id"]: r for r in decode_pieces(encoded).collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i]["piece_ids"] == model.encode(text or "")
        assert rows[i]["text"] == (text or "").replace("▁", " ")
    assert encode_texts(_docs(spark).limit(0)).count() == 0
