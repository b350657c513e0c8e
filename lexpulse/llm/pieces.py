"""SentencePiece ids of whole texts, and texts from ids."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexpulse.llm.batches import slices
from lexpulse.llm.words import gathered, space_parts

#: How pieces write a space.
_MARK = "▁"


@cache
def _processor(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def piece_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and each text's first position (plus the total).

    No piece holds a space after another character, so no merge crosses a single
    space: texts are cut there, each distinct part is encoded once, and the ids
    are put together again. The encoder adds a space before a part, so parts
    within a text lose theirs.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    marked = pc.match_substring(texts.fill_null(""), _MARK).to_numpy(zero_copy_only=False)
    parts, opens, text_first = space_parts(texts, marked)
    coded = parts.filter(pa.array(~opens)).dictionary_encode()
    words = [word[1:] for word in coded.dictionary.to_pylist()]
    index = np.empty(len(parts), dtype=np.int64)
    index[~opens] = coded.indices.to_numpy()
    index[opens] = len(words) + np.arange(opens.sum())
    ids = _processor(path).encode(words + parts.filter(pa.array(opens)).to_pylist(), num_threads=1)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for part in ids for i in part), np.int32, int(sizes.sum()))
    taken, ends = gathered(flat, sizes, index)
    return taken, ends[text_first]


def encode_texts(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and the array ``piece_ids`` of its whole text.

    The ids are those that SentencePiece gives the text at once, without control
    symbols. Null and empty texts have an empty array. Repeated rows get equal
    ids. Other columns are ignored. ``model_file`` defaults to the model in the
    folder that TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, first = piece_ids(batch.column("text"), path)
            arrays = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "piece_ids": arrays})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, piece_ids array<int>")
    return out.select(F.col("id").alias(id_col), "piece_ids")


def decode_pieces(encoded: DataFrame, model_file: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``encoded``: ``id_col``, ``piece_ids`` and the ``text`` that they stand for; null gives an empty one."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "piece_ids", 1 << 20):
            ids = [x.values.to_numpy().tolist() if x.is_valid else [] for x in batch.column("piece_ids")]
            texts = _processor(path).decode(ids, num_threads=1) if ids else []
            yield batch.append_column("text", pa.array(texts, pa.string()))

    rows = encoded.select(F.col(id_col).alias("id"), "piece_ids")
    out = rows.mapInArrow(decoded, f"id {rows.schema['id'].dataType.simpleString()}, piece_ids array<int>, text string")
    return out.select(F.col("id").alias(id_col), "piece_ids", "text")
