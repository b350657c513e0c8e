"""Batches of whole texts cut by their size, so that a task's memory follows bytes and not rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer single text is worked on by itself.
BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, in slices of about ``limit`` bytes (or list items) of ``column``; empty batches vanish."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = batch.column(column)
        measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(low, high - low)
