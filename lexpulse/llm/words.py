"""Words and word shingles of whole texts, hashed in batches with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Equal words get equal 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes hashed at once; a longer single word is hashed by itself.
BLOCK = 1 << 16


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(BLOCK, base, dtype=np.uint64)]))


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's start (plus the end); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def word_bounds(
    raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (plus the total).

    ``between`` says of each byte value whether it lies between words.
    """
    n = len(raw)
    inside = ~between[raw]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside])[:n] & ~cut[:n]
    after = np.concatenate([inside, [False]])[1:] & ~cut[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and the index of each text's first word (plus the total)."""
    raw, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(raw, offsets)
    return hash_spans(raw, starts, ends), first


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, A-Z as a-z; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + BLOCK, side="right"))
        if j <= i:
            digest = hashlib.blake2b(_LOWER[raw[starts[i] : ends[i]]].tobytes(), digest_size=8).digest()
            out[i] = np.frombuffer(digest, np.uint64)[0]
            i += 1
            continue
        low, high = starts[i], ends[j - 1]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[raw[low:high]] * _POWERS[: high - low], out=sums[1:])
        a = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[a]) * _INVERSES[a]
        i = j
    return mix(out)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    hashes, first = word_hashes(texts)
    counts = np.diff(first)
    factors = _POWERS[1 : width + 1]
    padded = np.concatenate([hashes, np.zeros(width, dtype=np.uint64)])
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(width):
        runs += padded[j : j + len(hashes)] * factors[j]
    runs = mix(runs)
    sets = []
    for start, n in zip(first[:-1].tolist(), counts.tolist()):
        if n >= width:
            sets.append(np.unique(runs[start : start + n - width + 1]))
        elif n:
            whole = (hashes[start : start + n] * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mix(np.array([whole])))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def space_parts(texts: pa.Array, whole: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts cut before single spaces: the parts, which of them open a text, and each text's first part (plus the total).

    Texts with two spaces in a row or one at the end stay whole, and so do those
    marked in ``whole``. An empty text has no part.
    """
    raw, offsets = text_bytes(texts)
    space = np.append(raw == 32, False)
    cut = space.copy()
    last = np.zeros(len(raw) + 1, dtype=bool)
    last[offsets[1:] - 1] = True
    odd = np.flatnonzero(space[:-1] & (space[1:] | last[:-1]))
    marked = set(np.searchsorted(offsets, odd, side="right") - 1) | set(np.flatnonzero(whole) if whole is not None else ())
    for i in marked:
        cut[offsets[i] : offsets[i + 1]] = False
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    opens = np.zeros(len(raw) + 1, dtype=bool)
    opens[offsets] = True
    parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(raw))
    return parts, opens[bounds[:-1]], np.searchsorted(bounds, offsets)


def gathered(ids: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` with the given ``sizes``, taken in the order of ``index``, and where each begins (plus the total)."""
    counts = sizes[index]
    ends = np.concatenate([[0], np.cumsum(counts)])
    return ids[np.repeat((np.cumsum(sizes) - sizes)[index] - ends[:-1], counts) + np.arange(ends[-1])], ends
