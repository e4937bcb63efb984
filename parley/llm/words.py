"""Words of many texts at once, as positions in one byte buffer, and 64-bit hashes of them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time; a longer text is worked on alone.
SLICE = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


class Words(NamedTuple):
    """Word i lies at data[start[i]:end[i]] and belongs to text doc[i] of ``texts``."""
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    texts: int


def slices(batch: pa.RecordBatch, text: int, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows whose texts (column number ``text``) have about ``size`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array, table: np.ndarray | None = None) -> Words:
    """Words of a string column: runs of characters other than space and U+0009-U+000D; null has none.

    ``table`` maps bytes before hashing, such as LOWER.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    at -= at[0]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~SPACE[raw]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    begins[at] |= inside[1:][at]
    ends[at] |= inside[:-1][at]
    start = np.flatnonzero(begins)
    return Words(raw if table is None else table[raw], start, np.flatnonzero(ends),
                 np.searchsorted(at, start, "right") - 1, len(texts))


def hashes(words: Words, *lengths: int) -> list[np.ndarray]:
    """64-bit hashes of the whole words, then of their first ``n`` bytes for each of ``lengths``.

    Sums byte values times powers of an odd number, so that the hash of any span comes from two
    entries of one running sum. Words of at most n bytes have the same hash whole and cut.
    """
    global _powers
    if _powers.shape[1] <= len(words.data):
        steps = np.ones((2, len(words.data) + 1), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = np.cumprod(steps, axis=1)
    total = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum((words.data.astype(np.uint64) + 1) * _powers[0, :len(words.data)], out=total[1:])
    found = []
    for end in [words.end, *(np.minimum(words.end, words.start + n) for n in lengths)]:
        h = (total[end] - total[words.start]) * _powers[1, words.start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        found.append(h ^ h >> np.uint64(32))
    return found
