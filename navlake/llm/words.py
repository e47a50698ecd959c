"""Whole-text word splitting and hashing over Arrow columns, many documents at a time.

Words are runs of bytes other than the ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return).  Each word gets a 64-bit hash of its
bytes and any run of words a 64-bit hash of its words, so that shingles and
windows of any length cost a few array operations instead of a Python loop.
Texts are taken in blocks of about a megabyte, which bounds the memory of a
task; a longer text forms a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, made as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(n + 1, BLOCK_BYTES + 1)
            steps = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.cumprod(s, dtype=np.uint64) for s in steps)


_POWERS = _Powers()


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` reads the hash of any run of ``values``."""
    _POWERS.reach(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _POWERS.up[: len(values)], dtype=np.uint64, out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs [start, end); equal runs get equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _POWERS.down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of some documents: byte positions in ``data`` and where each document's words begin."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    rows: slice

    @property
    def counts(self) -> np.ndarray:
        """Words of each document."""
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """For each word, the number of its document in this block."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hash(prefix_sums(self.data.astype(np.uint64) + np.uint64(1)), self.start, self.end)

    def windows(self, size: int) -> np.ndarray:
        """Positions of the words at which ``size`` words of one document begin."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))
        return np.flatnonzero(left >= size)


def split_block(data: np.ndarray, bounds: np.ndarray, rows: slice) -> Words:
    """Split the documents whose bytes lie between successive ``bounds`` of ``data``."""
    inside = ~BLANK[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    begins = bounds[:-1]
    before[begins[begins < len(data)]] = False
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    ends = bounds[1:]
    after[ends[ends > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds), rows)


def word_blocks(texts: pa.Array, lower: bool = False, size: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of every text of an Arrow string column, in blocks; a null text has none.

    ``lower`` lower-cases the letters A to Z and no others; ``size`` is the length of a block in bytes.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        part = data[offsets[low] : offsets[high]]
        yield split_block(LOWER[part] if lower else part, offsets[low : high + 1] - offsets[low], slice(low, high))
        low = high


def word_count() -> Callable:
    """A column function for the number of words of a text; null has none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.int64()), *(pa.array(b.counts, pa.int64()) for b in word_blocks(texts))])

    return count
