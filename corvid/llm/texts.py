"""Vectorised text access for Arrow batches: UTF-8 bytes of many texts at
once, their words, and 64-bit hashes of words and of word runs.

A word is a maximal run of bytes other than space, tab, LF, VT, FF and CR.
Hashes are polynomial in the bytes (modulo 2**64) with a final bit mix, so
equal words hash alike wherever they stand and whole batches are hashed with
a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= 1 << 22:
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sum(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values, modulo 2**64."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte span [start, end)."""
    n = len(data)
    sums = running_sum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_RADIX, n))
    return mix((sums[ends] - sums[starts]) * _power_table(_RADIX_INVERSE, n + 1)[starts])


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray
    first: int = 0

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        """With A-Z lowered."""
        return Texts(_LOWER[self.data], self.offsets, self.first)

    def white(self) -> np.ndarray:
        return _WHITE[self.data]

    def words(self) -> "Words":
        """All words, none of which crosses a text border."""
        solid = np.zeros(len(self.data) + 2, dtype=bool)
        solid[1:-1] = ~_WHITE[self.data]
        cut = np.zeros(len(self.data) + 1, dtype=bool)
        cut[self.offsets] = True
        starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
        ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])


@dataclass
class Words:
    """Word spans in byte order; text i holds words bounds[i]..bounds[i + 1]."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.texts.data, self.starts, self.ends)

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.texts)), np.diff(self.bounds))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * np.uint64(_RADIX) + hashes[k:k + n]
    return mix(total)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Whether each window of ``size`` words over all texts lies in one text;
    one flag per window that fits the whole sequence of words."""
    n = max(int(bounds[-1]) - size + 1, 0)
    good = np.ones(n + size, dtype=bool)
    for k in range(1, size):
        cut = bounds[1:] - k
        good[cut[cut >= 0]] = False
    # A text shorter than a window must not free the starts before it.
    return good[:n]


def arrow_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """All texts of an Arrow string or binary column, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, where, body = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def text_blocks(column: pa.Array | pa.ChunkedArray, most_bytes: int = 1 << 20) -> Iterator[Texts]:
    """The texts in blocks of about ``most_bytes`` bytes, whole texts each, so
    that working arrays stay small; a longer text is a block of its own.
    ``first`` of a block is the row number of its first text."""
    whole = arrow_texts(column)
    i, n = 0, len(whole)
    while i < n:
        j = int(np.searchsorted(whole.offsets, whole.offsets[i] + most_bytes, side="right")) - 1
        j = min(max(j, i + 1), n)
        lo, hi = whole.offsets[i], whole.offsets[j]
        yield Texts(whole.data[lo:hi], whole.offsets[i:j + 1] - lo, i)
        i = j
