"""Vectorised helpers on Arrow text columns: bytes, words and window hashes.

All functions work on one Arrow batch inside a task. A *word* is a maximal run
of bytes other than the ASCII white space 0x09-0x0D and 0x20, which for UTF-8
text equals the same rule on code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20_240_101).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}

# Texts are hashed in pieces of about this many bytes, so that the temporary
# arrays of a task stay small whatever the size of an Arrow batch.
PIECE_BYTES = 2 << 20


class Texts(NamedTuple):
    """Texts of a batch: their bytes end to end, and where each one starts."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte ranges of all words and, for each text, its first word's index."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """Bytes and offsets of a string or binary column; a null counts as an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[offsets[0]:offsets[-1]], offsets - offsets[0])


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice batches so that ``column`` holds about ``limit`` bytes; texts stay whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = texts_of(batch.column(column)).offsets
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def words_of(texts: Texts) -> Words:
    """Find all words; words never cross from one text into the next."""
    inside = ~SPACE[texts.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = texts.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(start, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, PIECE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range ``data[start:end]``; equal bytes, equal hash."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 2**64), len(data) + 1)
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring 64-bit values."""
    n = max(0, len(values) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + values[k:k + n]
    return mix(out)


def groups_of(offsets: np.ndarray) -> np.ndarray:
    """For each element, the index of the text it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
