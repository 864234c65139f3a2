"""Words of whole texts as NumPy arrays, straight from Arrow buffers.

Texts are handled in slices of about a megabyte, so memory does not grow with
the number of rows in a batch; only a single longer text makes a larger slice.
A word is a run of bytes other than the six ASCII white-space characters, and
``A``-``Z`` count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Texts:
    """Consecutive texts: their bytes, and where in ``data`` each text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of some texts: byte positions, 64-bit hashes, and ``bounds``,
    where text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    totals: np.ndarray

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of other byte ranges; equal strings have equal hashes wherever they stand."""
        return (self.totals[ends] - self.totals[starts]) * _powers(_BASE_INVERSE, _table_size(len(self.totals)))[starts]


def small_batches(batches: Iterator[pa.RecordBatch], column: str | int, limit: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts with about ``limit`` bytes of text each, for work on Python strings."""
    for batch in batches:
        for texts in slices(batch.column(column), limit):
            yield batch.slice(texts.first_row, len(texts))


def _table_size(n: int) -> int:
    return max(SLICE_BYTES, 1 << n.bit_length())


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of rows of about ``limit`` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, where, what = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(what, np.uint8) if what is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def words(texts: Texts, fold_case: bool = True) -> Words:
    """Find and hash all words of ``texts``."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    inside = _IS_WORD[data]
    edges = offsets[1:-1]
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    before[edges[edges < n]] = False
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    totals = np.zeros(n + 1, np.uint64)
    # Changed in place, as each copy takes eight times the bytes of the texts.
    letters = totals[1:]
    letters[:] = LOWER[data] if fold_case else data
    letters += np.uint64(1)
    letters *= _powers(_BASE, _table_size(n + 1))[:n]
    np.cumsum(letters, out=letters)
    found = Words(starts, ends, starts, np.searchsorted(starts, offsets), totals)
    found.hashes = mix(found.hashed(starts, ends))
    return found
