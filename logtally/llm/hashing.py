"""Hashes of many byte strings at once, computed on Arrow text columns with NumPy.

The hash of a string is a polynomial over 2**64 in random values of its bytes.
Prefix sums give the hash of any slice of a buffer in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)

# Bytes of text hashed at a time; the arrays for it take some forty times as much.
CHUNK_BYTES = 1 << 17

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
PLAIN = np.zeros(256, dtype=bool)
PLAIN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes spread so that all their bits are equally random."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def _powers(base: np.uint64, count: int, held: dict = {}) -> np.ndarray:
    """The first ``count`` powers of ``base``; kept, as every chunk of text needs them."""
    if len(held.get(base, ())) < count:
        powers = np.full(count, base)
        powers[0] = 1
        held[base] = np.cumprod(powers, out=powers)
    return held[base][:count]


class Slices:
    """Hashes of slices of one byte buffer."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, n + 1)[:n], out=self._sums[1:])
        self._inverse = _powers(_BASE_INVERSE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of all slices of one length, by start."""
        count = max(0, len(self._sums) - length)
        return mixed((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with their bytes: (first row, end row, bytes, offsets of the rows in them).

    A run has about ``CHUNK_BYTES`` or a single longer text. Null reads as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words of several texts: their starts, ends, and per text the number of words before it.

    ``data`` holds the texts one after another, ``letters`` says which bytes words have.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = letters[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    joints = offsets[1:-1][inside[offsets[1:-1]] & inside[offsets[1:-1] + 1]] if len(data) else offsets[:0]
    begins[joints] = True
    stops[joints] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, offsets)
