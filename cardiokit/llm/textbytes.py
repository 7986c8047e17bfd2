"""Vectorised word work on the UTF-8 bytes of an Arrow string column.

Spark hands a Python task its strings as one buffer of bytes plus offsets.
Splitting that buffer into words and hashing them with NumPy costs a few
nanoseconds a byte, without a Python object for each word. Work goes in
slices of about a megabyte, so memory stays flat however long a text is
below that size; a longer text is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.ones(256, dtype=bool)
ALPHANUMERIC[:0x30] = ALPHANUMERIC[0x3A:0x61] = ALPHANUMERIC[0x7B:0x80] = False

#: Bytes of words that only ASCII white space separates.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


@dataclass
class Words:
    """The words of some whole texts: byte bounds, and each text's first word."""

    first_text: int
    raw: np.ndarray
    lowered: np.ndarray
    text_bounds: np.ndarray  # byte offsets of the texts, one more than texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # index of each text's first word, one more than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``limit`` bytes, at least one text each."""
    low, last = 0, len(offsets) - 1
    while low < last:
        high = int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1
        high = min(max(high, low + 1), last)
        yield low, high
        low = high


def words_of(column: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """Lower-cased (A-Z) words of every text, slice by slice."""
    data, offsets = buffer_of(column)
    for low, high in slices(offsets):
        bounds = offsets[low: high + 1] - offsets[low]
        raw = data[offsets[low]: offsets[high]]
        lowered = LOWER[raw]
        inside = word_bytes[lowered]
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        edges = bounds[:-1][bounds[:-1] < len(lowered)]
        before[edges] = False
        after[edges[edges > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        yield Words(low, raw, lowered, bounds, starts, ends, np.searchsorted(starts, bounds))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("_powers", BASE), ("_inverses", INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            globals()[name] = np.multiply.accumulate(factors)
    return _powers, _inverses


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running polynomial sum."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(words: Words) -> np.ndarray:
    return range_hashes(words.lowered, words.starts, words.ends)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= SHINGLE_BASE
        total += hashes[k: k + n]
    return mixed(total)


def whole_runs(bounds: np.ndarray, length: int) -> np.ndarray:
    """First words of the runs of ``length`` words that lie within one text."""
    fits = np.maximum(np.diff(bounds) - length + 1, 0)
    shift = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(fits)[:-1])), fits)
    return np.arange(int(fits.sum())) + shift
