"""Monotone sequences of integers in little more than their entropy, after Elias and Fano.

The low bits of each value stand in a plain array; the high bits are written
in unary, value i as a one at place high + i. All lookups take arrays.
"""

from __future__ import annotations

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_COUNT = _BITS.sum(axis=1).astype(np.int64)
_PLACE = np.full((256, 8), 8, dtype=np.int64)  # place of the k-th one in a byte
for _byte in range(256):
    _ones = np.flatnonzero(_BITS[_byte])
    _PLACE[_byte, :len(_ones)] = _ones

STEP = 16  # bytes between two stored counts of ones


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that hold a non-decreasing sequence of unsigned 64-bit values."""
    values = values.astype(np.uint64)
    spread = int(values[-1]) // len(values) if len(values) else 0
    width = next((w for w in (8, 16, 32) if spread < 1 << w), 32)
    high = (values >> np.uint64(width)).astype(np.int64)
    bits = np.zeros((int(high[-1]) if len(values) else 0) + len(values) + 1, dtype=bool)
    bits[high + np.arange(len(values))] = True
    unary = np.packbits(bits, bitorder="little")
    unary = np.concatenate((unary, np.zeros(-len(unary) % STEP + STEP, np.uint8)))
    ones = np.concatenate(([0], np.cumsum(_COUNT[unary].reshape(-1, STEP).sum(axis=1))))
    return {"low": values.astype(f"<u{width // 8}"), "unary": unary, "ones": ones.astype("<i8")}


def _select(code: dict[str, np.ndarray], k: np.ndarray) -> np.ndarray:
    """Place of the k-th one."""
    step = np.searchsorted(code["ones"], k, "right") - 1
    left = k - code["ones"][step]
    at = step * STEP
    for _ in range(STEP - 1):
        here = _COUNT[code["unary"][at]]
        further = left >= here
        if not further.any():
            break
        left = np.where(further, left - here, left)
        at = at + further
    return at * 8 + _PLACE[code["unary"][at], left]


def access(code: dict[str, np.ndarray], i: np.ndarray) -> np.ndarray:
    """The values at places ``i``."""
    width = np.uint64(8 * code["low"].dtype.itemsize)
    return ((_select(code, i) - i).astype(np.uint64) << width) | code["low"][i].astype(np.uint64)


def find(code: dict[str, np.ndarray], wanted: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Place of each wanted value between ``first`` and ``last`` (exclusive), or -1."""
    low, high, end = first.copy(), last.copy(), last
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        less = open_ & (access(code, middle) < wanted)
        low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
    inside = low < end
    inside[inside] = access(code, low[inside]) == wanted[inside]
    return np.where(inside, low, -1)
