"""Vectorised 64-bit hashes of words and of every run of consecutive words."""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_BACK = pow(_ODD, -1, 1 << 64)
#: Words hashed at a time, so that a very long text needs little memory.
_BLOCK = 1 << 16
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    table = _tables.get(base)
    if table is None or len(table) < count:
        table = np.full(max(1024, 2 * count), base, np.uint64)
        table[0] = 1
        _tables[base] = table = np.cumprod(table)
    return table[:count]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each (non-empty) word."""
    out = np.empty(len(words), np.uint64)
    for at in range(0, len(words), _BLOCK):
        part = words[at:at + _BLOCK]
        sizes = np.fromiter(map(len, part), np.int64, len(part))
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(part), np.uint8).astype(np.uint64)
        place = np.arange(len(data)) - np.repeat(starts, sizes)
        data += np.uint64(1)
        data *= _powers(_ODD, int(sizes.max()))[place]
        out[at:at + _BLOCK] = _mix(np.add.reduceat(data, starts))
    return out


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` consecutive words, in order; none if there are fewer."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_ODD, len(hashes)), out=sums[1:])
    return _mix((sums[length:] - sums[:-length]) * _powers(_BACK, count))
