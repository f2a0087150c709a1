"""Hashes of runs of words, computed for all places of a text at once."""

from __future__ import annotations

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse
INVERSE = pow(BASE, -1, 1 << 64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 to ``n - 1``."""
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))[:n]


def mixed(sums: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all bits."""
    sums = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return sums ^ (sums >> np.uint64(29))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, n), dtype=np.uint64)])
    return mixed((sums[size:] - sums[:-size]) * powers(INVERSE, n - size + 1))
