"""Hashes of many stretches of text at once.

The prefix hash of a text sums a random number per byte times a power of an
odd base, modulo 2**64. The difference of two prefix hashes, divided by the
power at its start, is the hash of the bytes between them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=2)
def powers(n: int, base: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``n`` positions."""
    size = 1 << max(16, n.bit_length())
    return powers(size, BASE), powers(size, pow(BASE, -1, 1 << 64))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of a byte array, the empty one first."""
    up, _ = power_tables(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to each end."""
    _, down = power_tables(len(prefix))
    return (prefix[ends] - prefix[starts]) * down[starts]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
