"""Vectorised 64-bit substring hashes over byte buffers.

A prefix sum of ``value[byte] * BASE**position`` (modulo 2**64) gives the hash
of any substring in constant time: subtract two prefix sums and divide by the
power at its start, which is a multiplication because ``BASE`` is odd.  Byte
values come from a fixed random table, so structured text does not produce
structured sums.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    """Make the power tables cover positions 0 to ``n``."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, 1 << 16)
        steps = np.full(size, BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps = np.full(size, _INVERSE, np.uint64)
        steps[0] = 1
        _inverses = np.cumprod(steps, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """``len(data) + 1`` prefix sums from which substring hashes are taken."""
    _grow(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[:len(data)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings ``[start, end)``; equal strings hash alike wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all substrings of ``width`` bytes, by start."""
    n = max(0, len(sums) - width)
    return mix((sums[width:] - sums[:n]) * _inverses[:n])
