"""Hashes of runs of words, computed for a whole text at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values over all bits, differently for each salt."""
    values = (values ^ np.uint64(salt * 0xD6E8FEB86659FD93 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(29))


def gram_hashes(words: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes."""
    n = len(words)
    if n < length:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words, salt) * powers(_MULTIPLIER, n), dtype=np.uint64)])
    return mix((sums[length:] - sums[:-length]) * powers(_INVERSE, n - length + 1), salt + 1)


def running(extreme: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """The minimum or maximum of every ``span`` consecutive values."""
    have = 1
    while have < span:
        step = min(have, span - have)
        values = extreme(values[:-step], values[step:])
        have += step
    return values


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
