"""Word shingles and MinHash signatures of texts, as numpy over UTF-8 bytes.

Words are the runs between blanks (space and \\t to \\r), with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np

#: Words per shingle.
SHINGLE_WORDS = 5

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_MINHASH_ROWS = 1 << 16  # shingles hashed at a time, so long texts stay in bounds


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class Shingler:
    """Hashes word shingles; keeps the powers it needs between texts."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words = words
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def hashes(self, text: str | None) -> np.ndarray:
        """Sorted distinct 64-bit hashes of the text's shingles; the whole word
        sequence is one shingle if it is shorter; none without words."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, dtype=np.uint64)
        data = np.frombuffer(b" ".join(words), dtype=np.uint8)
        if len(self._up) <= len(data):
            size = max(1 << 16, 2 * len(data))
            self._up, self._down = _powers(_MULTIPLIER, size), _powers(_INVERSE, size)
        # A running polynomial sum: any substring's hash is a difference of two sums.
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[: len(data)], out=sums[1:])
        gaps = np.flatnonzero(data == 32)
        starts = np.concatenate(([0], gaps + 1))
        ends = np.concatenate((gaps, [len(data)]))
        n = max(1, len(words) - self.words + 1)
        starts, ends = starts[:n], ends[-n:]
        return np.unique(_mix((sums[ends] - sums[starts]) * self._down[starts]))


def minhash(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The smallest value of each seeded permutation over a non-empty hash set."""
    low = np.full(len(seeds), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(hashes), _MINHASH_ROWS):
        block = hashes[i : i + _MINHASH_ROWS, None]
        np.minimum(low, ((block ^ seeds) * (seeds | np.uint64(1))).min(axis=0), out=low)
    return low


def seeds(n: int) -> np.ndarray:
    return _mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
