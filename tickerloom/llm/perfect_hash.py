"""A minimal perfect hash of 128-bit keys (Limasset et al., "Fast and Scalable Minimal Perfect
Hashing for Massive Key Sets", 2017).

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed
at the next level. A key's index is the rank of its bit (the number of set bits before it), so n
keys map exactly onto 0..n-1. This takes about 3.3 bits per key; the keys themselves are not stored.
"""

from collections.abc import Sequence
from typing import Self

import numpy as np

_SLOTS_PER_KEY = 2
_WORD_DTYPE = np.dtype("<u8")
_WORD_BITS = 64
# Each level places about 60% of the remaining keys, so only duplicates can remain after this many.
_MAX_LEVELS = 64


class PerfectHash:
    """Per-level bit arrays of `level_sizes` slots, concatenated in `bits`. Keys are uint64 pairs."""

    def __init__(self, level_sizes: Sequence[int], bits: bytes) -> None:
        self.level_sizes = list(level_sizes)
        self.bits = bits
        self._words = np.frombuffer(bits, _WORD_DTYPE)
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before_word = np.cumsum(popcounts) - popcounts

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash for distinct `keys`. The result is independent of their order."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = -(-_SLOTS_PER_KEY * len(keys) // _WORD_BITS) * _WORD_BITS
            slots = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(slots, minlength=size) == 1)
            keys = keys[~levels[-1][slots]]
        packed_levels = (
            np.packbits(level, bitorder="little").tobytes() for level in levels
        )
        return cls(list(map(len, levels)), b"".join(packed_levels))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_start + _hash_to_slots(keys[pending], level, size), _WORD_BITS
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self._words[word] & mask != 0
            rank = self._before_word[word] + np.bitwise_count(
                self._words[word] & (mask - 1)
            )
            indices[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return indices


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = _splitmix64(keys[:, 0] ^ _splitmix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(size)).astype(np.int64)


def _splitmix64(words: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each word."""
    words = (words ^ words >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ words >> 27) * np.uint64(0x94D049BB133111EB)
    return words ^ words >> 31
