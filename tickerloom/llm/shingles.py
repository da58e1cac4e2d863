"""Compute MinHash signatures and exact overlaps of shingle sets within a task.

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text's shingle set holds
its distinct n-grams of `width` words, or the whole word sequence if it has fewer words than that.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tickerloom.llm.batches import concat_ranges, find_run_bounds

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 20
_SHINGLES_PER_CHUNK = 512
_MAX_MATRIX_CELLS = 4_000_000


def _words(text: bytes, width: int) -> list[bytes]:
    """Split into words, padding a non-empty list to `width` with empty words no real shingle has."""
    words = text.lower().split()
    return words and words + [b""] * (width - len(words))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_bounds(values)[:-1]]


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash for each distinct shingle in the text."""
    words = _words(text, width)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
    return _distinct(hashes)


class CirculantMinHash:
    """MinHash signatures computed from only two permutations (Li and Li, "C-MinHash", 2021).

    The first permutation maps a set's elements to slots. Signature coordinate k is the minimum of
    the second permutation, circularly shifted by k, over the occupied slots. All coordinates for a
    shingle are therefore contiguous in memory, and no further hashing is needed.
    """

    def __init__(self, length: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._scatter, shift_permutation = (
            rng.permutation(1 << _SLOT_BITS) for _ in range(2)
        )
        wrapped = np.concatenate(
            [shift_permutation, shift_permutation[: length - 1]], dtype=np.int32
        )
        self._shifts = sliding_window_view(wrapped, length)

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty set of shingle hashes."""
        slots = self._scatter[hashes >> np.uint64(64 - _SLOT_BITS)]
        starts = range(0, len(slots), _SHINGLES_PER_CHUNK)
        return np.minimum.reduce(
            [
                self._shifts[slots[start : start + _SHINGLES_PER_CHUNK]].min(axis=0)
                for start in starts
            ]
        )


def compute_pairwise_overlaps(
    texts: Sequence[bytes], width: int, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return exact intersection and union sizes for the shingle sets of texts `rows` by `columns`.

    Shingles are compared by their words rather than by hash. Those shared by multiple texts form
    the columns of a binary matrix, which is multiplied by its transpose in blocks of bounded size.
    """
    text_ids, shingle_ids = _index_shingles(texts, width)
    set_sizes = np.bincount(text_ids, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    text_ids = text_ids[is_shared[shingle_ids]]
    shingle_ids = shingle_ids[is_shared[shingle_ids]]
    shingle_ids = (np.cumsum(is_shared) - 1)[shingle_ids]
    n_shared = is_shared.sum()

    intersections = np.zeros((len(rows), len(columns)), np.int64)
    block_width = _MAX_MATRIX_CELLS // len(texts) + 1
    for start in range(0, n_shared, block_width):
        block_slice = slice(*np.searchsorted(shingle_ids, [start, start + block_width]))
        matrix = np.zeros((len(texts), min(block_width, n_shared - start)), np.float32)
        matrix[text_ids[block_slice], shingle_ids[block_slice] - start] = 1
        intersections += (matrix[rows] @ matrix[columns].T).astype(np.int64)
    return intersections, set_sizes[rows, None] + set_sizes[columns] - intersections


def _index_shingles(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, shingle id) pairs as two arrays, sorted by shingle id."""
    tokenized = [_words(text, width) for text in texts]
    n_words = np.array([len(words) for words in tokenized])
    word_ids, vocabulary = pd.factorize(
        np.fromiter(chain(*tokenized), object, n_words.sum())
    )
    n_shingles = np.maximum(n_words - width + 1, 0)
    starts = concat_ranges(np.cumsum(n_words) - n_words, n_shingles)
    shingle_ids = word_ids[starts]
    for offset in range(1, width):
        shingle_ids, _ = pd.factorize(
            shingle_ids * len(vocabulary) + word_ids[starts + offset]
        )
    pairs = _distinct(
        shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), n_shingles)
    )
    return pairs % len(texts), pairs // len(texts)
