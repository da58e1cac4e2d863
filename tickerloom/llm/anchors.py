"""Minimizer-based splitting of texts into excerpts, so that identical windows share a key.

A window is a fixed number of bytes starting at any offset in a text. Its anchor is a shorter
substring selected by content alone: the minimizer, whose first eight bytes have the lowest hash.
Identical windows therefore have identical anchors. Adjacent windows usually share an anchor, and
such a run of windows is an excerpt. Every window belongs to exactly one excerpt.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from tickerloom.llm.batches import concat_ranges, find_run_bounds

WORD_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_WINDOW_BATCH_SIZE = 1 << 15


class Excerpts(NamedTuple):
    """Per-excerpt arrays: `text` index, `start` offset in the data, `n_windows`, `anchor` hash."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the excerpts selected by `indices`."""
        return Excerpts(*(column[indices] for column in self))

    def slices(self, size: int) -> Iterator[Self]:
        """Yield the excerpts in batches of at most `size`."""
        return (
            self.take(slice(offset, offset + size))
            for offset in range(0, len(self.text), size)
        )

    def joined(self, max_windows: int) -> Self:
        """Merge adjacent excerpts with equal anchors (e.g. a repeated byte) up to `max_windows`."""
        skipped = self.start - (np.cumsum(self.n_windows) - self.n_windows)
        bounds = find_run_bounds(self.text, self.anchor, skipped)
        totals = np.diff(np.append(0, np.cumsum(self.n_windows))[bounds])
        n_parts = -(-totals // max_windows)
        parts = self.take(np.repeat(bounds[:-1], n_parts))
        offsets = max_windows * concat_ranges(np.zeros_like(n_parts), n_parts)
        n_windows = np.minimum(np.repeat(totals, n_parts) - offsets, max_windows)
        return parts._replace(start=parts.start + offsets, n_windows=n_windows)


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def extract_excerpts(
    data: np.ndarray, bounds: np.ndarray, window_size: int, anchor_size: int
) -> Excerpts:
    """Split the texts in `data`, delimited by `bounds`, into excerpts. Sizes are in bytes."""
    words = sliding_uint64_words(data)
    change_points, anchor_offsets = _find_minimizers(
        words, len(data) - window_size + 1, window_size - anchor_size + 1
    )

    # Exclude windows that would extend past the end of their text.
    ends = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
    edges = np.sort(np.concatenate([change_points, bounds, ends]))
    starts, n_windows = edges[:-1], np.diff(edges)
    starts = starts[n_windows > 0]
    n_windows = n_windows[n_windows > 0]
    text_ids = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts < ends[text_ids]
    text_ids = text_ids[in_bounds]
    starts = starts[in_bounds]
    n_windows = n_windows[in_bounds]

    anchor_offsets = anchor_offsets[np.searchsorted(change_points, starts, "right") - 1]
    hashes = np.full(len(anchor_offsets), anchor_size, np.uint64)
    for offset in [
        *range(0, anchor_size - WORD_BYTES, WORD_BYTES),
        anchor_size - WORD_BYTES,
    ]:
        hashes = (hashes ^ words[anchor_offsets + offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return Excerpts(text_ids, starts, n_windows, hashes.view(np.int64))


def _find_minimizers(
    words: np.ndarray, n_windows: int, n_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the minimizer changes, and its new offset at each."""
    change_points = [np.empty(0, np.int64)]
    anchor_offsets = [np.empty(0, np.int64)]
    previous = -1
    positions = np.arange(_WINDOW_BATCH_SIZE + n_candidates, dtype=np.uint64)
    for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        keys = (
            words[start : min(start + _WINDOW_BATCH_SIZE, n_windows) + n_candidates - 1]
            * _HASH_MULTIPLIER
        )
        keys = keys & ~_POSITION_MASK | positions[: len(keys)]
        covered = 1
        while covered < n_candidates:
            shift = min(covered, n_candidates - covered)
            keys = np.minimum(keys[:-shift], keys[shift:])
            covered = covered + shift
        minimizers = (keys & _POSITION_MASK).view(np.int64) + start
        changed = np.flatnonzero(np.diff(minimizers, prepend=previous) != 0)
        change_points.append(changed + start)
        anchor_offsets.append(minimizers[changed])
        previous = minimizers[-1]
    return np.concatenate(change_points), np.concatenate(anchor_offsets)
