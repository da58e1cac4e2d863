"""Column-wise construction of the Burrows-Wheeler transform and LCP array of a string collection.

Implements the algorithm of Bauer, Cox and Rosone (2013) with its extension to the LCP array (Cox,
Garofalo, Rosone and Sciortino, 2016). Suffixes are never compared directly. Each step takes one more
symbol from the end of every string, locates the extended suffix using that symbol's rank in the
partial BWT, and merges the new entries into both arrays in one sequential pass.

The BWT is stored as a sorted array of entries, each packing a symbol (high bits) and its row (low
bits). A rank query is then a binary search, and adjacent entries are the nearest rows with the same
symbol.

The cost is proportional to total size times string length, so it suits many short strings.
"""

from typing import NamedTuple

import numpy as np


class CollectionIndex(NamedTuple):
    """Suffix array, BWT and LCP array of all non-empty suffixes, with ties broken by string order.

    `suffixes` is each suffix's offset in the data, `bwt` is the preceding symbol (-1 at the start
    of a string), and `lcp` is the length of the longest common prefix with the previous suffix.
    """

    suffixes: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray


def build_index(data: np.ndarray, bounds: np.ndarray) -> CollectionIndex:
    """Index the strings in `data`, delimited by `bounds`. Symbols must be non-negative integers."""
    lengths = np.diff(bounds)
    builder = _BwtBuilder(lengths, int(data.max()))
    # Row of the longest suffix inserted so far for each string. Strings are left-aligned, so short
    # strings are inserted late and the arrays stay small for as long as possible.
    rows = np.arange(len(lengths))
    for column in reversed(range(lengths.max())):
        active = np.flatnonzero(lengths > column)
        rows[active] = builder.extend(rows[active], data[bounds[active] + column])
    return builder.finish(bounds, rows)


class _BwtBuilder:
    """Incremental builder of the BWT and LCP array. The first rows hold the empty suffixes."""

    def __init__(self, lengths: np.ndarray, max_symbol: int) -> None:
        self._n_strings = len(lengths)
        self._row_bits = int(len(lengths) + lengths.sum()).bit_length()
        self._row_mask = (1 << self._row_bits) - 1
        entry_bits = self._row_bits + max_symbol.bit_length()
        self._entries = np.empty(0, np.int32 if entry_bits < 32 else np.int64)
        # One extra element serves as a zero sentinel after the last row.
        self._lcp = np.zeros(len(lengths) + 1, np.min_scalar_type(lengths.max()))

    def extend(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Prepend `symbols` to the suffixes at `rows`, insert the results and return their rows."""
        new_entries = (symbols.astype(np.int64) << self._row_bits | rows).astype(
            self._entries.dtype
        )
        order = np.argsort(new_entries)
        insertion_points = np.searchsorted(self._entries, new_entries[order])
        ranks = insertion_points + np.arange(len(new_entries))
        positions = ranks + self._n_strings

        is_old = np.ones(len(self._lcp) + len(new_entries), bool)
        is_old[positions] = False
        entries = _merge_arrays(
            self._entries, is_old[self._n_strings : -1], ranks, new_entries[order]
        )
        prev_lcp, next_lcp = (
            self._common_prefix(entries, ranks + offset) for offset in (0, 1)
        )
        self._lcp = _merge_arrays(self._lcp, is_old, positions, prev_lcp)
        self._lcp[positions + 1] = next_lcp

        # Shift each existing row by the number of rows inserted before it.
        gaps = np.diff(
            np.concatenate([[-self._n_strings], insertion_points, [len(self._entries)]])
        )
        shifts = np.arange(len(gaps), dtype=entries.dtype).repeat(gaps)
        self._entries = entries + shifts.take(entries & self._row_mask)
        new_rows = np.empty_like(positions)
        new_rows[order] = positions
        return new_rows

    def _common_prefix(self, entries: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the LCP of each suffix formed from the entries at `ranks` with its predecessor.

        If the symbols match, this is one plus the minimum LCP between the two entries' rows.
        """
        previous, current = (
            entries.take(ranks - offset, mode="clip") for offset in (1, 0)
        )
        matching = np.flatnonzero(
            (previous < current) & (previous ^ current <= self._row_mask)
        )
        # Sort by descending row so that `reduceat` does not scan the gaps between ranges.
        matching = matching[np.argsort(previous[matching] & self._row_mask)[::-1]]
        edges = (
            np.array([previous[matching], current[matching]]).ravel("F")
            & self._row_mask
        ) + 1
        lcp = np.zeros(len(ranks), self._lcp.dtype)
        lcp[matching] = np.minimum.reduceat(self._lcp, edges)[::2] + 1
        return lcp

    def finish(self, bounds: np.ndarray, rows: np.ndarray) -> CollectionIndex:
        """Build the index, locating suffixes by walking each string from its full-length suffix."""
        next_rows = self._entries & self._row_mask
        lengths = np.diff(bounds)
        suffixes = np.empty(len(next_rows), np.int64)
        for column in range(lengths.max()):
            active = np.flatnonzero(lengths > column)
            ranks = rows[active] - self._n_strings
            suffixes[ranks], rows[active] = bounds[active] + column, next_rows[ranks]
        bwt = np.full(len(self._lcp) - 1, -1)
        bwt[next_rows] = self._entries >> self._row_bits
        return CollectionIndex(
            suffixes, bwt[self._n_strings :], self._lcp[self._n_strings : -1]
        )


def _merge_arrays(
    old: np.ndarray, is_old: np.ndarray, positions: np.ndarray, new: np.ndarray
) -> np.ndarray:
    merged = np.empty(len(is_old), old.dtype)
    merged[is_old], merged[positions] = old, new
    return merged
