"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all `strings` in a row, and the n + 1 positions that bound them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with at most `size` bytes of `column`, or else with one row."""
    for batch in batches:
        _, bounds = flatten_bytes(batch[column])
        start = 0
        while start < len(batch):
            stop = max(
                start + 1, np.searchsorted(bounds, bounds[start] + size, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, followed by the number of rows."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by numeric `keys`, in batches that cut no group, with the groups' bounds."""
    unfinished = None
    for batch in filter(len, batches):
        if unfinished is not None:
            batch = pa.concat_batches([unfinished, batch])
        bounds = find_run_bounds(*(batch[key].to_numpy() for key in keys))[:-1]
        if bounds[-1]:
            yield batch.slice(0, bounds[-1]), bounds
        unfinished = batch.slice(bounds[-1])
    if unfinished is not None:
        yield unfinished, np.array([0, len(unfinished)])
