"""Policy for selecting which of a table's batches to compact."""

from collections.abc import Mapping
from itertools import accumulate

# Minimum ratio of a compacted batch's size to the size of its largest input batch.
_GROWTH_FACTOR = 4


def select_batches_to_compact(batch_sizes: Mapping[int, int]) -> list[int]:
    """Select the batches to compact when a table has too many, given their sizes by batch ID.

    Takes as many of the smallest batches as possible such that none exceeds a quarter of their
    combined size. A row is then rewritten only when its batch grows at least fourfold, keeping
    write amplification logarithmic. Falls back to the two smallest batches if no such set exists.
    """
    ids_by_size = sorted(batch_sizes, key=batch_sizes.get)
    cumulative_sizes = accumulate(batch_sizes[batch_id] for batch_id in ids_by_size)
    eligible_counts = [
        batch_count
        for batch_count, (largest_id, total_size) in enumerate(
            zip(ids_by_size, cumulative_sizes), 1
        )
        if _GROWTH_FACTOR * batch_sizes[largest_id] <= total_size
    ]
    return ids_by_size[: max([2, *eligible_counts])]
