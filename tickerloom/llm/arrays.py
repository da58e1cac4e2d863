"""Column expressions for large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

StepFunction = Callable[[Column, Column], Column]

_MIN_BLOCK_SIZE = 16


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a lambda."""
    return F.transform(F.array(value), func)[0]


def exclusive_scan(values: Column, initial: Column, step: StepFunction) -> Column:
    """Return, for each element, the fold of `step` over the preceding elements from `initial`.

    Spark copies an array on every append, so a fold that collects all n states costs O(n^2).
    Instead, one scan computes the starting state of each block of about cbrt(n) values, and each
    block is then scanned separately. The steps and their order are unchanged. A null array returns
    null.
    """

    def split_into_blocks(items: Column) -> Column:
        block_size = F.cbrt(F.array_size(items)).cast("int") + _MIN_BLOCK_SIZE
        starts = F.sequence(F.lit(1), F.array_size(items) + 1, block_size)
        return F.transform(starts, lambda start: F.slice(items, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        start_states = _sequential_scan(
            blocks, initial, lambda state, block: F.aggregate(block, state, step)
        )
        block_scans = F.zip_with(
            blocks,
            start_states,
            lambda block, state: _sequential_scan(block, state, step),
        )
        return F.flatten(block_scans)

    return let(let(values, split_into_blocks), scan_blocks)


def _sequential_scan(items: Column, initial: Column, step: StepFunction) -> Column:
    def append_state(states: Column, item: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), item)))

    return F.slice(
        F.aggregate(items, F.array(initial), append_state), 1, F.array_size(items)
    )
