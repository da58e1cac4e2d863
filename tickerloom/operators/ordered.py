"""Skew-safe window functions for groups that may be too large for one task.

A window processes each group in a single task, so these operators check group sizes first.
Regular groups use a plain window and one shuffle. A group over `spark.tickerloom.maxGroupRows` is
sorted across the cluster and split into blocks, which run in parallel and give identical results.

The input is read more than once, so materialize it first if it is expensive. Keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.operators.joins import skew_lookup_join
from tickerloom.operators.skew import find_hot_keys
from tickerloom.settings import MAX_GROUP_ROWS
from tickerloom.workspace import materialize

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]

# Blocks are hash-partitioned, so many small ones distribute more evenly than a few large ones.
_BLOCKS_PER_LIMIT = 16


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame from the group's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    number_as: str = "row_no",
    frames: WindowTransform | None = None,
    before: int = 0,
    after: int = 0,
    totals: Mapping[str, Column] | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1 to `n_rows`, then add sliding-window columns and running sums.

    `frames(df, window)` adds columns that depend on at most `before` preceding and `after`
    following rows. `totals` maps output names to expressions to sum cumulatively within each group.
    These may reference the columns from `frames`, and nulls count as 0. Pass the `largest_group`
    size, if known, to skip the count when it is within the limit.
    """
    df = df.drop(number_as, "n_rows")
    keys = list(keys)
    addends = {
        name: F.coalesce(value, F.lit(0)) for name, value in (totals or {}).items()
    }
    max_group_rows = MAX_GROUP_ROWS.of(df.sparkSession)
    if largest_group is not None and largest_group <= max_group_rows:
        regular_df, oversized_df = df, None
    else:
        regular_df, oversized_df = _split_oversized_groups(df, keys)

    window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular_result = regular_df.withColumns(
        {
            number_as: F.row_number().over(window),
            "n_rows": F.count("*").over(unbounded_frame),
        }
    )
    if frames:
        regular_result = frames(regular_result, window)
    if addends:
        regular_result = _with_running_sums(regular_result, window, addends)
    if oversized_df is None:
        return regular_result

    oversized_result = _add_row_numbers_by_range(oversized_df, keys, order, number_as)
    if frames or addends:
        block_size = max(max_group_rows // _BLOCKS_PER_LIMIT, before + after, 2)
        window = Window.partitionBy(*keys, "_block").orderBy(number_as)
        oversized_result = _apply_windows_in_blocks(
            oversized_result, number_as, block_size, window, frames, before, after
        )
        if addends:
            oversized_result = _accumulate_block_sums(
                oversized_result, keys, window, addends
            )
    return regular_result.unionByName(oversized_result.drop("_block"))


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add each row's rank within its group by the non-null `value_col`, as SQL `rank()` does."""
    keys = list(keys)
    order = F.desc(value_col) if descending else F.asc(value_col)
    regular_df, oversized_df = _split_oversized_groups(df, keys)
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(order))
    regular_result = regular_df.withColumn(rank_col, rank.cast("bigint"))
    if oversized_df is None:
        return regular_result

    value_counts = materialize(
        oversized_df.groupBy(*keys, value_col).agg(F.count("*").alias("_tied"))
    )
    ranks = scan_in_order(
        value_counts, keys, [order], totals={"_through": F.col("_tied")}
    )
    ranks = ranks.select(
        *keys, value_col, F.expr("_through - _tied + 1").alias(rank_col)
    )
    return regular_result.unionByName(
        skew_lookup_join(oversized_df, ranks, [*keys, value_col], "inner")
    )


def _split_oversized_groups(
    df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular groups and the rows of oversized groups (None if there are none).

    If the set of hot keys is incomplete, every group is treated as oversized. This is safe because
    block processing is correct for groups of any size.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    return hot_keys.separate(df) if hot_keys.is_complete else (df.limit(0), df)


def _with_running_sums(
    df: DataFrame, window: WindowSpec, addends: Mapping[str, Column]
) -> DataFrame:
    frame = cumulative_frame(window)
    return df.withColumns(
        {name: F.sum(value).over(frame) for name, value in addends.items()}
    )


def _add_row_numbers_by_range(
    df: DataFrame, keys: list[str], order: Sequence[Column | str], number_as: str
) -> DataFrame:
    """Number rows with a distributed sort, offsetting each range partition by the preceding ones."""
    # Range bounds are resampled on each evaluation, so materialize the sort before reading it twice.
    sorted_df = materialize(
        df.orderBy(*keys, *order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*keys)
    offset = F.sum("_size").over(
        cumulative_frame(group_window.orderBy("_range"))
    ) - F.col("_last")
    partition_offsets = (
        sorted_df.groupBy(*keys, "_range")
        .agg(F.expr("count(*) as _size"), F.expr("max(_serial) as _last"))
        .select(
            *keys,
            "_range",
            offset.alias("_shift"),
            F.sum("_size").over(group_window).alias("n_rows"),
        )
    )
    return (
        skew_lookup_join(sorted_df, partition_offsets, [*keys, "_range"], "inner")
        .withColumn(number_as, F.expr("int(_serial + _shift)"))
        .drop("_range", "_serial", "_shift")
    )


def _apply_windows_in_blocks(
    numbered_df: DataFrame,
    row_number_col: str,
    block_size: int,
    window: WindowSpec,
    frames: WindowTransform | None,
    before: int,
    after: int,
) -> DataFrame:
    """Add `_block` and apply `frames` within each block.

    Boundary rows are replicated into the adjacent blocks that need them, then the copies are dropped.
    """

    def block_id_at(offset: int) -> Column:
        return F.expr(
            f"greatest(bigint({row_number_col}) + {offset} - 1, 0) div {block_size}"
        )

    blocks = numbered_df.withColumn(
        "_block", F.explode(F.sequence(block_id_at(-after), block_id_at(before)))
    )
    if frames:
        blocks = frames(blocks, window)
    return blocks.filter(F.col("_block") == block_id_at(0))


def _accumulate_block_sums(
    blocks: DataFrame,
    keys: list[str],
    window: WindowSpec,
    addends: Mapping[str, Column],
) -> DataFrame:
    """Compute running sums within each block and add the totals of the group's preceding blocks."""
    block_frame = cumulative_frame(Window.partitionBy(*keys).orderBy("_block"))
    preceding_sums = F.struct(
        *[(F.sum(name).over(block_frame) - F.col(name)).alias(name) for name in addends]
    )
    block_offsets = (
        blocks.groupBy(*keys, "_block")
        .agg(*[F.sum(value).alias(name) for name, value in addends.items()])
        .select(*keys, "_block", preceding_sums.alias("_carried"))
    )
    local_sums = _with_running_sums(blocks, window, addends)
    running_sums = {
        name: (F.col(name) + F.col("_carried")[name]).cast(
            local_sums.schema[name].dataType
        )
        for name in addends
    }
    # The blocks are already partitioned by the join keys, so only the offsets are shuffled.
    joined = local_sums.join(block_offsets.hint("shuffle_hash"), [*keys, "_block"])
    return joined.withColumns(running_sums).drop("_carried")
