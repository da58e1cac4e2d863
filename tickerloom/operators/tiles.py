"""Top-N matching within groups, without materializing all pairs in a group.

Each group is split into tiles of bounded size. A tile is scored with one matrix multiplication
and emits only the top matches for each row.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import skew_lookup_join

TILE_ROWS = 1024


def map_tiles(
    df: DataFrame,
    group_col: str,
    match_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Call `match_fn(queries, candidates)` per tile, covering each pair within a group once.

    Every row of `df` is a query; rows with `is_candidate` set are also candidates. Each side is
    limited to roughly `tile_rows` rows, and candidates are sorted by `symbol`. `df` is read twice.
    """
    tile_counts = df.groupBy(group_col).agg(
        F.expr(f"ceil(count(*) / {tile_rows}) as _down"),
        F.expr(f"greatest(ceil(count_if(is_candidate) / {tile_rows}), 1) as _across"),
    )
    tiles_expr = """concat(
        transform(sequence(0, _across - 1),
                  j -> struct(true as _seeks, pmod(xxhash64(symbol), _down) as _i, j as _j)),
        if(is_candidate, transform(sequence(0, _down - 1),
                  i -> struct(false as _seeks, i as _i, pmod(xxhash64(symbol), _across) as _j)),
           array()))"""

    def match_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["_seeks"]
        return match_fn(
            tile.filter(is_query), tile.filter(pc.invert(is_query)).sort_by("symbol")
        )

    # Repartition explicitly: if the input is already partitioned by group, all of a group's tiles
    # would otherwise run in one task.
    return (
        skew_lookup_join(df, tile_counts, [group_col], "inner")
        .selectExpr("* except (is_candidate, _down, _across)", f"inline({tiles_expr})")
        .repartition(group_col, "_i", "_j")
        .groupBy(group_col, "_i", "_j")
        .applyInArrow(match_tile, schema)
    )


def select_nearest_candidates(
    cost: np.ndarray, queries: pa.Table, candidates: pa.Table, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each query's `n` lowest finite costs.

    Self-matches are excluded and ties go to the earlier candidate. `cost` is modified in place.
    """
    if cost.size == 0:
        return np.empty(0, int), np.empty(0, int)
    rows = np.arange(len(cost))
    self_idx = (
        pc.index_in(queries["symbol"], candidates["symbol"]).fill_null(-1).to_numpy()
    )
    cost[rows[self_idx >= 0], self_idx[self_idx >= 0]] = np.inf
    selected_rows, selected_columns = [], []
    for _ in range(n):
        columns = cost.argmin(axis=1)
        has_match = np.isfinite(cost[rows, columns])
        selected_rows.append(rows[has_match])
        selected_columns.append(columns[has_match])
        cost[rows, columns] = np.inf
    return np.concatenate(selected_rows), np.concatenate(selected_columns)
