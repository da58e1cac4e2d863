"""Approximate nearest-neighbour search for symbols with similar recent price charts.

The search uses an inverted file (IVF) index with a sample of the shapes as pivots. Each shape is
assigned to the cell of its nearest pivot and probes the cells of several nearest pivots. Dense
regions get more pivots, which keeps cells balanced. Neighbours in unprobed cells are missed, but
the reported distances are exact.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.closes import daily_closes
from tickerloom.operators.picks import top_n_per_key
from tickerloom.operators.tiles import TILE_ROWS, select_nearest_candidates, map_tiles
from tickerloom.workspace import materialize

_MATCH_SCHEMA = "symbol string, neighbour string, distance double"

# Caps the size of the pivot broadcast: this many shapes of 63 closes take 33 MB.
MAX_PIVOTS = 65_536


def chart_shapes(bars: DataFrame, length: int = 63) -> DataFrame:
    """Return each symbol's last `length` daily closes as a z-score normalized `shape` vector.

    Symbols with too few closes or a constant price are excluded.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    )
    return (
        daily_closes(bars)
        .withColumn("age", recency_rank)
        .filter(f"age <= {length}")
        .groupBy("symbol")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(trade_date, close_price as close))) as days"
            ),
            F.expr("sum(close_price) as total"),
            F.expr("min(close_price) < max(close_price) as moves"),
        )
        .filter(f"size(days) = {length} and moves")
        .withColumn(
            "gaps", F.expr(f"transform(days.close, c -> double(c * {length} - total))")
        )
        .withColumn(
            "unit", F.expr(f"sqrt(aggregate(gaps, 0D, (s, g) -> s + g * g) / {length})")
        )
        .selectExpr("symbol", "transform(gaps, g -> g / unit) as shape")
    )


def find_similar_charts(
    shapes: DataFrame, n: int = 5, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find `n` approximate nearest neighbours of each `symbol`, with their Euclidean `distance`."""
    shapes = materialize(shapes)
    # Ties are broken by ascending symbol, so only a shape's first n + 1 duplicates can be matched.
    fingerprint = F.expr(
        "xxhash64(transform(shape, x -> bigint(rint(x * 1e9)))) as fingerprint"
    )
    candidates = materialize(
        top_n_per_key(
            shapes.select("*", fingerprint), ["fingerprint"], ["symbol"], n + 1
        )
    )
    pivots = _sample_pivots(candidates.filter("place = 1"))
    n_probes = min(pivots.num_rows, max(n + 1, 2 * pivots.num_rows.bit_length()))

    probes = materialize(
        shapes.join(
            candidates.selectExpr("symbol", "true as can_be_found"), "symbol", "left"
        ).withColumn(
            "cells",
            _make_nearest_pivots_fn(shapes, pivots, n_probes)("symbol", "shape"),
        )
    ).selectExpr("* except (cells)", "posexplode(cells) as (nearness, cell)")
    queries = probes.selectExpr(
        "cell",
        "symbol",
        "shape",
        "nearness = 0 and can_be_found is true as is_candidate",
    )
    matches = map_tiles(
        queries, "cell", partial(_find_nearest_neighbors, n=n), _MATCH_SCHEMA, tile_rows
    )
    return top_n_per_key(matches, ["symbol"], ["distance", "neighbour"], n)


def _sample_pivots(distinct_shapes: DataFrame) -> pa.Table:
    n_pivots = min(MAX_PIVOTS, math.isqrt(distinct_shapes.count()))
    sample = distinct_shapes.orderBy(F.xxhash64("symbol"), "symbol").limit(n_pivots)
    return sample.select("symbol", "shape").toArrow()


def _make_nearest_pivots_fn(shapes: DataFrame, pivots: pa.Table, n_probes: int):
    """Build a UDF that maps a symbol and shape to its nearest pivots' indices, nearest first."""
    broadcast_pivots = shapes.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<int>")
    def find_nearest_cells(symbols: pa.Array, vectors: pa.Array) -> pa.Array:
        pivot_matrix = _shapes_to_matrix(broadcast_pivots.value["shape"])
        pivot_indices = (
            pc.index_in(symbols, broadcast_pivots.value["symbol"])
            .fill_null(-1)
            .to_numpy()
        )
        points = _shapes_to_matrix(vectors)
        nearest_chunks = []
        chunk_size = max(1, TILE_ROWS**2 // len(pivot_matrix))
        for start in range(0, len(points), chunk_size):
            # All shapes have the same norm, so the largest dot product gives the smallest distance.
            cost = -points[start : start + chunk_size] @ pivot_matrix.T
            # Pin each pivot to its own cell so that rounding errors cannot leave a cell empty.
            pivot_rows = np.flatnonzero(pivot_indices[start : start + chunk_size] >= 0)
            cost[pivot_rows, pivot_indices[start + pivot_rows]] = -np.inf
            nearest_chunks.append(
                np.argpartition(cost, [0, n_probes - 1], axis=1)[:, :n_probes].copy()
            )
        cell_ids = np.concatenate(nearest_chunks).astype(np.int32).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(cell_ids) + 1, n_probes), cell_ids
        )

    return find_nearest_cells


def _find_nearest_neighbors(
    seekers: pa.Table, candidates: pa.Table, n: int
) -> pa.Table:
    vectors = _shapes_to_matrix(pa.concat_tables([seekers, candidates])["shape"])
    query_vectors = vectors[: seekers.num_rows]
    candidate_vectors = vectors[seekers.num_rows :]
    query_indices, candidate_indices = select_nearest_candidates(
        -query_vectors @ candidate_vectors.T, seekers, candidates, n
    )
    return pa.table(
        {
            "symbol": seekers["symbol"].take(query_indices),
            "neighbour": candidates["symbol"].take(candidate_indices),
            "distance": np.linalg.norm(
                query_vectors[query_indices] - candidate_vectors[candidate_indices],
                axis=1,
            ),
        }
    )


def _shapes_to_matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(shapes).to_numpy().reshape(len(shapes), -1)
