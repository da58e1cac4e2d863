"""Find each symbol's closest peers on its board by the exact correlation of daily returns."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.closes import MIN_RETURNS, return_matrix, return_series
from tickerloom.operators.picks import top_n_per_key
from tickerloom.operators.tiles import TILE_ROWS, select_nearest_candidates, map_tiles
from tickerloom.workspace import materialize

_MATCH_SCHEMA = (
    "board string, symbol string, peer string, n_days bigint, correlation double"
)

# Below this fraction of the sum of squares, the sum of squared deviations is unreliable due to
# catastrophic cancellation.
_MIN_RELIABLE_SPREAD = 1e-4


def find_correlated_peers(
    members: DataFrame,
    bars: DataFrame,
    n: int = 3,
    min_days: int = MIN_RETURNS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the `n` most correlated peers for each `board` and `symbol` in `members`.

    Two symbols are compared on the dates where both have a return. They need at least `min_days`
    such dates, and neither series may be constant over them.
    """
    series = materialize(
        members.select("board", "symbol")
        .distinct()
        .join(return_series(bars, min_days), "symbol")
        .withColumn("is_candidate", F.lit(True))
    )
    match_fn = partial(_find_top_correlated, n=n, min_days=min_days)
    matches = map_tiles(series, "board", match_fn, _MATCH_SCHEMA, tile_rows)
    return top_n_per_key(
        matches, ["board", "symbol"], [F.desc("correlation"), "peer"], n
    ).select("board", "symbol", "place", "peer", "n_days", "correlation")


def _find_top_correlated(
    seekers: pa.Table, candidates: pa.Table, n: int, min_days: int
) -> pa.Table:
    days = np.unique(
        pc.list_flatten(pa.concat_tables([seekers, candidates])["days"]).to_numpy()
    )
    n_days, correlation = _pairwise_correlation(
        return_matrix(seekers, days), return_matrix(candidates, days), min_days
    )
    row_idx, col_idx = select_nearest_candidates(
        np.nan_to_num(-correlation, nan=np.inf), seekers, candidates, n
    )
    return pa.table(
        {
            "board": seekers["board"].take(row_idx),
            "symbol": seekers["symbol"].take(row_idx),
            "peer": candidates["symbol"].take(col_idx),
            "n_days": n_days[row_idx, col_idx].astype(np.int64),
            "correlation": correlation[row_idx, col_idx],
        }
    )


def _pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count and Pearson correlation for each pair of left and right rows.

    The correlation is NaN if the overlap is under `min_days` or either row is constant over it.
    """
    (x, mask_x), (y, mask_y) = _center_on_median(left), _center_on_median(right)
    n_days = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sq_dev_y = sum_sq_y - sum_y**2 / n_days
        correlation = (x @ y.T - sum_x * sum_y / n_days) / np.sqrt(sq_dev_x * sq_dev_y)

    is_comparable = (n_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    correlation[~is_comparable] = np.nan
    is_unstable = (sq_dev_x < _MIN_RELIABLE_SPREAD * sum_sq_x) | (
        sq_dev_y < _MIN_RELIABLE_SPREAD * sum_sq_y
    )
    for i, j in np.argwhere(is_comparable & is_unstable):
        pair = np.stack([left[i], right[j]])[:, mask_x[i] * mask_y[j] > 0]
        correlation[i, j] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return n_days, np.clip(correlation, -1, 1)


def _center_on_median(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the median-centered rows and a 0/1 presence mask; both are 0 for missing values.

    Unlike the mean, subtracting the median turns a constant row into exact zeros.
    """
    is_present = ~np.isnan(returns)
    medians = np.array([np.median(row[mask]) for row, mask in zip(returns, is_present)])
    return np.where(
        is_present, returns - medians.reshape(-1, 1), 0.0
    ), is_present.astype(float)
