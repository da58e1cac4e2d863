"""Time series of daily closing prices.

Bars are first deduplicated to one close per symbol and date. Each series is then bounded by the
number of calendar days, so windows partitioned by symbol are safe even if the raw bars are skewed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numbers import price_return

# Return statistics need about one quarter of trading days to be meaningful.
MIN_RETURNS = 63


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return the highest positive `close_price` per symbol and date, omitting dates with none."""
    return (
        bars.filter("close_price > 0")
        .groupBy("symbol", "trade_date")
        .agg(F.expr("max(close_price) as close_price"))
    )


def with_previous_close(closes: DataFrame) -> DataFrame:
    """Add `previous_close`, the symbol's preceding daily close, regardless of gaps in the dates."""
    return closes.withColumn(
        "previous_close", F.lag("close_price").over(symbol_date_window())
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute the `daily_return` between consecutive daily closes, dated by the later close."""
    daily_return = price_return("close_price", "previous_close")
    return (
        with_previous_close(daily_closes(bars))
        .filter("previous_close is not null")
        .select("symbol", "trade_date", daily_return.alias("daily_return"))
    )


def return_series(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Collect arrays of epoch `days` and `returns` for each symbol with enough returns."""
    return (
        daily_returns(bars)
        .groupBy("symbol")
        .agg(
            F.expr(
                "collect_list(struct(unix_date(trade_date) as day, daily_return)) as series"
            )
        )
        .filter(f"size(series) >= {min_returns}")
        .selectExpr("symbol", "series.day as days", "series.daily_return as returns")
    )


def return_matrix(series: pa.Table | pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    """Pivot a batch of `return_series` rows onto the sorted `days`, filling gaps with NaN."""
    matrix = np.full((series.num_rows, len(days)), np.nan)
    row_indices = np.repeat(
        np.arange(series.num_rows), pc.list_value_length(series["days"]).to_numpy()
    )
    col_indices = np.searchsorted(days, pc.list_flatten(series["days"]).to_numpy())
    matrix[row_indices, col_indices] = pc.list_flatten(series["returns"]).to_numpy()
    return matrix


def year_to_date_averages(bars: DataFrame) -> DataFrame:
    """Compute the year-to-date mean close for each month from the year's first traded month on.

    `is_traded` indicates whether the month itself has a close.
    """
    return (
        daily_closes(bars)
        .groupBy(
            "symbol",
            F.expr("year(trade_date) as fiscal_year"),
            F.expr("month(trade_date) as own"),
        )
        .agg(F.expr("count(*) as n_days"), F.expr("sum(close_price) as total"))
        .selectExpr("*", "explode(sequence(own, 12)) as month_no")
        .groupBy("symbol", "fiscal_year", "month_no")
        .agg(
            F.expr("sum(n_days) as n_days"),
            F.expr("double(sum(total)) / sum(n_days) as average_close"),
            F.expr("max(own) = month_no as is_traded"),
        )
    )


def average_close(bars: DataFrame) -> DataFrame:
    """Return the year-to-date mean daily close at the end of each month that has a close."""
    return year_to_date_averages(bars).filter("is_traded").drop("is_traded")


def exponential_averages(
    bars: DataFrame, lengths: Sequence[int] = (5, 63)
) -> DataFrame:
    """Compute `ema<length>` over each symbol's full history, seeded with its first close."""

    @F.arrow_udf("array<double>")
    def ema_udf(closes: pa.Array, alphas: pa.Array) -> pa.Array:
        return _compute_ema(closes, alphas[0].as_py())

    closes = F.col("days.close_price").cast("array<double>")
    ema_columns = {
        f"ema{length}": ema_udf(closes, F.lit(2 / (length + 1))) for length in lengths
    }
    return (
        daily_closes(bars)
        .groupBy("symbol")
        .agg(
            F.expr("sort_array(collect_list(struct(trade_date, close_price))) as days")
        )
        .withColumns(ema_columns)
        .select("symbol", F.inline(F.arrays_zip("days", *ema_columns)))
        .select("symbol", "days.*", *ema_columns)
    )


def _compute_ema(series: pa.Array, alpha: float) -> pa.Array:
    """Compute exponential moving averages, vectorizing each step across the batch's symbols."""
    ema = series.flatten().to_numpy().copy()
    offsets = series.offsets.to_numpy() - series.offsets[0].as_py()
    n_days = np.diff(offsets)
    for day in range(1, n_days.max()):
        indices = offsets[:-1][n_days > day] + day
        ema[indices] = ema[indices - 1] + alpha * (ema[indices] - ema[indices - 1])
    return pa.ListArray.from_arrays(offsets, ema)
