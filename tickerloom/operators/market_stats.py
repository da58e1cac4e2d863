"""Market-wide statistics: breadth, betas and industry returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import price_return
from tickerloom.operators.closes import (
    MIN_RETURNS,
    symbol_date_window,
    daily_closes,
    daily_returns,
)
from tickerloom.operators.ordered import scan_in_order, cumulative_frame
from tickerloom.workspace import materialize


def market_breadth(bars: DataFrame, length: int = 63) -> DataFrame:
    """Count advancing, declining and flat symbols per date, and those above their moving average."""
    window = symbol_date_window()
    daily_counts = (
        daily_closes(bars)
        .withColumns(
            {
                "previous": F.lag("close_price").over(window),
                "leaving": F.lag("close_price", length, 0).over(window),
                "day_no": F.row_number().over(window),
            }
        )
        .withColumn(
            "recent",
            F.sum(F.expr("close_price - leaving")).over(cumulative_frame(window)),
        )
        .groupBy("trade_date")
        .agg(
            F.expr("count(*) as n_symbols"),
            F.expr("count_if(close_price > previous) as n_up"),
            F.expr("count_if(close_price < previous) as n_down"),
            F.expr("count_if(close_price = previous) as n_flat"),
            F.expr(
                f"count_if(day_no >= {length} and close_price * {length} > recent)"
            ).alias("n_above_average"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    advance_decline = F.sum(F.expr("n_up - n_down")).over(
        cumulative_frame(Window.orderBy("trade_date"))
    )
    return daily_counts.withColumn("advance_decline", advance_decline)


def market_beta(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute each symbol's volatility, and its beta and correlation to the equal-weight market."""
    returns = daily_returns(bars)
    # Small enough to broadcast: there is only one row per date.
    market_returns = F.broadcast(
        returns.groupBy("trade_date").agg(F.expr("avg(daily_return) as market"))
    )
    # Detect constant series with min/max, since the variance of equal doubles may not be exactly 0.
    return (
        returns.join(market_returns, "trade_date")
        .groupBy("symbol")
        .agg(
            F.expr("count(*) as n_returns"),
            F.expr(
                "if(min(daily_return) < max(daily_return), stddev(daily_return), 0) as own"
            ),
            F.expr("if(min(market) < max(market), stddev(market), 0) as common"),
            F.expr("covar_samp(daily_return, market) as covariance"),
        )
        .filter(f"n_returns >= {min_returns}")
        .selectExpr(
            "symbol",
            "n_returns",
            "own as volatility",
            "try_divide(covariance, common * common) as beta",
            "try_divide(covariance, common * own) as correlation",
        )
    )


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's return between the last closes of consecutive calendar months."""
    window = Window.partitionBy("symbol").orderBy("month_start")
    monthly_return = price_return("close_price", "previous_close")
    return (
        daily_closes(bars)
        .groupBy("symbol", F.trunc("trade_date", "month").alias("month_start"))
        .agg(F.expr("max_by(close_price, trade_date) as close_price"))
        .withColumns(
            {
                "previous_month": F.lag("month_start").over(window),
                "previous_close": F.lag("close_price").over(window),
            }
        )
        .filter("add_months(previous_month, 1) = month_start")
        .select("symbol", "month_start", monthly_return.alias("monthly_return"))
    )


def industry_returns(bars: DataFrame, industries: DataFrame) -> DataFrame:
    """Aggregate monthly returns by industry, given one `industry` per `symbol`.

    The exact median is computed from row numbers, because Spark's built-in median would hold all
    of a large industry's returns in one task's memory.
    """
    keys = ["industry", "month_start"]
    returns = materialize(monthly_returns(bars).join(industries, "symbol"))
    return (
        scan_in_order(returns, keys, ["monthly_return", "symbol"])
        .withColumn("is_middle", F.expr("2L * row_no between n_rows and n_rows + 2"))
        .groupBy(*keys)
        .agg(
            F.expr("count(*) as n_symbols"),
            F.expr("count_if(monthly_return > 0) as n_up"),
            F.expr("avg(monthly_return) as mean_return"),
            F.expr("avg(monthly_return) filter (where is_middle) as median_return"),
        )
    )
