"""Data quality checks and gap detection for the price store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.closes import symbol_date_window, daily_closes
from tickerloom.operators.joins import skew_lookup_join
from tickerloom.schemas import BAR_COLUMNS, SYMBOL_DATE_KEY, PRICE_COLUMNS

_MIN_PRICE_SQL = f"least({', '.join(PRICE_COLUMNS)})"
_MAX_PRICE_SQL = f"greatest({', '.join(PRICE_COLUMNS)})"

_QUALITY_CHECKS = {
    "blank": f"{_MIN_PRICE_SQL} <= 0",
    "range": f"{_MIN_PRICE_SQL} > 0 and (high_price < {_MAX_PRICE_SQL} or low_price > {_MIN_PRICE_SQL})",
    "no_volume": "close_price > 0 and volume <= 0",
    "repeated_date": "n_bars > 1",
    "jump": "close_price > 0 and close_price not between limit_down and limit_up",
}


def find_quality_issues(bars: DataFrame) -> DataFrame:
    """Return one row per stored bar and failed check, with the check's name in `flaw`.

    A jump is a move of more than 10% from the previous close.
    """
    previous_close = F.last("highest", ignorenulls=True).over(
        symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the few days with duplicate bars or a price jump are joined back to the bars.
    flagged_days = (
        bars.selectExpr(
            "symbol", "trade_date", "if(close_price > 0, close_price, null) as close"
        )
        .groupBy("symbol", "trade_date")
        .agg(
            F.expr("count(*) as n_bars"),
            F.expr("min(close) as lowest"),
            F.expr("max(close) as highest"),
        )
        .withColumn("previous", previous_close)
        .selectExpr("*", "previous * 0.9 as limit_down", "previous * 1.1 as limit_up")
        .filter("n_bars > 1 or lowest < limit_down or highest > limit_up")
        .drop("lowest", "highest", "previous")
    )
    checks_sql = ", ".join(
        f"if({cond}, '{name}', null)" for name, cond in _QUALITY_CHECKS.items()
    )
    return (
        skew_lookup_join(bars, flagged_days, SYMBOL_DATE_KEY, "left")
        .selectExpr(*BAR_COLUMNS, f"explode(array({checks_sql})) as flaw")
        .filter("flaw is not null")
    )


def find_missing_trading_days(bars: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing between each symbol's consecutive closes.

    A trading day is a date on which any symbol has a bar.
    """
    # One row per date, so both the unpartitioned window and the broadcast stay small.
    date_window = Window.orderBy("trade_date")
    calendar = (
        bars.select("trade_date")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(date_window),
                "day_before": F.lag("trade_date").over(date_window),
                "day_after": F.lead("trade_date").over(date_window),
            }
        )
    )
    symbol_window = symbol_date_window()
    n_missing = F.col("day_no") - F.lag("day_no").over(symbol_window) - 1
    return (
        daily_closes(bars)
        .join(F.broadcast(calendar), "trade_date")
        .select(
            "symbol",
            F.lag("day_after").over(symbol_window).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            n_missing.cast("bigint").alias("n_days"),
        )
        .filter("n_days > 0")
    )
