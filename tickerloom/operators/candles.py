"""Deduplicate daily bars and resample them into longer-period candles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.picks import last_per_key
from tickerloom.schemas import SYMBOL_DATE_KEY, PRICE_COLUMNS


def direction() -> Column:
    """Return a candle's `direction`: 'up' if it closed above its open, else 'down'."""
    return F.expr("if(close_price > open_price, 'up', 'down')").alias("direction")


def is_traded() -> Column:
    """Check that all four OHLC prices are positive; missing quotes are stored as zeros."""
    return F.least(*PRICE_COLUMNS) > 0


def deduplicate_daily_bars(bars: DataFrame) -> DataFrame:
    """Keep one bar per symbol and date, preferring the highest close, then open, high and low."""
    order_by = ["close_price", "open_price", "high_price", "low_price"]
    return last_per_key(bars, SYMBOL_DATE_KEY, order_by)


def period_candles(
    bars: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate traded days into one OHLCV candle per symbol and period. Weeks start on Monday."""
    return (
        deduplicate_daily_bars(bars.filter(is_traded()))
        .withColumn("grain", F.explode(F.lit(list(grains))))
        .groupBy(
            "symbol", "grain", F.expr("trunc(trade_date, grain)").alias("period_start")
        )
        .agg(
            F.min_by("open_price", "trade_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "trade_date").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("n_days"),
        )
        .select("*", direction())
    )
