"""Share splits, which the quote feed does not announce and the store does not adjust for.

A 2-for-1 split halves the close overnight. The screen takes that for a crash, which holds its
long average up for a quarter and can turn the slope of the whole history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import TICKS_PER_UNIT
from tickerloom.operators.candles import is_traded, deduplicate_daily_bars
from tickerloom.operators.closes import symbol_date_window
from tickerloom.operators.screen import evaluate_latest_bars
from tickerloom.schemas import PRICE_TYPE, PRICE_COLUMNS
from tickerloom.workspace import materialize

# New shares for old ones. Their inverses, the reverse splits, are looked for as well.
SPLIT_RATIOS = ((3, 2), (2, 1), (3, 1), (4, 1), (5, 1), (10, 1))

# A split's day may also see an ordinary move of this size. The step may span this many days.
_RATIO_TOLERANCE = "0.1"
_MAX_GAP_DAYS = 14


def _with_splits(bars: DataFrame) -> DataFrame:
    """One traded bar per day, with the `split` that took effect on it, if any."""
    both_ways = [*SPLIT_RATIOS, *(terms[::-1] for terms in SPLIT_RATIOS)]
    matches = " ".join(
        f"when abs(close_price * {new} - previous_close * {old})"
        f" <= previous_close * {old} * {_RATIO_TOLERANCE}"
        f" then struct({new} as new_shares, {old} as old_shares)"
        for new, old in both_ways
    )
    # A mistyped close jumps away and straight back, whereas a split has calm days on both sides.
    # So a step at either end of a history does not count until another bar confirms it.
    is_step = f"""4 * abs(close_price - previous_close) > previous_close
        and datediff(trade_date, previous_date) <= {_MAX_GAP_DAYS}
        and 4 * abs(earlier_close - previous_close) <= previous_close
        and 4 * abs(next_close - close_price) <= close_price"""
    window = symbol_date_window()
    neighbours = {
        "previous_date": F.lag("trade_date").over(window),
        "previous_close": F.lag("close_price").over(window),
        "earlier_close": F.lag("close_price", 2).over(window),
        "next_close": F.lead("close_price").over(window),
    }
    return (
        deduplicate_daily_bars(bars.filter(is_traded()))
        .withColumns(neighbours)
        .withColumn("split", F.expr(f"if({is_step}, case {matches} end, null)"))
    )


def detect_splits(bars: DataFrame) -> DataFrame:
    """The days on which a close stepped by about the ratio of a usual split, and stayed there."""
    return (
        _with_splits(bars)
        .filter("split is not null")
        .select("symbol", "trade_date", "previous_close", "close_price", "split.*")
    )


def adjust_bars_for_splits(bars: DataFrame) -> DataFrame:
    """One traded bar per day, restated in today's shares.

    `share_factor` is how many of today's shares one share of that day has become.
    """
    later = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    later_splits = F.collect_list("split").over(
        later.rowsBetween(Window.unboundedPreceding, -1)
    )

    def product(side: str) -> str:
        return (
            f"aggregate(later_splits.{side}, 1D, (product, n) -> product * n) as {side}"
        )

    def restated(price: str) -> str:
        ticks = (
            f"floor(double({price} * {TICKS_PER_UNIT}) * old_shares / new_shares + 0.5)"
        )
        return f"try_cast({ticks} * {1 / TICKS_PER_UNIT}BD as {PRICE_TYPE}) as {price}"

    return (
        _with_splits(bars)
        .withColumn("later_splits", later_splits)
        .selectExpr("*", product("new_shares"), product("old_shares"))
        .selectExpr(
            "symbol",
            "trade_date",
            *map(restated, PRICE_COLUMNS),
            "floor(volume * new_shares / old_shares + 0.5) as volume",
            "new_shares / old_shares as share_factor",
        )
    )


def compare_raw_and_adjusted_screens(bars: DataFrame) -> DataFrame:
    """The symbols that pass the screen on their stored bars, on their adjusted bars, or on both."""
    stored = evaluate_latest_bars(bars).selectExpr("symbol", "passes as passes_stored")
    adjusted = evaluate_latest_bars(materialize(adjust_bars_for_splits(bars))).select(
        "symbol", "passes"
    )
    return (
        stored.join(adjusted, "symbol", "left")
        .selectExpr("symbol", "passes_stored", "passes is true as passes_adjusted")
        .filter("passes_stored or passes_adjusted")
    )
