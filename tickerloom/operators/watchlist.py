"""Watchlist operators. Symbols are matched exactly, without trimming or padding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import first_matching_case
from tickerloom.operators.joins import skew_lookup_join
from tickerloom.operators.ordered import scan_in_order
from tickerloom.operators.screen import BAR_ORDER, STANDARD_RULE, Rule
from tickerloom.schemas import PRICE_COLUMNS


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows whose symbol is on the watchlist. Duplicate entries do not duplicate rows."""
    return skew_lookup_join(
        df, watchlist.select("symbol").distinct(), ["symbol"], "left_semi"
    )


def get_watchlist_history(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Return all bars for the watchlist symbols, numbered chronologically per symbol.

    A symbol listed under several names gets the one that sorts first.
    """
    names = watchlist.groupBy("symbol").agg(F.expr("min(name) as name"))
    named_bars = skew_lookup_join(bars, names, ["symbol"], "inner")
    numbered_bars = scan_in_order(named_bars, ["symbol"], BAR_ORDER, number_as="bar_no")
    return numbered_bars.select(
        "symbol", "bar_no", "name", "trade_date", *PRICE_COLUMNS, "volume"
    )


def compute_watchlist_coverage(
    watchlist: DataFrame, bars: DataFrame, trades: DataFrame, rule: Rule = STANDARD_RULE
) -> DataFrame:
    """Return each watchlist symbol's entry count, price and broker coverage, and readiness.

    A symbol is ready when it has enough bars to be screened with `rule`.
    """
    entry_counts = (
        watchlist.filter("symbol is not null")
        .groupBy("symbol")
        .agg(F.expr("count(*) as n_entries"))
    )
    bar_stats = bars.groupBy("symbol").agg(
        F.expr("count(*) as n_bars"), F.expr("max(trade_date) as last_bar_date")
    )
    broker_stats = trades.groupBy("symbol").agg(
        F.expr("count(distinct trade_date) as n_broker_days"),
        F.expr("max(trade_date) as last_broker_date"),
    )
    readiness = first_matching_case(
        {"no_bars": F.expr("n_bars = 0"), "too_short": F.expr(f"n_bars < {rule.long}")},
        "ready",
    )
    return (
        entry_counts.join(bar_stats, "symbol", "left")
        .join(broker_stats, "symbol", "left")
        .fillna(0, ["n_bars", "n_broker_days"])
        .withColumn("readiness", readiness)
    )
