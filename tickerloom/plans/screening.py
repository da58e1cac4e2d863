"""Queries for the breakout screen, its diagnostics and its backtests."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import screening, training
from tickerloom.operators import (
    backtest,
    broker_flows,
    fundamentals,
    listings,
    screen,
    splits,
    watchlist,
)
from tickerloom.sources.tables import read_table, table_path
from tickerloom.streaming import alerts
from tickerloom.workspace import new_scratch_dir

# The success model trains on breakouts with outcomes known before this date; testing starts on it.
MODEL_CUTOFF = datetime.date(2024, 1, 1)


def _read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def _watchlist_and_bar_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "watchlist"), table_path(data_dir, "daily_bars")


def breakout_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist symbols whose 5-bar average has just crossed above the 63-bar average."""
    output_path = new_scratch_dir(spark, "hits")
    return screening.screen_watchlist(
        spark, *_watchlist_and_bar_paths(data_dir), output_path
    )


def breakout_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candlestick chart data for each symbol that passes the screen."""
    output_path = new_scratch_dir(spark, "candles")
    return screening.export_candles(
        spark, *_watchlist_and_bar_paths(data_dir), output_path
    )


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist symbol's full price history, with bars numbered chronologically."""
    output_path = new_scratch_dir(spark, "histories")
    return screening.export_histories(
        spark, *_watchlist_and_bar_paths(data_dir), output_path
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the watchlist for duplicates, unknown symbols, short history and missing broker data."""
    table_names = ("watchlist", "daily_bars", "broker_trades")
    return watchlist.compute_watchlist_coverage(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar with its trailing 5-bar and 63-bar moving averages."""
    return screen.moving_averages(_read_daily_bars(spark, data_dir))


def screen_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three screen conditions on each symbol's latest bar."""
    return screen.evaluate_latest_bars(_read_daily_bars(spark, data_dir)).drop(
        "close_price"
    )


def breakout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical bar that passes the screen, across all symbols."""
    return screen.breakout_history(_read_daily_bars(spark, data_dir))


def split_adjusted_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare screen hits on raw bars and on split-adjusted, deduplicated, non-blank bars."""
    watchlist_bars_df = watchlist.filter_by_watchlist(
        _read_daily_bars(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )
    return splits.compare_raw_and_adjusted_screens(watchlist_bars_df)


def listed_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breakouts of shares listed on the breakout date, with point-in-time listing details."""
    listing_history_df = listings.build_history_from_pages(
        read_table(spark, data_dir, "listing_pages")
    )
    return listings.join_listing_as_of(
        screen.breakout_history(_read_daily_bars(spark, data_dir)), listing_history_df
    )


def breakout_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 5-, 20- and 60-bar forward returns between breakouts and all other bars."""
    return backtest.forward_returns(_read_daily_bars(spark, data_dir))


def screen_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal counts and forward returns for 16 pairs of moving average windows."""
    return backtest.parameter_sweep(_read_daily_bars(spark, data_dir))


def breakout_holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each breakout's return, exiting when the short average falls below the long one."""
    return backtest.holding_periods(_read_daily_bars(spark, data_dir))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the screen as a portfolio, comparing daily value to the market and running peak."""
    return backtest.portfolio(_read_daily_bars(spark, data_dir))


def breakouts_with_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich screen hits with the seven financial ratios for their latest full year."""
    bars_df = _read_daily_bars(spark, data_dir)
    watchlist_bars_df = watchlist.filter_by_watchlist(
        bars_df, read_table(spark, data_dir, "watchlist")
    )
    hits_df = screen.hits(screen.evaluate_latest_bars(watchlist_bars_df)).select(
        "symbol", "trade_date", "close_price"
    )
    pages_df = read_table(spark, data_dir, "statement_pages")
    return fundamentals.with_latest_ratios(hits_df, pages_df, bars_df)


def broker_flow_before_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three brokers by net buying in the week before each breakout."""
    breakouts_df = screen.breakout_history(_read_daily_bars(spark, data_dir))
    return broker_flows.top_buyers_before_events(
        breakouts_df, read_table(spark, data_dir, "broker_trades")
    )


def breakout_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out breakout closes higher 20 bars later."""
    store_path = table_path(data_dir, "daily_bars")
    output_path = new_scratch_dir(spark, "success-model")
    return training.train_breakout_model(spark, store_path, MODEL_CUTOFF, output_path)


def stream_breakout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bars and return the final set of breakout alerts."""
    output_path = new_scratch_dir(spark, "alerts")
    return alerts.alert_on_breakouts(
        spark, *_watchlist_and_bar_paths(data_dir), output_path
    )
