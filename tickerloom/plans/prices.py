"""Queries over the price store."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import training
from tickerloom.operators import (
    bar_audits,
    candles,
    charts,
    closes,
    listings,
    market_stats,
    peers,
    splits,
)
from tickerloom.sources.tables import read_table, table_path
from tickerloom.workspace import new_scratch_dir


def _read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's year-to-date average close at every month end."""
    return closes.average_close(_read_daily_bars(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-day and 63-day exponential moving averages of the daily close."""
    return closes.exponential_averages(_read_daily_bars(spark, data_dir))


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly and monthly candles."""
    return candles.period_candles(_read_daily_bars(spark, data_dir))


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored bars that would distort the screen, labeled by data quality issue."""
    return bar_audits.find_quality_issues(_read_daily_bars(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing trading days to backfill for each symbol."""
    return bar_audits.find_missing_trading_days(_read_daily_bars(spark, data_dir))


def likely_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely stock splits and reverse splits from step changes in the closing price."""
    return splits.detect_splits(_read_daily_bars(spark, data_dir))


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one traded bar per symbol and day, with split-adjusted prices and volume."""
    return splits.adjust_bars_for_splits(_read_daily_bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of advancing and declining symbols, and the advance-decline line."""
    return market_stats.market_breadth(_read_daily_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility, beta and correlation with the market."""
    return market_stats.market_beta(_read_daily_bars(spark, data_dir))


def industry_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median monthly return of each industry's common shares."""
    history = listings.build_history_from_pages(
        read_table(spark, data_dir, "listing_pages")
    )
    return market_stats.industry_returns(
        _read_daily_bars(spark, data_dir), listings.latest_industries(history)
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's three most correlated peers on the same board."""
    pages = read_table(spark, data_dir, "listing_pages")
    listed_symbols = listings.current_symbols(listings.parse_listed_shares(pages))
    return peers.find_correlated_peers(
        listed_symbols, _read_daily_bars(spark, data_dir)
    )


def similar_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five nearest neighbors by the shape of its last 63 closes."""
    return charts.find_similar_charts(
        charts.chart_shapes(_read_daily_bars(spark, data_dir))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's exposure to the top three common factors of daily returns."""
    output_dir = new_scratch_dir(spark, "factors")
    return training.learn_return_factors(
        spark, table_path(data_dir, "daily_bars"), output_dir
    )
