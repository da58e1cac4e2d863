"""Queries over the broker store."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import brokers, training
from tickerloom.models import unusual_activity
from tickerloom.operators import broker_concentration as concentration
from tickerloom.operators import (
    broker_flows,
    broker_network,
    broker_sketches,
    broker_totals,
)
from tickerloom.sources.tables import read_table, table_path
from tickerloom.streaming import aggregates
from tickerloom.workspace import new_scratch_dir


def _read_broker_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "broker_trades")


def _read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def broker_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trade totals and the running net position per broker and symbol."""
    return broker_flows.broker_positions(_read_broker_trades(spark, data_dir))


def top_brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five net buyers and net sellers per symbol and day."""
    return broker_flows.top_brokers(_read_broker_trades(spark, data_dir))


def broker_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure net buying concentration among top brokers over 1, 5 and 20 trading days."""
    return concentration.broker_concentration(_read_broker_trades(spark, data_dir))


def broker_buying_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive trading days of net buying per broker and symbol."""
    return broker_flows.buying_streaks(_read_broker_trades(spark, data_dir))


def broker_overnight_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each broker's net buying is sold on the next trading day."""
    return broker_flows.overnight_flips(_read_broker_trades(spark, data_dir))


def broker_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current holdings and their average cost per broker and symbol."""
    return broker_flows.cost_basis(_read_broker_trades(spark, data_dir))


def volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded volume by symbol and price."""
    return broker_totals.volume_at_price(_read_broker_trades(spark, data_dir))


def broker_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brokers by traded value within each month."""
    return broker_totals.broker_market_share(_read_broker_trades(spark, data_dir))


def broker_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brokers by mark-to-market profit at the latest closing prices."""
    return broker_totals.broker_profit_ranking(
        _read_broker_trades(spark, data_dir), _read_daily_bars(spark, data_dir)
    )


def broker_volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the broker and price stores to find missing, truncated or duplicated reports."""
    return broker_totals.reconcile_volumes(
        _read_broker_trades(spark, data_dir), _read_daily_bars(spark, data_dir)
    )


def broker_co_buying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broker pairs that are repeatedly top net buyers of the same symbol on the same day."""
    return broker_network.find_co_buying_pairs(_read_broker_trades(spark, data_dir))


def broker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brokers into connected components, linking each to its top co-buying partner."""
    return broker_network.broker_groups(_read_broker_trades(spark, data_dir))


def money_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score symbols and brokers by PageRank over net money flows."""
    return broker_network.money_flow_pagerank(_read_broker_trades(spark, data_dir))


def approx_broker_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and symbol-days traded per broker, by month and overall."""
    output_dir = new_scratch_dir(spark, "reach")
    return brokers.summarize_reach(
        spark, table_path(data_dir, "broker_trades"), output_dir
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trade size quantiles per symbol."""
    return broker_sketches.trade_size_quantiles(_read_broker_trades(spark, data_dir))


def heavy_broker_symbol_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: broker-symbol pairs that account for at least 1 in 10,000 records."""
    return broker_sketches.find_heavy_hitters(_read_broker_trades(spark, data_dir))


def broker_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster brokers into four trading styles."""
    model_dir = new_scratch_dir(spark, "styles")
    return training.cluster_brokers(
        spark, table_path(data_dir, "broker_trades"), model_dir
    )


def unusual_broker_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a broker's volume in a symbol spiked or its direction reversed."""
    return unusual_activity.detect_unusual_activity(
        _read_broker_trades(spark, data_dir), _read_daily_bars(spark, data_dir)
    )


def stream_broker_weekly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trade records and return the final weekly totals per broker."""
    output_dir = new_scratch_dir(spark, "weekly-flows")
    return aggregates.track_weekly_flows(
        spark, table_path(data_dir, "broker_trades"), output_dir
    )
