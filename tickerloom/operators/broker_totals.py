"""Broker trade aggregates: rankings, volume by price, and reconciliation against daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import date_sql
from tickerloom.functions.numbers import safe_divide
from tickerloom.operators.candles import deduplicate_daily_bars
from tickerloom.operators.joins import skew_lookup_join
from tickerloom.operators.ordered import scan_in_order, with_rank
from tickerloom.schemas import SYMBOL_DATE_KEY
from tickerloom.workspace import materialize


def broker_market_share(trades: DataFrame) -> DataFrame:
    """Rank brokers by traded value in each calendar month. Ties share the same `place`."""
    broker_totals = materialize(
        trades.groupBy(
            F.trunc("trade_date", "month").alias("month_start"), "broker"
        ).agg(
            F.expr("sum(price * (buy + sell)) as turnover"),
            F.expr("count(*) as n_records"),
            F.expr("count(distinct symbol) as n_symbols"),
        )
    )
    # Safe to broadcast: one row per month.
    monthly_totals = F.broadcast(
        broker_totals.groupBy("month_start").agg(F.expr("sum(turnover) as total"))
    )
    return (
        with_rank(broker_totals, ["month_start"], "turnover", "place", descending=True)
        .join(monthly_totals, "month_start")
        .select(
            *broker_totals.columns,
            safe_divide("turnover", "total").alias("market_share"),
            F.col("place").cast("int"),
        )
    )


def broker_profit_ranking(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Rank brokers by profit, marking open positions to market at each symbol's latest close."""
    latest_closes = (
        bars.filter("close_price > 0")
        .groupBy("symbol")
        .agg(F.expr("max(struct(trade_date, close_price)).close_price as mark"))
    )
    broker_profits = materialize(
        trades.groupBy("symbol", "broker")
        .agg(
            F.expr("sum(buy - sell) as net"),
            F.expr("sum(price * (buy - sell)) as paid"),
        )
        .join(latest_closes, "symbol")
        .withColumn("profit", F.expr("mark * net - paid"))
        .groupBy("broker")
        .agg(
            F.expr("count(*) as n_symbols"),
            F.expr("count_if(profit > 0) as n_winning"),
            F.expr("sum(profit) as profit"),
            F.expr("min(struct(-profit, symbol)).symbol as best_symbol"),
        )
        .withColumn("league", F.lit("all"))
    )
    ranked = with_rank(broker_profits, ["league"], "profit", "place", descending=True)
    return ranked.selectExpr("* except (league, place)", "int(place) as place")


def volume_at_price(trades: DataFrame) -> DataFrame:
    """Compute buy volume and its cumulative share by symbol and price, flagging the peak level."""
    price_levels = materialize(
        trades.filter("buy > 0")
        .groupBy("symbol", "price")
        .agg(
            F.expr("sum(buy) as volume"), F.expr("count(distinct broker) as n_brokers")
        )
    )
    symbol_totals = price_levels.groupBy("symbol").agg(
        F.expr("sum(volume) as total"),
        F.expr("min(struct(-volume, price)).price as peak"),
    )
    running_totals = scan_in_order(
        price_levels, ["symbol"], ["price"], totals={"up_to_here": F.col("volume")}
    )
    return skew_lookup_join(
        running_totals, symbol_totals, ["symbol"], "inner"
    ).selectExpr(
        *price_levels.columns,
        "up_to_here / total as cumulative_share",
        "price = peak as is_peak",
    )


def reconcile_volumes(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Reconcile broker trades with bars by symbol and date, within the date range of `trades`."""
    min_date, max_date = map(
        date_sql, trades.selectExpr("min(trade_date)", "max(trade_date)").first()
    )
    daily_bars = deduplicate_daily_bars(
        bars.filter(f"trade_date between {min_date} and {max_date} and close_price > 0")
    ).selectExpr(*SYMBOL_DATE_KEY, "low_price", "high_price", "volume as bar_volume")
    price_levels = trades.groupBy(*SYMBOL_DATE_KEY, "price").agg(
        F.expr("count(*) as n_records"),
        F.expr("sum(buy) as buy"),
        F.expr("sum(sell) as sell"),
    )
    out_of_range_sql = (
        "if(price < low_price or price > high_price, n_records, 0) as n_outside"
    )
    reported_volumes = price_levels.join(
        daily_bars, SYMBOL_DATE_KEY, "left"
    ).selectExpr(*SYMBOL_DATE_KEY, "buy", "sell", out_of_range_sql)
    outcome_sql = """case when buy is null then 'no_report'
                      when bar_volume is null then 'no_bar'
                      when buy <> sell then 'unbalanced'
                      when buy <> bar_volume then 'volume_differs' else 'ok' end"""
    # Use a union instead of a full outer join, whose skewed partitions Spark cannot split.
    return (
        reported_volumes.unionByName(daily_bars, allowMissingColumns=True)
        .groupBy(*SYMBOL_DATE_KEY)
        .agg(
            F.expr("sum(buy) as buy"),
            F.expr("sum(sell) as sell"),
            F.expr("max(bar_volume) as bar_volume"),
            F.expr("coalesce(sum(n_outside), 0) as n_outside"),
        )
        .withColumn("outcome", F.expr(outcome_sql))
    )
