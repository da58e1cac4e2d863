"""Streaming alerts for symbols that start passing the breakout screen."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators import running_screen
from tickerloom.operators.joins import skew_lookup_join
from tickerloom.operators.quote_loads import select_new_bars
from tickerloom.operators.screen import breakout_history, first_breakout_per_run
from tickerloom.operators.watchlist import filter_by_watchlist
from tickerloom.schemas import DAILY_BARS_SCHEMA, PRICE_TYPE
from tickerloom.settings import SYMBOL_BUCKETS
from tickerloom.sinks.table import Table
from tickerloom.sources.symbol_list import read_watchlist
from tickerloom.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    for_each_feed_batch,
    stream_table,
)
from tickerloom.workspace import cached, materialize

_ALERT_KEY = ["symbol", "bar_no"]
_ALERT_DETAILS_EXPR = "struct(trade_date, close_price, ma5, ma63)"
# Each new bar is evaluated against all recent bars, so above this limit a full recompute is cheaper.
_MAX_INCREMENTAL_BARS = 10
# A daily batch supersedes nearly every state row, so the state table is compacted early.
_MAX_LIVE_SUM_BATCHES = 8


def alert_table(spark: SparkSession, location: str) -> Table:
    """Return the table of all alerts raised; `is_standing` becomes false if a late bar retracts one.

    Each upsert contains only the changed rows, so the batch directories also serve as a change feed.
    """
    schema = (
        f"symbol string, bar_no int, trade_date date, close_price {PRICE_TYPE}, "
        "ma5 double, ma63 double, is_standing boolean"
    )
    return stream_table(spark, location, schema, key=_ALERT_KEY)


def alert_on_breakouts(
    spark: SparkSession,
    watchlist: str,
    bars: str,
    output: str,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain an alert for the first bar of each run of breakouts, allowing out-of-order bars.

    A small number of in-order bars is evaluated incrementally from the symbol's running sums. A late
    bar renumbers all later ones, so the bar history is also stored and used to recompute that
    symbol. Otherwise the history is only scanned for deduplication. Returns the active alerts.
    """
    alerts_table = alert_table(spark, output)
    n_buckets = SYMBOL_BUCKETS.of(spark)
    bars_table = stream_table(
        spark,
        f"{output}/bars",
        DAILY_BARS_SCHEMA,
        buckets=n_buckets,
        sort_by=["symbol"],
    )
    state_table = Table(
        spark,
        f"{output}/sums",
        f"{running_screen.STATE_SCHEMA}, through int",
        key=["symbol"],
        buckets=n_buckets,
        compact_after=_MAX_LIVE_SUM_BATCHES,
    )

    def update_alerts(batch_df: DataFrame) -> None:
        with cached(
            filter_by_watchlist(batch_df, read_watchlist(spark, watchlist))
        ) as incoming_df:
            bars_table.append(
                select_new_bars(
                    incoming_df,
                    bars_table.read(symbols_of=incoming_df),
                    ["trade_date", "volume"],
                )
            )
        _process_pending_bars(bars_table, state_table, alerts_table)

    for_each_feed_batch(spark, bars, "daily_bars", update_alerts, output, pace)
    return _read_active_alerts(alerts_table)


def _read_active_alerts(alerts_table: Table) -> DataFrame:
    return alerts_table.read().filter("is_standing").drop("is_standing")


def _process_pending_bars(
    bars_table: Table, state_table: Table, alerts_table: Table
) -> None:
    """Update the alerts for bars not yet reflected in the running sums.

    State is written last, so a restart reprocesses the same bars with the same result.
    """
    last_processed_batch = (
        state_table.read().selectExpr("zeroifnull(max(through))").first()[0]
    )
    pending_df = bars_table.read_traced(after=last_processed_batch)
    affected_df = materialize(
        _get_affected_symbols(state_table.read(symbols_of=pending_df), pending_df)
    )
    incremental_df = affected_df.filter("follows_on")
    recompute_df = affected_df.filter("not follows_on")

    incremental_bars_df = filter_by_watchlist(pending_df, incremental_df)
    breakouts_df = running_screen.latest_breakouts(incremental_df, incremental_bars_df)
    states_df = running_screen.extend(incremental_df, incremental_bars_df)
    if not recompute_df.isEmpty():
        history_df = filter_by_watchlist(
            bars_table.read(symbols_of=recompute_df), recompute_df
        )
        breakouts_df = breakouts_df.unionByName(breakout_history(history_df))
        states_df = states_df.unionByName(running_screen.build_states(history_df))

    unchanged_counts_df = affected_df.selectExpr(
        "symbol", "if(follows_on, zeroifnull(n_bars), 0) as n_settled"
    )
    old_alerts_df, new_alerts_df = (
        skew_lookup_join(df, unchanged_counts_df, ["symbol"], "inner").filter(
            "bar_no > n_settled"
        )
        for df in (
            _read_active_alerts(alerts_table),
            first_breakout_per_run(breakouts_df),
        )
    )
    alerts_table.upsert(_diff_alerts(old_alerts_df, new_alerts_df))
    state_table.upsert(
        states_df.withColumn("through", F.lit(bars_table.batch_numbers()[-1]))
    )


def _get_affected_symbols(states_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Return each pending symbol with its state, if any, and whether it can update incrementally."""
    is_in_order = "n_bars is null or earliest > element_at(recent, -1).trade_date"
    return (
        pending_df.groupBy("symbol")
        .agg(
            F.expr(f"count(*) <= {_MAX_INCREMENTAL_BARS} as are_few"),
            F.expr("min(trade_date) as earliest"),
        )
        .join(states_df, "symbol", "left")
        .selectExpr(*states_df.columns, f"are_few and ({is_in_order}) as follows_on")
    )


def _diff_alerts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return (
        old_df.selectExpr(*_ALERT_KEY, f"{_ALERT_DETAILS_EXPR} as old")
        .join(
            new_df.selectExpr(*_ALERT_KEY, f"{_ALERT_DETAILS_EXPR} as new"),
            _ALERT_KEY,
            "full",
        )
        .filter("old is distinct from new")
        .selectExpr(
            *_ALERT_KEY,
            "inline(array(coalesce(new, old)))",
            "new is not null as is_standing",
        )
    )
