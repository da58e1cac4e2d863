"""Jobs that screen the watchlist and export price data for charts and spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import running_screen, screen
from tickerloom.operators.screen import STANDARD_RULE, Rule
from tickerloom.operators.watchlist import filter_by_watchlist, get_watchlist_history
from tickerloom.sinks.stores import price_store, read_bars, screen_state_table
from tickerloom.sinks.table import Table, overwrite_table
from tickerloom.sources.symbol_list import read_watchlist
from tickerloom.sources.tables import is_parquet
from tickerloom.workspace import materialize

# Sorting by this key lets single-symbol reads skip data using Parquet statistics.
_SYMBOL_BAR_KEY = ("symbol", "bar_no")


def screen_watchlist(
    spark: SparkSession,
    watchlist: str,
    store: str,
    output: str,
    short: int = STANDARD_RULE.short,
    long: int = STANDARD_RULE.long,
) -> DataFrame:
    """Write the watchlist symbols whose short moving average just crossed above the long one."""
    return overwrite_table(
        _find_hits(read_watchlist(spark, watchlist), store, Rule(short, long)), output
    )


def update_screen(
    spark: SparkSession,
    store: str,
    short: int = STANDARD_RULE.short,
    long: int = STANDARD_RULE.long,
) -> DataFrame:
    """Incrementally update the screen's running sums from a price store and evaluate every symbol.

    The first call reads all price histories. Later calls read only new batches, plus the history
    of any symbol with a deep backfill or a revised bar. `outcome` describes the effect of the
    latest update on each symbol. Once the sums exist, the other screening jobs reuse them.
    """
    rule = Rule(short, long)
    prices = price_store(spark, store)
    if not prices.exists():
        raise FileNotFoundError(f"no store at {store}")
    state_table = screen_state_table(spark, store, short, long)
    if (
        last_processed_batch := _get_last_processed_batch(state_table)
    ) < prices.batch_numbers()[-1]:
        state_table.replace(
            _compute_current_states(prices, state_table, last_processed_batch, rule)
        )
    return running_screen.evaluate_states(state_table.read(), rule).selectExpr(
        "* except (outcome)", "outcome"
    )


def export_candles(
    spark: SparkSession, watchlist: str, store: str, output: str
) -> DataFrame:
    """Screen the watchlist and write the candlestick series for every hit."""
    hits_df = _find_hits(read_watchlist(spark, watchlist), store, STANDARD_RULE)
    bars_df = _read_watchlist_bars(materialize(hits_df.select("symbol")), store)
    return overwrite_table(screen.candle_series(bars_df), output, _SYMBOL_BAR_KEY)


def export_histories(
    spark: SparkSession, watchlist: str, store: str, output: str
) -> DataFrame:
    """Write the full price history of every watchlist symbol in chronological order."""
    watchlist_df = read_watchlist(spark, watchlist)
    histories_df = get_watchlist_history(
        watchlist_df, read_bars(spark, store, symbols_of=watchlist_df)
    )
    return overwrite_table(histories_df, output, _SYMBOL_BAR_KEY)


def _find_hits(watchlist_df: DataFrame, store: str, rule: Rule) -> DataFrame:
    state_table = screen_state_table(
        watchlist_df.sparkSession, store, rule.short, rule.long
    )
    if is_parquet(store) or not (
        last_processed_batch := _get_last_processed_batch(state_table)
    ):
        return screen.hits(
            screen.evaluate_latest_bars(_read_watchlist_bars(watchlist_df, store), rule)
        )
    states_df = _compute_current_states(
        price_store(state_table.spark, store),
        state_table,
        last_processed_batch,
        rule,
        watchlist_df,
    )
    return screen.hits(running_screen.evaluate_states(states_df, rule)).drop("outcome")


def _get_last_processed_batch(state_table: Table) -> int:
    """Return the last price store batch number included in the saved states, or 0 if none."""
    row = state_table.read().select("through").first() if state_table.exists() else None
    return row.through if row else 0


def _compute_current_states(
    prices: Table,
    state_table: Table,
    last_processed_batch: int,
    rule: Rule,
    watchlist_df: DataFrame | None = None,
) -> DataFrame:
    """Compute states as of the store's latest batch, for all symbols or those in `watchlist_df`."""
    latest_batch = prices.batch_numbers()[-1]

    def read_symbol_bars(symbols: DataFrame | None, after: int = 0) -> DataFrame:
        # Defer batches written concurrently by a running stream to the next update.
        bars_df = prices.read_traced(symbols, after).filter(
            f"origin_no <= {latest_batch}"
        )
        return bars_df if symbols is None else filter_by_watchlist(bars_df, symbols)

    if last_processed_batch:
        previous_states_df = (
            state_table.read()
            if watchlist_df is None
            else filter_by_watchlist(state_table.read(), watchlist_df)
        )
        changes_df = read_symbol_bars(watchlist_df, last_processed_batch).selectExpr(
            "*", "origin_mode <> 'append' as is_revision"
        )
        states_df = running_screen.update_states(
            previous_states_df, changes_df, read_symbol_bars, rule
        )
    else:
        states_df = running_screen.build_states(read_symbol_bars(watchlist_df), rule)
    return states_df.selectExpr("*", f"{latest_batch} as through")


def _read_watchlist_bars(watchlist_df: DataFrame, store: str) -> DataFrame:
    return filter_by_watchlist(
        read_bars(watchlist_df.sparkSession, store, symbols_of=watchlist_df),
        watchlist_df,
    )
