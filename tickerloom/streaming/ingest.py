"""Streaming versions of the quote and broker report loaders.

Deduplication has no time bound, so a watermark would change the result and a state store would
grow indefinitely. The target table serves as the state, which also makes batch replays idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.brokers import add_reports
from tickerloom.jobs.quotes import add_snapshots
from tickerloom.operators.quote_loads import ARRIVAL_ORDER
from tickerloom.schemas import BAR_COLUMNS
from tickerloom.sinks.stores import broker_store, price_store
from tickerloom.sources.symbol_list import read_watchlist
from tickerloom.streaming.runner import CATCH_UP, TriggerConfig, for_each_feed_batch


def ingest_quotes(
    spark: SparkSession, snapshots: str, store: str, pace: TriggerConfig = CATCH_UP
) -> DataFrame:
    """Ingest quote snapshots as they arrive, keeping the first arrival among duplicate prices.

    Returns the full contents of the store.
    """
    prices_table = price_store(spark, store)
    load_batch = partial(add_snapshots, prices=prices_table, order=ARRIVAL_ORDER)
    for_each_feed_batch(spark, snapshots, "quote_files", load_batch, store, pace)
    return prices_table.read().select(*BAR_COLUMNS, "file_id")


def ingest_reports(
    spark: SparkSession,
    watchlist: str,
    reports: str,
    store: str,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Ingest broker reports for watchlist symbols as they arrive, deduplicated by symbol and date.

    Returns the full contents of the store.
    """
    trades_table = broker_store(spark, store)

    def load_batch(batch_df: DataFrame) -> None:
        add_reports(batch_df, read_watchlist(spark, watchlist), trades_table)

    for_each_feed_batch(spark, reports, "broker_reports", load_batch, store, pace)
    return trades_table.read()
