"""Job that removes snapshots loaded under the wrong date from the price store."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import misdated
from tickerloom.operators.joins import skew_lookup_join
from tickerloom.schemas import BAR_COLUMNS, FILE_ARRIVAL_COLUMNS
from tickerloom.sinks.stores import (
    exclude_withdrawn_files,
    price_store,
    withdrawn_files_table,
)
from tickerloom.sources.feeds import read_feed
from tickerloom.sources.quote_snapshots import filter_accepted_quotes, snapshot_lines
from tickerloom.workspace import materialize


def withdraw_misdated(spark: SparkSession, snapshots: str, store: str) -> DataFrame:
    """Withdraw snapshots that duplicate an earlier one under another date, and repair the store.

    Their bars are replaced by the records they had blocked, in a single upsert of only those rows.
    The files are then recorded as withdrawn so that later loads skip them. Returns the 'removed'
    and 'restored' bars. The job is idempotent: a second run returns no rows.
    """
    prices = price_store(spark, store)
    if not prices.exists():
        raise FileNotFoundError(f"no store at {store}")
    files = exclude_withdrawn_files(read_feed(spark, snapshots, "quote_files"), store)
    misdated_files = materialize(misdated.find_misdated_files(files))

    def load_quotes(how: str) -> DataFrame:
        return filter_accepted_quotes(
            snapshot_lines(
                skew_lookup_join(files, misdated_files, FILE_ARRIVAL_COLUMNS, how)
            )
        )

    misdated_quotes = materialize(load_quotes("left_semi"))
    removed = materialize(
        misdated.find_bars_from_quotes(
            misdated_quotes, prices.read(symbols_of=misdated_quotes)
        )
    )
    restored = removed
    if not removed.isEmpty():
        restored = materialize(
            misdated.find_replacement_bars(removed, load_quotes("left_anti"))
        )
        prices.upsert(restored.select(*BAR_COLUMNS, "file_id", "record_no"))
    if not misdated_files.isEmpty():
        withdrawn_files_table(spark, store).append(misdated_files)

    output_cols = (*BAR_COLUMNS, "file_id")
    return removed.selectExpr("'removed' as outcome", *output_cols).union(
        restored.selectExpr("'restored'", *output_cols)
    )
