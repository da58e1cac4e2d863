"""Queries that ingest the quote feed."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import evening, quotes, screening, withdrawals
from tickerloom.operators import quote_loads
from tickerloom.operators.joins import skew_lookup_join
from tickerloom.schemas import BAR_COLUMNS
from tickerloom.sinks.stores import price_store
from tickerloom.sources import quote_snapshots
from tickerloom.sources.tables import read_table, table_path
from tickerloom.streaming import aggregates, ingest
from tickerloom.workspace import new_scratch_dir


def _create_price_store(spark: SparkSession, data_dir: str) -> str:
    """Create a price store seeded from `daily_bars` and return its path."""
    store = price_store(spark, new_scratch_dir(spark, "prices"))
    store.start_from(table_path(data_dir, "daily_bars"))
    return store.location


def archive_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the quote responses and return the snapshot kept per board and publication date."""
    archive_dir = new_scratch_dir(spark, "archive")
    return quotes.archive_quotes(
        spark, table_path(data_dir, "quote_responses"), archive_dir
    )


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back each archived snapshot and report its record count, size, hash and integrity."""
    archive_dir = new_scratch_dir(spark, "archive")
    quotes.archive_quotes(spark, table_path(data_dir, "quote_responses"), archive_dir)
    return quotes.verify_archive(spark, archive_dir)


def quote_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each quote feed response as archived, replaced or invalid, with the reason."""
    return quote_loads.audit_responses(read_table(spark, data_dir, "quote_responses"))


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed snapshots into typed, dated records and flag the rejected ones."""
    return quote_snapshots.normalize_quotes(read_table(spark, data_dir, "quote_files"))


def load_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed snapshots into the price store and return its contents."""
    snapshots_path = table_path(data_dir, "quote_files")
    return quotes.load_quotes(
        spark, snapshots_path, _create_price_store(spark, data_dir)
    )


def rebuild_prices_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the price store from the quote archive alone, with record-level lineage per bar."""
    archive_dir = new_scratch_dir(spark, "archive")
    store_dir = new_scratch_dir(spark, "prices")
    archived = quotes.archive_quotes(
        spark, table_path(data_dir, "quote_responses"), archive_dir
    )
    quotes.load_quotes(spark, archive_dir, store_dir)
    lineage = archived.selectExpr("response_id as file_id", "board", "file_name")
    rebuilt = skew_lookup_join(
        price_store(spark, store_dir).read(), lineage, ["file_id"], "inner"
    )
    return rebuilt.select(*BAR_COLUMNS, "board", "file_name", "record_no")


def quote_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's skip reason, or its added, duplicate and rejected record counts."""
    files = read_table(spark, data_dir, "quote_files")
    return quote_loads.audit_quote_files(
        files, read_table(spark, data_dir, "daily_bars")
    )


def upsert_bars_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots into the stored bars, keeping one traded bar per symbol and date."""
    return quotes.merge_quotes_by_date(
        spark,
        snapshots=table_path(data_dir, "quote_files"),
        store=new_scratch_dir(spark, "dated-prices"),
        opening_bars=table_path(data_dir, "daily_bars"),
    )


def withdraw_misdated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots, roll back the misdated ones and return the removed and restored bars."""
    snapshots_path = table_path(data_dir, "quote_files")
    store_dir = _create_price_store(spark, data_dir)
    quotes.load_quotes(spark, snapshots_path, store_dir)
    return withdrawals.withdraw_misdated(spark, snapshots_path, store_dir)


def incremental_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the screen from running sums after a load, flagging symbols rebuilt from history."""
    store_dir = _create_price_store(spark, data_dir)
    screening.update_screen(spark, store_dir)
    quotes.load_quotes(spark, table_path(data_dir, "quote_files"), store_dir)
    return screening.update_screen(spark, store_dir)


def daily_close_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-of-day job and report bars added and screen changes per watchlist symbol."""
    return evening.daily_close(
        spark,
        responses=table_path(data_dir, "quote_responses"),
        snapshots=table_path(data_dir, "quote_files"),
        watchlist=table_path(data_dir, "watchlist"),
        archive=new_scratch_dir(spark, "archive"),
        store=_create_price_store(spark, data_dir),
        hits=new_scratch_dir(spark, "hits"),
        run_id="first",
    )


def ingest_quotes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots into the price store and return the newly added bars."""
    snapshots_path = table_path(data_dir, "quote_files")
    stored_bars = ingest.ingest_quotes(
        spark, snapshots_path, _create_price_store(spark, data_dir)
    )
    return stored_bars.filter("file_id is not null")


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots and return the latest traded quote for each symbol."""
    output_dir = new_scratch_dir(spark, "latest-quotes")
    return aggregates.track_latest_quotes(
        spark, table_path(data_dir, "quote_files"), output_dir
    )
