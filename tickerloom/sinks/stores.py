"""Persistent table definitions, including their schemas and storage layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.operators.joins import skew_lookup_join
from tickerloom.settings import BROKER_BUCKETS, MAX_LIVE_BATCHES, SYMBOL_BUCKETS
from tickerloom.sinks.table import Table
from tickerloom.sources.tables import is_parquet

_RESPONSE_SCHEMA = "board string, trade_date date, response_id bigint, fetched_at timestamp, n_records bigint"
# Symbol lists up to this size are also pushed down to the scan to skip other symbols' row groups.
_MAX_FILTER_SYMBOLS = 100


def price_store(spark: SparkSession, location: str) -> Table:
    """Return the store of daily bars, deduplicated on symbol and OHLC prices.

    `file_id` and `record_no` identify a bar's source record, and `run_id` identifies the run that
    inserted it.
    """
    schema = (
        f"{schemas.DAILY_BARS_SCHEMA}, file_id bigint, record_no int, run_id string"
    )
    key_columns = schemas.BAR_KEY
    num_buckets = SYMBOL_BUCKETS.of(spark)
    return _open_store(
        spark,
        location,
        schema,
        key=key_columns,
        buckets=num_buckets,
        sort_by=schemas.SYMBOL_DATE_KEY,
    )


def dated_price_store(spark: SparkSession, location: str) -> Table:
    """Return the store of traded bars, one per symbol and date, with its latest source record."""
    schema = f"{schemas.DAILY_BARS_SCHEMA}, outcome string, landed_at timestamp, file_id bigint, record_no int"
    key_columns = ("symbol", "trade_date")
    return _open_store(
        spark,
        location,
        schema,
        key=key_columns,
        buckets=SYMBOL_BUCKETS.of(spark),
        sort_by=key_columns,
    )


def broker_store(spark: SparkSession, location: str) -> Table:
    """Return the store of broker records. All rows for a symbol and date come from one report."""
    return _open_store(
        spark,
        location,
        f"{schemas.BROKER_TRADES_SCHEMA}, report_id bigint, record_no int",
        key=("symbol", "trade_date"),
        partition_by=("trade_date",),
        buckets=BROKER_BUCKETS.of(spark),
        sort_by=("symbol",),
    )


def snapshot_archive(spark: SparkSession, location: str) -> Table:
    """Return the date-partitioned JSON Lines archive of one raw quote response per board and date."""
    return _open_store(
        spark,
        location,
        f"{_RESPONSE_SCHEMA}, body string",
        key=("board", "trade_date"),
        partition_by=("trade_date",),
        sort_by=("board",),
        file_format="json",
        options={"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )


def response_log(spark: SparkSession, archive_path: str) -> Table:
    """Return an archive's log of valid responses and their digests, including superseded ones."""
    schema = f"{_RESPONSE_SCHEMA}, body_sha256 string"
    return _open_store(
        spark, f"{archive_path}/responses", schema, sort_by=("trade_date",)
    )


def screen_state_table(
    spark: SparkSession, store_path: str, short_window: int, long_window: int
) -> Table:
    """Return the table of running sums and latest bars per symbol, as of store batch `through`."""
    return Table(
        spark, f"{store_path}/screen/{short_window}-{long_window}", sort_by=("symbol",)
    )


def withdrawn_files_table(spark: SparkSession, store_path: str) -> Table:
    """Return the table of snapshots that were withdrawn from a price store."""
    schema = (
        "file_id bigint, landed_at timestamp, board string, trade_date date, "
        "true_date date, original_id bigint"
    )
    return _open_store(spark, f"{store_path}/withdrawn", schema)


def exclude_withdrawn_files(files_df: DataFrame, store_path: str) -> DataFrame:
    """Filter out snapshot files that were withdrawn from the price store."""
    withdrawn_table = withdrawn_files_table(files_df.sparkSession, store_path)
    if not withdrawn_table.exists():
        return files_df
    withdrawn_keys_df = withdrawn_table.read().select(*schemas.FILE_ARRIVAL_COLUMNS)
    return skew_lookup_join(
        files_df, withdrawn_keys_df, schemas.FILE_ARRIVAL_COLUMNS, "left_anti"
    )


STORE_FACTORIES = {"prices": price_store, "brokers": broker_store}


def read_bars(
    spark: SparkSession, location: str, symbols_of: DataFrame | None = None
) -> DataFrame:
    """Read the bar columns from a price store. See `read_existing_store`."""
    return read_existing_store(price_store(spark, location), symbols_of).select(
        *schemas.BAR_COLUMNS
    )


def read_trades(
    spark: SparkSession, location: str, symbols_of: DataFrame | None = None
) -> DataFrame:
    """Read the trade columns from a broker store. See `read_existing_store`."""
    return read_existing_store(broker_store(spark, location), symbols_of).select(
        *schemas.TRADE_COLUMNS
    )


def read_existing_store(store: Table, symbols_of: DataFrame | None = None) -> DataFrame:
    """Read all columns of a store, which must exist, or of a plain `.parquet` table at its location.

    If `symbols_of` is given, the scan is pruned to data that may contain its symbols. The result
    may still include other symbols.
    """
    if is_parquet(store.location):
        df = store.spark.read.schema(store.schema).parquet(store.location)
    elif store.exists():
        df = store.read(symbols_of)
    else:
        raise FileNotFoundError(f"no store at {store.location}")
    if symbols_of is None:
        return df
    symbols = [
        row.symbol for row in symbols_of.select("symbol").take(_MAX_FILTER_SYMBOLS + 1)
    ]
    return (
        df
        if len(symbols) > _MAX_FILTER_SYMBOLS
        else df.filter(F.col("symbol").isin(symbols))
    )


def _open_store(
    spark: SparkSession, location: str, schema: str, **table_options
) -> Table:
    return Table(
        spark,
        location,
        schema,
        compact_after=MAX_LIVE_BATCHES.of(spark),
        **table_options,
    )
