"""Read and write symbol lists: UTF-8 CSV lines of `symbol,name`, with CRLF and no header."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import WATCHLIST_SCHEMA
from tickerloom.sinks.table import Table
from tickerloom.sources.tables import is_parquet, read_parquet

# Standard CSV quoting, preserving leading and trailing whitespace.
_CSV_QUOTE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = _CSV_QUOTE_OPTIONS | {"lineSep": "\r\n"}
# A null sentinel that never occurs in the data distinguishes a quoted empty string from a missing value.
CSV_READ_OPTIONS = _CSV_QUOTE_OPTIONS | {"multiLine": "true", "nullValue": "\0"}


def write_symbol_list(symbols_df: DataFrame, location: str) -> None:
    """Overwrite the symbol list at `location` with the `symbol` and `name` of each row."""
    table = Table(
        symbols_df.sparkSession, location, file_format="csv", options=CSV_WRITE_OPTIONS
    )
    table.replace(symbols_df.select("symbol", "name"))


def read_watchlist(spark: SparkSession, location: str) -> DataFrame:
    """Read a watchlist from `write_symbol_list` output, plain CSV files or a `.parquet` table.

    Both columns are strings, so leading zeros are preserved. CSV files may use LF or CRLF.
    """
    if is_parquet(location):
        return read_parquet(spark, location, "watchlist")
    table = Table(
        spark, location, WATCHLIST_SCHEMA, file_format="csv", options=CSV_READ_OPTIONS
    )
    if table.exists():
        return table.read()
    return spark.read.schema(WATCHLIST_SCHEMA).options(**CSV_READ_OPTIONS).csv(location)
