"""Read landing-zone input, either raw files or a Parquet table, into a common schema.

A location ending in `.parquet` is read as a table. Any other is a directory of raw files:

    quote_files      [<board>/]trading_YYYY-MM-DD
    broker_reports   YYYY-MM-DD/<symbol>[.<anything>].csv
    listing_pages    <board>/<anything>.html
    market_pages     <board>/<kind>/<year>/<period>[.<anything>].html
    statement_pages  <kind>/<year>/<period>/<symbol>[.<anything>].html

A raw file's arrival time is its modification time, and its ID is a hash of that time and its path.
Spark's file reader skips empty files, so those are listed separately.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.sources.listing import list_files
from tickerloom.sources.tables import (
    is_parquet,
    read_parquet,
    stream_files,
    stream_parquet,
)

_RAW_FILE = "path string, modificationTime timestamp, length bigint, content binary"
_WHOLE_TREE = {"recursiveFileLookup": "true"}

# Per-feed predicates that validate the columns parsed from a page's path.
_WELL_FILED = {
    "market_pages": "report_year is not null",
    "statement_pages": "report_year is not null and period_no is not null",
}


def is_raw_feed(location: str, name: str) -> bool:
    """Return whether the table `name` at `location` is a directory of raw files."""
    return name in _LAYOUTS and not is_parquet(location)


def read_feed(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the feed at `location` with the schema of the standard table `name`."""
    if not is_raw_feed(location, name):
        return read_parquet(spark, location, name)
    return raw_files_to_table(read_raw_files(spark, location), name)


def stream_feed(
    spark: SparkSession, location: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_feed`. Reads the oldest files first and skips empty files."""
    if not is_raw_feed(location, name):
        return stream_parquet(spark, location, name, files_per_batch)
    return raw_files_to_table(stream_raw_files(spark, location, files_per_batch), name)


def stream_raw_files(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_raw_files`. Skips empty files."""
    return stream_files(
        spark, location, "binaryFile", _RAW_FILE, files_per_batch, **_WHOLE_TREE
    )


def with_empty_files(files: DataFrame, empty_files: DataFrame) -> DataFrame:
    """Union the scanned raw `files` with `empty_files`, which needs `path` and `modificationTime`."""
    if empty_files.isEmpty():
        return files
    return files.union(empty_files.selectExpr("path", "modificationTime", "0L", "x''"))


def raw_files_to_table(files: DataFrame, name: str) -> DataFrame:
    """Convert raw files to rows of the standard table `name`, dropping pages with invalid paths."""
    return _apply_feed_layout(files, name).filter(_WELL_FILED.get(name, "true"))


def find_invalid_path_pages(files: DataFrame, name: str) -> DataFrame | None:
    """Return the `page_id` and `content` of raw pages whose path does not match the feed's layout.

    Returns None for feeds without a path predicate, which validate file names during parsing.
    """
    if name not in _WELL_FILED:
        return None
    invalid_pages = _apply_feed_layout(files, name).filter(f"not ({_WELL_FILED[name]})")
    return invalid_pages.select(
        "page_id", F.col(invalid_pages.columns[-1]).alias("content")
    )


def read_raw_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the `path`, `modificationTime`, `length` and `content` of every file, even empty ones."""
    scanned_files = spark.read.load(location, "binaryFile", _RAW_FILE, **_WHOLE_TREE)
    return with_empty_files(
        scanned_files, list_files(spark, location).filter("length = 0")
    )


def _apply_feed_layout(files: DataFrame, name: str) -> DataFrame:
    return _LAYOUTS[name](
        files.selectExpr(
            "xxhash64(path, modificationTime) as id",
            "modificationTime as fetched_at",
            "reverse(split(path, '/')) as parts",
            "content",
        )
    )


def _path_segment(levels_up: int) -> Column:
    """Return a path segment counted from the end: 0 is the file name, 1 its parent, and so on."""
    return F.get("parts", levels_up)


def _file_stem() -> Column:
    return F.substring_index(_path_segment(0), ".", 1)


def _to_quote_files(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("id").alias("file_id"),
        _path_segment(1).alias("board"),
        _path_segment(0).alias("file_name"),
        F.col("fetched_at").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def _to_broker_reports(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("id").alias("report_id"),
        _file_stem().alias("symbol"),
        F.translate(_path_segment(1), "-", "/").alias("report_date"),
        "fetched_at",
        F.col("content").alias("raw_bytes"),
    )


def _to_listing_pages(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("id").alias("page_id"),
        _path_segment(1).alias("board"),
        "fetched_at",
        F.col("content").alias("raw_bytes"),
    )


def _to_market_pages(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("id").alias("page_id"),
        _path_segment(3).alias("board"),
        _path_segment(2).alias("kind"),
        _path_segment(1).try_cast("int").alias("report_year"),
        _file_stem().try_cast("int").alias("period_no"),
        "fetched_at",
        F.col("content").alias("raw_bytes"),
    )


def _to_statement_pages(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("id").alias("page_id"),
        _file_stem().alias("symbol"),
        _path_segment(3).alias("kind"),
        _path_segment(2).try_cast("int").alias("report_year"),
        _path_segment(1).try_cast("int").alias("period_no"),
        "fetched_at",
        F.col("content").cast("string").alias("html"),
    )


_LAYOUTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "quote_files": _to_quote_files,
    "broker_reports": _to_broker_reports,
    "listing_pages": _to_listing_pages,
    "market_pages": _to_market_pages,
    "statement_pages": _to_statement_pages,
}
