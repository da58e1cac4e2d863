"""Quarantine invalid input, with its rejection reason, alongside the target table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.settings import MAX_LIVE_BATCHES
from tickerloom.sinks.table import Table
from tickerloom.sources.feeds import find_invalid_path_pages, read_raw_files
from tickerloom.sources.tables import is_parquet

_QUARANTINE_SCHEMA = (
    "source string, source_id bigint, record_no int, reason string, content binary"
)


def quarantine_table(spark: SparkSession, table_location: str) -> Table:
    """Return the quarantine table for the table at `table_location`.

    `source_id` identifies the file, response, report or page. `record_no` is null when the entire
    document is invalid.
    """
    return Table(
        spark,
        f"{table_location}/quarantine",
        _QUARANTINE_SCHEMA,
        key=("source", "source_id"),
        partition_by=("source",),
        compact_after=MAX_LIVE_BATCHES.of(spark),
    )


def quarantine_invalid_rows(
    df: DataFrame, table_location: str, id_column: str, source: str | None = None
) -> None:
    """Quarantine the `content` of rows with a non-null `reason`, upserting to avoid duplicates.

    If `source` is omitted, it is read from the `source` column. `df` is evaluated twice.
    """
    rejected_df = df.filter("reason is not null")
    if not rejected_df.count():
        return
    record_no = (
        F.col("record_no") if "record_no" in df.columns else F.lit(None).cast("int")
    )
    quarantine_table(df.sparkSession, table_location).upsert(
        rejected_df.select(
            F.col("source") if source is None else F.lit(source).alias("source"),
            F.expr(f"{id_column} as source_id"),
            record_no.alias("record_no"),
            "reason",
            F.expr("binary(content) as content"),
        )
    )


def quarantine_invalid_paths(
    spark: SparkSession, pages_path: str, source: str, table_location: str
) -> None:
    """Quarantine raw 'market' or 'statement' pages whose period cannot be parsed from the path."""
    if not is_parquet(pages_path):
        quarantine_invalid_path_files(
            read_raw_files(spark, pages_path), f"{source}_pages", table_location
        )


def quarantine_invalid_path_files(
    files_df: DataFrame, table_name: str, table_location: str
) -> None:
    """Quarantine raw files of the standard table `table_name` whose paths lack a valid period."""
    invalid_pages_df = find_invalid_path_pages(files_df, table_name)
    if invalid_pages_df is not None:
        rejected_df = invalid_pages_df.withColumn("reason", F.lit("bad_path"))
        quarantine_invalid_rows(
            rejected_df, table_location, "page_id", table_name.removesuffix("_pages")
        )
