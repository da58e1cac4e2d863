"""Jobs that derive HTML table rows, company statements and ratios from the page archive."""

import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators import fundamentals, statements
from tickerloom.schemas import PAGE_VERSION_COLUMNS
from tickerloom.sinks.ledger import process_new_documents
from tickerloom.sinks.quarantine import (
    quarantine_invalid_rows,
    quarantine_invalid_paths,
)
from tickerloom.sinks.stores import read_bars
from tickerloom.sinks.table import Table, overwrite_table
from tickerloom.sources.feeds import read_feed
from tickerloom.sources.pages import flatten_table_rows, parse_archive, with_rows
from tickerloom.workspace import cached


def extract_tables(
    spark: SparkSession,
    listing_pages: str,
    market_pages: str,
    statement_pages: str,
    output: str,
) -> DataFrame:
    """Extract and write all HTML table rows from the three page archives."""
    quarantine_invalid_paths(spark, market_pages, "market", output)
    quarantine_invalid_paths(spark, statement_pages, "statement", output)
    parsed_df = parse_archive(
        read_feed(spark, listing_pages, "listing_pages"),
        read_feed(spark, market_pages, "market_pages"),
        read_feed(spark, statement_pages, "statement_pages"),
    )
    with cached(with_rows(parsed_df, flatten_table_rows())) as pages_df:
        quarantine_invalid_rows(pages_df, output, "page_id")
        return overwrite_table(
            pages_df.selectExpr("source", "page_id", "inline(rows)"), output
        )


def load_statements(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Upsert company pages into the statement table. A newer page replaces its entire statement."""
    quarantine_invalid_paths(spark, pages, "statement", output)
    return merge_statements(read_feed(spark, pages, "statement_pages"), output)


def merge_statements(pages_df: DataFrame, output: str) -> DataFrame:
    """Upsert unprocessed pages from `pages_df` into the statement table at `output`."""
    key_cols = statements.STATEMENT_KEY
    table = Table(pages_df.sparkSession, output, key=key_cols, sort_by=key_cols)

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(statements.read_statements(batch_df)) as parsed_df:
            quarantine_invalid_rows(parsed_df, output, "page_id", "statement")
            table.upsert(
                statements.explode_statement_rows(parsed_df.filter("reason is null")),
                PAGE_VERSION_COLUMNS,
            )

    process_new_documents(
        pages_df, PAGE_VERSION_COLUMNS, f"{output}/handled", upsert_batch
    )
    return table.read().drop("fetched_at")


def answer_ratio_requests(
    spark: SparkSession, requests: str, pages: str, store: str, output: str
) -> DataFrame:
    """Write the seven ratios for each request in a table, quarantining future-year requests."""
    return _publish_ratios(
        read_feed(spark, requests, "ratio_requests"), pages, store, output
    )


def company_ratios(
    spark: SparkSession,
    symbols: list[str],
    year: int,
    as_of: datetime.date,
    pages: str,
    store: str,
    output: str,
) -> DataFrame:
    """Write the seven ratios for `symbols` in one year (ROC or Gregorian), as of a given date."""
    symbols_df = spark.createDataFrame(
        pa.table({"request_id": range(1, len(symbols) + 1), "symbol": symbols})
    )
    requests_df = symbols_df.withColumns(
        {"report_year": F.lit(year), "as_of": F.lit(as_of)}
    )
    if (
        not fundamentals.reporting_periods(requests_df)
        .filter("timing = 'future'")
        .isEmpty()
    ):
        raise ValueError(f"year {year} has not begun on {as_of}")
    return _publish_ratios(requests_df, pages, store, output)


def _publish_ratios(
    requests: DataFrame, pages: str, store: str, output: str
) -> DataFrame:
    spark = requests.sparkSession
    periods_df = fundamentals.reporting_periods(
        requests.withColumn("content", F.to_json(F.struct("*")))
    )
    rejected_df = periods_df.filter("timing = 'future'").withColumn(
        "reason", F.lit("future_year")
    )
    quarantine_invalid_rows(rejected_df, output, "request_id", "ratio_request")
    statement_pages_df = read_feed(spark, pages, "statement_pages")
    bars_df = read_bars(spark, store, symbols_of=requests)
    ratios_df = fundamentals.compute_requested_ratios(
        periods_df, statement_pages_df, bars_df
    )
    return overwrite_table(ratios_df, output)
