"""Jobs that maintain the board-level summary tables.

In each table, a newer page replaces only the rows for its own board and period. Pages processed
by an earlier run are not parsed again.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import summaries, summary_trends
from tickerloom.operators.summaries import SummarySpec
from tickerloom.schemas import PAGE_VERSION_COLUMNS
from tickerloom.sinks.ledger import process_new_documents
from tickerloom.sinks.quarantine import (
    quarantine_invalid_rows,
    quarantine_invalid_paths,
)
from tickerloom.sinks.table import Table, overwrite_table
from tickerloom.sources.feeds import read_feed
from tickerloom.workspace import cached


def load_revenue(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Upsert monthly revenue pages, including their other labelled cells, into their table."""
    return _load(spark, summaries.FULL_REVENUE, pages, output)


def load_balance(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Upsert quarterly balance sheet pages into their table."""
    return _load(spark, summaries.BALANCE, pages, output)


def load_income(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Upsert quarterly income statement pages into their table."""
    return _load(spark, summaries.INCOME, pages, output)


def load_dividends(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Upsert annual dividend pages into their table, with one row per cell."""
    return _load(spark, summaries.DIVIDENDS, pages, output)


def combine_fundamentals(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Write one row of financial metrics and ratios per company and quarter."""
    pages_df = read_feed(spark, pages, "market_pages")
    specs = (summaries.BALANCE, summaries.INCOME, summaries.REVENUE)
    fundamentals_df = summary_trends.compute_market_fundamentals(
        *(spec.per_company(pages_df) for spec in specs)
    )
    return overwrite_table(fundamentals_df, output)


def missing_labels_table(spark: SparkSession, output: str) -> Table:
    """Return the report of missing source columns, stored alongside a balance or income table."""
    return Table(spark, f"{output}/lacking_labels", key=("page_id",))


def merge_summaries(spec: SummarySpec, pages_df: DataFrame, output: str) -> DataFrame:
    """Upsert unprocessed pages that match `spec` into the summary table at `output`."""
    spark = pages_df.sparkSession
    table = Table(spark, output, key=spec.page_key, sort_by=spec.page_key)

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(spec.read(batch_df)) as parsed_df:
            quarantine_invalid_rows(parsed_df, output, "page_id", "market")
            if "lacking" in parsed_df.columns:
                missing_labels_df = parsed_df.selectExpr(
                    "page_id", *spec.page_key, "inline(lacking)"
                )
                missing_labels_table(spark, output).upsert(missing_labels_df)
            table.upsert(spec.standing_rows(parsed_df), PAGE_VERSION_COLUMNS)

    process_new_documents(
        pages_df.filter(spec.accepts()),
        PAGE_VERSION_COLUMNS,
        f"{output}/handled",
        upsert_batch,
    )
    return table.read().drop("fetched_at")


def _load(spark: SparkSession, spec: SummarySpec, pages: str, output: str) -> DataFrame:
    quarantine_invalid_paths(spark, pages, "market", output)
    return merge_summaries(spec, read_feed(spark, pages, "market_pages"), output)
