"""Queries that span multiple archives and stores."""

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import brokers, exports, financials, listings, maintenance, quotes
from tickerloom.operators import page_audit
from tickerloom.sources.tables import read_table, table_path
from tickerloom.workspace import new_scratch_dir

# The financial tables are diffed against their state as of the start of this date.
PREVIOUS_LOAD = datetime.date(2024, 7, 3)


def load_financial_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the financial tables' active pages, each with its outcome in the latest load."""
    page_paths = (
        table_path(data_dir, name) for name in ("market_pages", "statement_pages")
    )
    output_dir = new_scratch_dir(spark, "financials")
    load = partial(financials.load_financial_pages, spark, *page_paths, output_dir)
    return page_audit.diff_active_pages(load(fetched_before=PREVIOUS_LOAD), load())


def page_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing, market and statement page as active, superseded or invalid."""
    table_names = ("listing_pages", "market_pages", "statement_pages")
    return page_audit.audit_pages(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def export_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the symbol list and both stores, export them as flat files and return the manifest."""
    input_path = partial(table_path, data_dir)
    base_dir = new_scratch_dir(spark, "stores")
    stores = {kind: f"{base_dir}/{kind}" for kind in ("symbols", "prices", "brokers")}
    listings.build_symbol_list(spark, input_path("listing_pages"), stores["symbols"])
    maintenance.adopt_history(
        spark, "prices", input_path("daily_bars"), stores["prices"]
    )
    quotes.load_quotes(spark, input_path("quote_files"), stores["prices"])
    maintenance.adopt_history(
        spark, "brokers", input_path("broker_trades"), stores["brokers"]
    )
    brokers.load_reports(
        spark, input_path("watchlist"), input_path("broker_reports"), stores["brokers"]
    )
    manifests = (
        exports.export_store(spark, kind, store_path, f"{store_path}-export")
        for kind, store_path in stores.items()
    )
    return reduce(DataFrame.union, manifests)
