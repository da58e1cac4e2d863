"""Queries that ingest the downloaded broker reports."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import brokers
from tickerloom.operators import broker_loads
from tickerloom.sinks.stores import broker_store
from tickerloom.sources import broker_reports
from tickerloom.sources.tables import read_table, table_path
from tickerloom.streaming import aggregates, ingest, matching
from tickerloom.workspace import new_scratch_dir


def _create_broker_store(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch broker store seeded from `broker_trades` and return its path."""
    store = broker_store(spark, new_scratch_dir(spark, "trades"))
    store.start_from(table_path(data_dir, "broker_trades"))
    return store.location


def _watchlist_and_report_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "watchlist"), table_path(data_dir, "broker_reports")


def parse_broker_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid report into typed records with branch codes."""
    reports_df = read_table(spark, data_dir, "broker_reports")
    return broker_reports.explode_report_records(
        broker_reports.get_valid_reports(reports_df)
    )


def load_broker_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the watchlist's reports into the broker store and return the inserted records."""
    return brokers.load_reports(
        spark,
        *_watchlist_and_report_paths(data_dir),
        _create_broker_store(spark, data_dir)
    )


def broker_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's load status (loaded, skipped or held back) and the reason."""
    table_names = ("broker_reports", "watchlist", "broker_trades")
    return broker_loads.audit_broker_reports(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def repair_broker_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace incomplete stored days from more complete reports and return the repaired days."""
    reports_path = table_path(data_dir, "broker_reports")
    return brokers.repair_days(
        spark, reports_path, _create_broker_store(spark, data_dir)
    )


def ingest_broker_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports into the broker store and return daily totals with their report IDs."""
    stored_df = ingest.ingest_reports(
        spark,
        *_watchlist_and_report_paths(data_dir),
        _create_broker_store(spark, data_dir)
    )
    return broker_loads.aggregate_daily_totals(stored_df, "max(report_id) as report_id")


def stream_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily coverage of the watchlist by valid reports."""
    output_path = new_scratch_dir(spark, "coverage")
    return aggregates.track_report_coverage(
        spark, *_watchlist_and_report_paths(data_dir), output_path
    )


def stream_quote_broker_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report to the same day's quote and check whether their volumes match."""
    return matching.match_feeds(
        spark,
        snapshots=table_path(data_dir, "quote_files"),
        reports=table_path(data_dir, "broker_reports"),
        output=new_scratch_dir(spark, "feed-matches"),
    )
