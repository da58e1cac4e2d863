"""Jobs that load, repair and summarize the broker store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators import broker_loads, broker_sketches
from tickerloom.operators.joins import skew_lookup_join, prune_to_batch_dates
from tickerloom.schemas import SYMBOL_DATE_KEY
from tickerloom.sinks.quarantine import quarantine_invalid_rows
from tickerloom.sinks.stores import broker_store, read_trades
from tickerloom.sinks.table import Table, overwrite_table
from tickerloom.sources.broker_reports import parse_reports, explode_report_records
from tickerloom.sources.feeds import read_feed
from tickerloom.sources.symbol_list import read_watchlist
from tickerloom.workspace import cached, materialize


def load_reports(
    spark: SparkSession, watchlist: str, reports: str, store: str
) -> DataFrame:
    """Load broker reports for watchlist symbols into the store, once per symbol and date.

    Returns the records appended by this run.
    """
    reports_df = read_feed(spark, reports, "broker_reports")
    added_df = add_reports(
        reports_df, read_watchlist(spark, watchlist), broker_store(spark, store)
    )
    return added_df.select(
        *SYMBOL_DATE_KEY, "record_no", "broker", "price", "buy", "sell", "report_id"
    )


def add_reports(
    reports: DataFrame, watchlist: DataFrame, trades_table: Table
) -> DataFrame:
    """Quarantine rejected `reports`, then append and return the new records from valid ones."""
    pending_days_df = broker_loads.find_pending_days(
        reports, watchlist, trades_table.read(symbols_of=watchlist)
    )
    with cached(
        parse_reports(broker_loads.prefilter_reports(pending_days_df, reports))
    ) as parsed_df:
        rejected_df = broker_loads.get_quarantined_reports(parsed_df, pending_days_df)
        quarantine_invalid_rows(
            rejected_df, trades_table.location, "report_id", "broker_report"
        )
        records_df = broker_loads.get_first_valid_records(parsed_df, pending_days_df)
        return trades_table.append(records_df.select(*trades_table.schema.names))


def repair_days(spark: SparkSession, reports: str, store: str) -> DataFrame:
    """Replace each stored symbol and date that has fewer records than its most complete report.

    Returns the repaired days with their totals before and after the repair.
    """
    trades_table = broker_store(spark, store)
    reports_df = read_feed(spark, reports, "broker_reports")
    repairs_df = materialize(
        broker_loads.find_more_complete_reports(
            reports_df, trades_table.read(symbols_of=reports_df)
        )
    )
    trades_table.upsert(
        explode_report_records(repairs_df).select(*trades_table.schema.names)
    )

    before_df = repairs_df.select(
        *SYMBOL_DATE_KEY, "report_id", "n_before", "buy_before", "sell_before"
    )
    repaired_df = skew_lookup_join(
        prune_to_batch_dates(before_df, trades_table.read(symbols_of=before_df)),
        before_df,
        SYMBOL_DATE_KEY,
        "left_semi",
    )
    after_df = broker_loads.aggregate_daily_totals(repaired_df).toDF(
        *SYMBOL_DATE_KEY, "n_after", "buy_after", "sell_after"
    )
    return before_df.join(after_df, SYMBOL_DATE_KEY)


def summarize_reach(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write monthly sketches of each broker's trades and use them to estimate its reach.

    Returns estimates for each month and for 'all' months. Use `broker_sketches.estimate_reach`
    to estimate any other set of months from the stored sketches alone.
    """
    sketches_df = overwrite_table(
        broker_sketches.monthly_reach_sketches(read_trades(spark, store)), output
    )
    periods = F.expr("explode(array(date_format(month_start, 'yyyy-MM'), 'all'))")
    return broker_sketches.estimate_reach(sketches_df, periods)
