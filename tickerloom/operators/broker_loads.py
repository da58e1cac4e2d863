"""Ingestion rules for broker reports: each symbol and date is loaded once and in full."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import (
    skew_lookup_join,
    prune_to_batch_dates,
    prefilter_by_keys,
)
from tickerloom.operators.picks import first_per_key
from tickerloom.schemas import SYMBOL_DATE_KEY
from tickerloom.sources.broker_reports import (
    parse_reports,
    explode_report_records,
    get_valid_reports,
    with_trade_date,
)
from tickerloom.workspace import materialize

ARRIVAL_ORDER = ["fetched_at", "report_id"]


def aggregate_daily_totals(trades: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compute `n_records`, total `buy` and `sell`, and any `extra_aggs` per symbol and date."""
    aggs = [
        "count(*) as n_records",
        "sum(buy) as buy",
        "sum(sell) as sell",
        *extra_aggs,
    ]
    return trades.groupBy(*SYMBOL_DATE_KEY).agg(*map(F.expr, aggs))


def find_pending_days(
    reports: DataFrame, watchlist: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the (symbol, date) keys of watchlist symbols that have a report but are not stored.

    Only key columns are used. Reports without a valid date are grouped under a null `trade_date`.
    """
    report_days = with_trade_date(reports).select(*SYMBOL_DATE_KEY)
    stored_days = (
        prune_to_batch_dates(report_days, stored).select(*SYMBOL_DATE_KEY).distinct()
    )
    watched_days = report_days.distinct().join(watchlist, "symbol", "left_semi")
    return materialize(watched_days.join(stored_days, SYMBOL_DATE_KEY, "left_anti"))


def prefilter_reports(days: DataFrame, reports: DataFrame) -> DataFrame:
    """Return a superset of the reports for the materialized `days`, without shuffling payloads."""
    return prefilter_by_keys(days, with_trade_date(reports), SYMBOL_DATE_KEY)


def get_quarantined_reports(parsed: DataFrame, days: DataFrame) -> DataFrame:
    """Return the invalid reports for the given `days`, excluding 'no_data' reports."""
    invalid = parsed.filter("reason <> 'no_data'").withColumn(
        "day", F.struct(*SYMBOL_DATE_KEY)
    )
    return invalid.join(
        days.select(F.struct(*SYMBOL_DATE_KEY).alias("day")), "day", "left_semi"
    )


def get_first_valid_records(parsed: DataFrame, days: DataFrame) -> DataFrame:
    """Return the records of the earliest valid report for each of `days`, using one shuffle."""
    valid = parsed.filter("reason is null").drop("reason", "content")
    return explode_report_records(
        first_per_key(valid, SYMBOL_DATE_KEY, ARRIVAL_ORDER).join(days, SYMBOL_DATE_KEY)
    )


def audit_broker_reports(
    reports: DataFrame, watchlist: DataFrame, stored: DataFrame
) -> DataFrame:
    """Dry-run a single load of all `reports` and return each report's `outcome`."""
    parsed = materialize(
        parse_reports(reports).selectExpr(
            *SYMBOL_DATE_KEY,
            *ARRIVAL_ORDER,
            "reason",
            "bigint(size(records)) as n_records",
        )
    )
    watched = watchlist.selectExpr("symbol", "true as is_watched").distinct()
    stored_days = (
        prune_to_batch_dates(parsed, stored)
        .selectExpr(*SYMBOL_DATE_KEY, "true as is_stored")
        .distinct()
    )
    first_valid = first_per_key(
        parsed.filter("reason is null"), SYMBOL_DATE_KEY, ARRIVAL_ORDER
    )
    outcome_sql = """case when reason is not null then reason
                      when is_watched is null then 'not_watched'
                      when is_stored then 'already_stored'
                      when is_first then 'loaded' else 'duplicate' end"""
    return (
        skew_lookup_join(
            skew_lookup_join(parsed, watched, ["symbol"], "left"),
            stored_days,
            SYMBOL_DATE_KEY,
            "left",
        )
        .join(
            first_valid.selectExpr("report_id", "true as is_first"), "report_id", "left"
        )
        .selectExpr(
            "report_id", *SYMBOL_DATE_KEY, f"{outcome_sql} as outcome", "n_records"
        )
    )


def find_more_complete_reports(reports: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the largest report per stored symbol and date if it has more records than are stored.

    The stored totals are included as `n_before`, `buy_before` and `sell_before`.
    """
    totals = aggregate_daily_totals(
        prune_to_batch_dates(with_trade_date(reports), stored)
    )
    stored_totals = materialize(
        totals.toDF(*SYMBOL_DATE_KEY, "n_before", "buy_before", "sell_before")
    )
    valid = get_valid_reports(prefilter_reports(stored_totals, reports))
    largest = first_per_key(
        valid, SYMBOL_DATE_KEY, [F.size("records").desc(), *ARRIVAL_ORDER]
    )
    return largest.join(stored_totals, SYMBOL_DATE_KEY).filter(
        "size(records) > n_before"
    )
