"""Deduplication, upsert and audit rules for loading quote records as bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import snapshot_name
from tickerloom.operators.candles import is_traded
from tickerloom.operators.joins import prefilter_by_keys
from tickerloom.operators.picks import last_per_key, first_per_key
from tickerloom.schemas import BAR_KEY, SYMBOL_DATE_KEY, PRICE_COLUMNS
from tickerloom.sources.quote_snapshots import (
    filter_accepted_quotes,
    check_responses,
    snapshot_lines,
)
from tickerloom.workspace import materialize

# Sort orders for deduplicating records with the same key.
ARRIVAL_ORDER = ("landed_at", "file_id", "record_no")
DATE_ORDER = ("trade_date", *ARRIVAL_ORDER)
# An archive has one snapshot per board and date, regardless of when it was fetched.
BOARD_ORDER = ("trade_date", "board", "record_no")


def select_new_bars(
    quotes: DataFrame, stored_bars: DataFrame, order: Sequence[str] = DATE_ORDER
) -> DataFrame:
    """Return the first quote by `order` for each combination of symbol and prices not yet stored.

    `quotes` should be cached.
    """
    existing_keys = prefilter_by_keys(quotes, stored_bars.select(*BAR_KEY), BAR_KEY)
    return first_per_key(quotes, BAR_KEY, order).join(
        existing_keys, list(BAR_KEY), "left_anti"
    )


def audit_quote_files(files: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Report the outcome and record counts each file would have if all `files` loaded in one batch."""
    records = materialize(snapshot_lines(files).drop("reason", "content"))
    added_counts = (
        select_new_bars(filter_accepted_quotes(records), stored_bars)
        .groupBy("file_id")
        .agg(F.expr("count(*) as n_added"))
    )
    return (
        records.groupBy("file_id", "trade_date", "outcome")
        .agg(
            F.expr("count_if(outcome = 'read' and record_no is not null) as n_records"),
            F.expr("count_if(outcome = 'read' and rejected) as n_rejected"),
        )
        .join(added_counts, "file_id", "left")
        .fillna(0, ["n_added"])
        .selectExpr(
            "* except (n_added)",
            "n_records - n_rejected - n_added as n_duplicate",
            "n_added",
        )
    )


def select_bars_to_upsert(quotes: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return the rows to upsert into a table with one traded bar per symbol and date.

    The latest record is used, unless the stored bar came from a record at least as recent.
    `outcome` is 'inserted', 'updated', or 'kept' if the values match the stored bar.
    `quotes` should be cached.
    """
    values_sql = f"struct({', '.join(PRICE_COLUMNS)}, volume)"
    arrival_sql = f"struct({', '.join(ARRIVAL_ORDER)})"
    traded_quotes = quotes.filter(is_traded())
    existing_bars = prefilter_by_keys(
        traded_quotes, stored_bars, SYMBOL_DATE_KEY
    ).selectExpr(
        *SYMBOL_DATE_KEY,
        f"{values_sql} as stored_values",
        f"{arrival_sql} as stored_arrival",
    )
    outcome = f"""case when stored_values is null then 'inserted'
                       when stored_values = {values_sql} then 'kept' else 'updated' end"""
    return (
        last_per_key(traded_quotes, SYMBOL_DATE_KEY, ARRIVAL_ORDER)
        .join(existing_bars, SYMBOL_DATE_KEY, "left")
        .filter(f"stored_arrival is null or {arrival_sql} > stored_arrival")
        .selectExpr(
            *SYMBOL_DATE_KEY,
            *PRICE_COLUMNS,
            "volume",
            f"{outcome} as outcome",
            *ARRIVAL_ORDER,
        )
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Label each feed response 'archived', 'replaced' by a later one, or with its rejection reason."""
    validated = materialize(check_responses(responses).drop("body"))
    latest_responses = get_latest_responses(validated.filter("reason is null"))
    archived = latest_responses.selectExpr("response_id", "'archived' as standing")
    return validated.join(archived, "response_id", "left").selectExpr(
        "response_id",
        "board",
        "trade_date",
        "coalesce(reason, standing, 'replaced') as outcome",
    )


def get_latest_responses(valid_responses: DataFrame) -> DataFrame:
    """Return the latest response for each board and date."""
    return last_per_key(
        valid_responses, ["board", "trade_date"], ["fetched_at", "response_id"]
    )


def get_current_snapshots(response_log: DataFrame) -> DataFrame:
    """Return the latest logged response per board and date, with a count of those it replaced."""
    latest_sql = "max(struct(fetched_at, response_id, n_records)) as latest"
    return (
        response_log.groupBy("board", "trade_date")
        .agg(F.expr(latest_sql), F.expr("count(*) - 1 as n_replaced"))
        .select(
            "board",
            "trade_date",
            snapshot_name(F.col("trade_date")).alias("file_name"),
            "latest.response_id",
            "latest.n_records",
            "n_replaced",
        )
    )


def archive_to_quote_files(archive: DataFrame) -> DataFrame:
    """Convert archived snapshots to the landed-file schema so that they can be loaded."""
    return archive.select(
        F.col("response_id").alias("file_id"),
        "board",
        snapshot_name(F.col("trade_date")).alias("file_name"),
        F.col("fetched_at").alias("landed_at"),
        "body",
    )
