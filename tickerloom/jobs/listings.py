"""Jobs that build the symbol list and its history from securities listing pages."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import listings
from tickerloom.operators.joins import skew_lookup_join, anti_join_stored
from tickerloom.sinks.quarantine import quarantine_invalid_rows
from tickerloom.sinks.table import Table
from tickerloom.sources.feeds import read_feed
from tickerloom.sources.symbol_list import read_watchlist, write_symbol_list
from tickerloom.workspace import cached


def build_symbol_list(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Overwrite the CSV symbol list with the common shares from the latest listing pages."""
    shares_df = listings.parse_listed_shares(read_feed(spark, pages, "listing_pages"))
    write_symbol_list(listings.current_symbols(shares_df), output)
    return read_watchlist(spark, output)


def update_symbol_history(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Merge listing pages into the history of listings, name changes and delistings.

    The shares parsed from each page are stored alongside the history, so new and late-arriving
    pages can rebuild the versions for their boards without reparsing old pages.
    """
    history_table = Table(spark, output, key=("board",), sort_by=("symbol",))
    processed_table = Table(spark, f"{output}/pages")
    with cached(
        listings.parse_listed_shares(read_feed(spark, pages, "listing_pages"))
    ) as shares_df:
        quarantine_invalid_rows(shares_df, output, "page_id", "listing")
        new_df = combined_df = shares_df.filter("reason is null").drop(
            "reason", "content"
        )
        if processed_table.exists():
            new_df = anti_join_stored(new_df, processed_table.read(), ["page_id"])
            existing_df = skew_lookup_join(
                processed_table.read(),
                new_df.select("board").distinct(),
                ["board"],
                "left_semi",
            )
            combined_df = existing_df.unionByName(new_df)
        # Mark pages as processed last, so a failure between the writes only repeats the upsert.
        history_table.upsert(listings.symbol_history(combined_df))
        processed_table.append(new_df)
    return history_table.read()
