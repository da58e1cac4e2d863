"""End-of-day pipeline, from quote ingestion to screening results."""

import datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.quotes import add_archived, add_snapshots, archive_quotes
from tickerloom.jobs.screening import update_screen
from tickerloom.operators import screen
from tickerloom.operators.quote_loads import archive_to_quote_files
from tickerloom.operators.watchlist import filter_by_watchlist
from tickerloom.schemas import FILE_ARRIVAL_COLUMNS
from tickerloom.sinks.ledger import process_new_documents
from tickerloom.sinks.stores import price_store, snapshot_archive
from tickerloom.sinks.table import Table, overwrite_table
from tickerloom.sources.feeds import read_feed
from tickerloom.sources.symbol_list import read_watchlist

_OPENING_SCHEMA = "symbol string, n_bars bigint, passes boolean"


def daily_close(
    spark: SparkSession,
    responses: str,
    snapshots: str,
    watchlist: str,
    archive: str,
    store: str,
    hits: str,
    run_id: str,
    since: datetime.date | None = None,
) -> DataFrame:
    """Archive the feed, load all snapshots, screen the watchlist and return a change summary.

    The job is idempotent for a given `run_id`: each step skips completed work and the pre-load
    screening results are saved under that ID, so a retry produces the same tables and summary.
    Later runs are incremental. They do not reparse responses or snapshots, and they screen from
    running sums without sorting the price histories. Set `since` to avoid scanning a large
    archive before that date.
    """
    archive_quotes(spark, responses, archive)
    archived_df = snapshot_archive(spark, archive).read()
    if since:
        archived_df = archived_df.filter(F.col("trade_date") >= since)
    prices = price_store(spark, store)
    watchlist_df = read_watchlist(spark, watchlist)
    baseline_table = Table(
        spark, f"{store}/screen/before-{quote(run_id, safe='')}", _OPENING_SCHEMA
    )
    if not baseline_table.exists():
        baseline_df = baseline_table.read()
        if prices.exists():
            baseline_df = update_screen(spark, store).select(*baseline_df.columns)
        baseline_table.replace(baseline_df)
    for source, files_df, load_fn in (
        ("landed", read_feed(spark, snapshots, "quote_files"), add_snapshots),
        ("archived", archive_to_quote_files(archived_df), add_archived),
    ):
        load_batch = partial(load_fn, prices=prices, run_id=run_id)
        process_new_documents(
            files_df, FILE_ARRIVAL_COLUMNS, f"{store}/handled/{source}", load_batch
        )

    after_df = filter_by_watchlist(
        update_screen(spark, store).drop("outcome"), watchlist_df
    )
    overwrite_table(screen.hits(after_df), hits)

    before_df = baseline_table.read().toDF("symbol", "n_old", "passed")
    return after_df.join(before_df, "symbol", "left").selectExpr(
        "symbol",
        "n_bars",
        "n_bars - coalesce(n_old, 0) as n_added",
        "trade_date as last_date",
        "passed is true as passed_before",
        "passes",
    )
