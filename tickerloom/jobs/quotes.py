"""Jobs that ingest the quote feed into the archive and the price stores."""

import datetime
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators import archive_audit, quote_loads
from tickerloom.operators.candles import is_traded, deduplicate_daily_bars
from tickerloom.operators.joins import anti_join_stored, prune_to_batch_dates
from tickerloom.schemas import BAR_COLUMNS
from tickerloom.sinks.ledger import process_new_documents
from tickerloom.sinks.quarantine import quarantine_invalid_rows
from tickerloom.sinks.stores import (
    dated_price_store,
    exclude_withdrawn_files,
    price_store,
    read_bars,
    response_log,
    snapshot_archive,
)
from tickerloom.sinks.table import Table
from tickerloom.sources.feeds import read_feed
from tickerloom.sources.quote_snapshots import (
    filter_accepted_quotes,
    check_responses,
    snapshot_lines,
)
from tickerloom.sources.tables import is_parquet
from tickerloom.workspace import cached, materialize


def archive_quotes(spark: SparkSession, responses: str, archive: str) -> DataFrame:
    """Archive the latest valid quote feed response for each board and publication date.

    Returns the current snapshots, each with the number of responses it superseded.
    """
    archive_table = snapshot_archive(spark, archive)
    log_table = response_log(spark, archive)

    def archive_batch(batch_df: DataFrame) -> None:
        with cached(check_responses(batch_df)) as validated_df:
            quarantine_input_df = validated_df.withColumnRenamed("body", "content")
            quarantine_invalid_rows(
                quarantine_input_df, archive, "response_id", "quote_response"
            )
            valid_df = validated_df.filter("reason is null").select(
                *archive_table.schema.names
            )
            candidates_df = valid_df
            if log_table.exists():
                logged_df = prune_to_batch_dates(valid_df, log_table.read())
                valid_df = anti_join_stored(valid_df, logged_df, ["response_id"])
                candidates_df = valid_df.unionByName(
                    logged_df, allowMissingColumns=True
                )
            archive_table.upsert(
                quote_loads.get_latest_responses(candidates_df).filter(
                    "body is not null"
                )
            )
            log_table.append(
                valid_df.withColumn("body_sha256", F.sha2("body", 256)).drop("body")
            )

    responses_df = read_feed(spark, responses, "quote_responses")
    process_new_documents(
        responses_df, ["response_id"], f"{archive}/handled", archive_batch
    )
    return quote_loads.get_current_snapshots(log_table.read())


def verify_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Scan the full archive and report the integrity of each snapshot.

    Other jobs fail on a corrupt line. This one reads permissively to show what must be refetched.
    """
    snapshots_df = Table.open(spark, archive).forgiving().read()
    return archive_audit.audit_archive(
        snapshots_df, response_log(spark, archive).read()
    )


def repair_archive(
    spark: SparkSession,
    responses: str,
    archive: str,
    losses: Literal["block", "accept"] = "block",
) -> DataFrame:
    """Restore missing and altered snapshots from the feed responses, and unblock the archive.

    A response is used only if it matches the logged checksum. Only batches with corrupt lines are
    then rewritten to drop those lines, and the corrupt files remain on disk. If any snapshot
    cannot be restored, corrupt lines continue to block loads unless `losses` is "accept". Rerun
    the job to complete an interrupted repair.

    Returns each snapshot's `outcome` as reported by `verify_archive`, or 'restored'.
    """
    archive_table = snapshot_archive(spark, archive)
    log_df = response_log(spark, archive).read()
    audit_df = materialize(verify_archive(spark, archive))
    responses_df = read_feed(spark, responses, "quote_responses")
    columns = archive_table.schema.names
    restored_df = materialize(
        archive_audit.find_original_responses(audit_df, log_df, responses_df).select(
            *columns
        )
    )
    if not restored_df.isEmpty():
        archive_table.upsert(restored_df)
    outcomes_df = archive_audit.mark_restored(audit_df, restored_df)
    if losses == "accept" or outcomes_df.filter(archive_audit.IS_DAMAGED).isEmpty():
        archive_table.salvage(
            F.expr(" and ".join(f"{column} is not null" for column in columns))
        )
    return outcomes_df


def retrieve_snapshot(
    spark: SparkSession, archive: str, board: str, trade_date: datetime.date
) -> DataFrame:
    """Return the archived snapshot for a board and date, with its original response body."""
    condition = (F.col("board") == board) & (F.col("trade_date") == trade_date)
    return quote_loads.archive_to_quote_files(
        Table.open(spark, archive).read().filter(condition)
    )


def load_quotes(spark: SparkSession, snapshots: str, store: str) -> DataFrame:
    """Load weekday snapshots into the price store, skipping prices that are already stored.

    `snapshots` may also point to an archive. The load is idempotent. Returns the full store.
    """
    prices = price_store(spark, store)
    archive_table = snapshot_archive(spark, snapshots)
    if not is_parquet(snapshots) and archive_table.exists():
        add_archived(quote_loads.archive_to_quote_files(archive_table.read()), prices)
    else:
        add_snapshots(read_feed(spark, snapshots, "quote_files"), prices)
    return prices.read().select(*BAR_COLUMNS, "file_id")


def add_archived(files: DataFrame, prices: Table, run_id: str | None = None) -> None:
    """Run `add_snapshots` on archived files, whose file IDs are the feed's response IDs."""
    add_snapshots(files, prices, quote_loads.BOARD_ORDER, "archived_snapshot", run_id)


def add_snapshots(
    files: DataFrame,
    prices: Table,
    order: Sequence[str] = quote_loads.DATE_ORDER,
    source: str = "quote_file",
    run_id: str | None = None,
) -> None:
    """Quarantine invalid records in `files` and append the new bars to `prices`.

    Files that were withdrawn from the store are skipped.
    """
    with cached(
        snapshot_lines(exclude_withdrawn_files(files, prices.location))
    ) as records_df:
        quarantine_invalid_rows(records_df, prices.location, "file_id", source)
        quotes_df = filter_accepted_quotes(records_df)
        new_bars_df = quote_loads.select_new_bars(
            quotes_df, prices.read(symbols_of=quotes_df), order
        )
        run_id_col = F.lit(run_id).cast("string").alias("run_id")
        prices.append(
            new_bars_df.select(*BAR_COLUMNS, "file_id", "record_no", run_id_col)
        )


def merge_quotes_by_date(
    spark: SparkSession, snapshots: str, store: str, opening_bars: str | None = None
) -> DataFrame:
    """Upsert snapshots into a store with one traded bar per symbol and date, applying corrections.

    A new store is first seeded from the price store at `opening_bars`, if given. Returns the full
    store, where `outcome` describes the effect of the latest record on each row.
    """
    table = dated_price_store(spark, store)
    if opening_bars and not table.exists():
        seed_df = deduplicate_daily_bars(
            read_bars(spark, opening_bars).filter(is_traded())
        )
        table.replace(seed_df.withColumn("outcome", F.lit("kept")))
    with cached(
        snapshot_lines(read_feed(spark, snapshots, "quote_files"))
    ) as records_df:
        quarantine_invalid_rows(records_df, store, "file_id", "quote_file")
        quotes_df = filter_accepted_quotes(records_df)
        table.upsert(
            quote_loads.select_bars_to_upsert(
                quotes_df, table.read(symbols_of=quotes_df)
            )
        )
    return table.read().select(*BAR_COLUMNS, "outcome")
