"""Trigger, checkpoint and execution helpers for the streaming jobs."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickerloom.schemas import TABLE_SCHEMAS
from tickerloom.settings import MAX_LIVE_BATCHES
from tickerloom.sinks.quarantine import quarantine_invalid_path_files
from tickerloom.sinks.table import Table
from tickerloom.sources import feeds
from tickerloom.streaming.progress import get_batch_files
from tickerloom.workspace import cached, materialize


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum number of files per micro-batch and the trigger interval.

    Without an `interval` such as '1 minute', a job processes all available data and returns.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP = TriggerConfig()

_SECONDS_BETWEEN_LOOKS = 5


def read_landing_stream(
    spark: SparkSession, feed: str, name: str, pace: TriggerConfig
) -> DataFrame:
    """Stream the data arriving at `feed` as the standard table `name`.

    Spark discovers partition columns only when a stream starts, so a long-running stream first
    waits until the table has data.
    """
    if pace.interval and not feeds.is_raw_feed(feed, name):
        while spark.read.schema(TABLE_SCHEMAS[name]).parquet(feed).isEmpty():
            time.sleep(_SECONDS_BETWEEN_LOOKS)
    return feeds.stream_feed(spark, feed, name, pace.files_per_batch)


def stream_table(
    spark: SparkSession, location: str, schema: StructType | str, **layout
) -> Table:
    """Return a table with auto-compaction enabled, since each micro-batch adds a batch directory."""
    return Table(
        spark, location, schema, compact_after=MAX_LIVE_BATCHES.of(spark), **layout
    )


def run(writer: DataStreamWriter, table_location: str, pace: TriggerConfig) -> None:
    """Run a streaming query, resuming from the checkpoint stored with its target table."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    checkpoint_dir = _checkpoint_path(table_location)
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    handle: Callable[[DataFrame], None],
    table_location: str,
    pace: TriggerConfig,
) -> None:
    """Pass each micro-batch's new or updated rows to `handle`.

    Spark may replay the last batch after a restart, so `handle` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: handle(batch_df)
    )
    run(writer, table_location, pace)


def for_each_feed_batch(
    spark: SparkSession,
    feed: str,
    name: str,
    handle: Callable[[DataFrame], object],
    table_location: str,
    pace: TriggerConfig,
) -> None:
    """Run `for_each_batch` over `feed`, read as the table `name`, including empty files.

    Pages with an invalid path are sent directly to quarantine.
    """
    if not feeds.is_raw_feed(feed, name):
        for_each_batch(
            read_landing_stream(spark, feed, name, pace), handle, table_location, pace
        )
        return

    def handle_files(scanned_df: DataFrame, batch_id: int) -> None:
        logged_files_df = get_batch_files(
            scanned_df.sparkSession, _checkpoint_path(table_location), batch_id
        )
        with cached(scanned_df):
            empty_files_df = materialize(
                logged_files_df.join(scanned_df, "path", "left_anti")
            )
            all_files_df = feeds.with_empty_files(scanned_df, empty_files_df)
            quarantine_invalid_path_files(all_files_df, name, table_location)
            handle(feeds.raw_files_to_table(all_files_df, name))

    files_df = feeds.stream_raw_files(spark, feed, pace.files_per_batch)
    run(files_df.writeStream.foreachBatch(handle_files), table_location, pace)


def _checkpoint_path(table_location: str) -> str:
    return f"{table_location}/checkpoint"
