"""Detect snapshots that landed under the wrong date, and the bars loaded from them.

Bars are deduplicated by symbol and prices, so a misdated copy that is loaded first also blocks the
correctly dated one. Every bar loaded from the copy therefore has a replacement with the same prices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import is_weekend, snapshot_date
from tickerloom.operators.joins import skew_lookup_join, prefilter_by_keys
from tickerloom.operators.picks import first_per_key
from tickerloom.operators.quote_loads import DATE_ORDER
from tickerloom.schemas import BAR_KEY
from tickerloom.sources.quote_snapshots import with_record_count
from tickerloom.workspace import materialize


def find_misdated_files(files: DataFrame) -> DataFrame:
    """Return the loadable `files` whose body first landed for the same board under another date.

    Each row includes the original file's date as `true_date` and its ID as `original_id`. Bodies
    are compared by SHA-256 digest and are never shuffled.
    """
    weekday_files = files.withColumn("trade_date", snapshot_date("file_name"))
    weekday_files = weekday_files.filter(~is_weekend("trade_date"))
    loadable_files = materialize(
        with_record_count(weekday_files)
        .filter("n_records is not null")
        .selectExpr(
            "file_id", "landed_at", "board", "trade_date", "sha2(body, 256) as digest"
        )
    )
    originals = first_per_key(
        loadable_files, ["board", "digest"], ["landed_at", "file_id"]
    ).selectExpr("board", "digest", "trade_date as true_date", "file_id as original_id")
    joined = skew_lookup_join(loadable_files, originals, ["board", "digest"], "inner")
    return joined.filter("trade_date <> true_date").drop("digest")


def find_bars_from_quotes(quotes: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return the `stored_bars` that were loaded from `quotes`, which should be cached."""
    join_keys = [*BAR_KEY, "trade_date", "file_id", "record_no"]
    candidates = prefilter_by_keys(
        quotes, stored_bars.filter(F.col("file_id").isNotNull()), join_keys
    )
    return candidates.join(quotes, join_keys, "left_semi").select(*stored_bars.columns)


def find_replacement_bars(removed_bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the quote that a load would store in place of each removed bar.

    `removed_bars` should be materialized.
    """
    candidates = prefilter_by_keys(removed_bars, quotes, BAR_KEY)
    return first_per_key(candidates, BAR_KEY, DATE_ORDER).join(
        removed_bars, list(BAR_KEY), "left_semi"
    )
