"""Reconcile the quote and broker report feeds as they arrive.

Late matches must not be dropped, so a stream-stream join could never evict state. Arrivals are
stored in a table partitioned by date instead, and each micro-batch reads only its own dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.joins import skew_many_to_many_join, prune_to_batch_dates
from tickerloom.schemas import SYMBOL_DATE_KEY
from tickerloom.sources.broker_reports import sum_shares_traded, get_valid_reports
from tickerloom.sources.quote_snapshots import filter_accepted_quotes, snapshot_lines
from tickerloom.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    for_each_batch,
    read_landing_stream,
    stream_table,
)
from tickerloom.workspace import cached

_MATCHES_SCHEMA = (
    "report_id bigint, file_id bigint, record_no int, symbol string, trade_date date, "
    "volume bigint, buy bigint, sell bigint, agrees boolean"
)
_MAX_GAP_MICROS = 24 * 3600 * 10**6


def match_feeds(
    spark: SparkSession,
    snapshots: str,
    reports: str,
    output: str,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Join each broker report to quotes for the same symbol and date that arrived within 24 hours.

    `agrees` is true when the report's buy and sell totals both equal the quote's volume.
    """
    arrivals_df = _arrivals(
        read_landing_stream(spark, snapshots, "quote_files", pace),
        read_landing_stream(spark, reports, "broker_reports", pace),
    )
    matches_table = stream_table(
        spark, output, _MATCHES_SCHEMA, partition_by=["trade_date"]
    )
    arrivals_table = stream_table(
        spark, f"{output}/arrivals", arrivals_df.schema, partition_by=["trade_date"]
    )

    def match_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            existing_df = prune_to_batch_dates(batch_df, arrivals_table.read())
            matched_df = prune_to_batch_dates(batch_df, matches_table.read())
            new_df = batch_df.join(
                existing_df, ["is_quote", "id", "record_no"], "left_anti"
            )
            pairs_df = _join_reports_to_quotes(
                new_df, new_df.unionByName(existing_df)
            ).union(_join_reports_to_quotes(existing_df, new_df))
            new_matches_df = pairs_df.join(
                matched_df, ["report_id", "file_id", "record_no"], "left_anti"
            )
            # Write arrivals last, so a failure between the two writes only repeats the join.
            matches_table.append(new_matches_df)
            arrivals_table.append(new_df)

    for_each_batch(arrivals_df, match_batch, output, pace)
    return matches_table.read()


def _arrivals(files_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Union quotes and per-report totals into a single stream."""
    quotes_df = filter_accepted_quotes(snapshot_lines(files_df)).selectExpr(
        "true as is_quote",
        "file_id as id",
        "record_no",
        "symbol",
        "trade_date",
        "unix_micros(landed_at) as arrived",
        "volume",
    )
    report_totals_df = (
        get_valid_reports(reports_df)
        .withColumns({side: sum_shares_traded(side) for side in ("buy", "sell")})
        .selectExpr(
            "false as is_quote",
            "report_id as id",
            "0 as record_no",
            "symbol",
            "trade_date",
            "unix_micros(fetched_at) as arrived",
            "buy",
            "sell",
        )
    )
    return quotes_df.unionByName(report_totals_df, allowMissingColumns=True)


def _join_reports_to_quotes(
    report_source_df: DataFrame, quote_source_df: DataFrame
) -> DataFrame:
    reports_df = report_source_df.filter("not is_quote").selectExpr(
        *SYMBOL_DATE_KEY, "id as report_id", "arrived as fetched", "buy", "sell"
    )
    quotes_df = quote_source_df.filter("is_quote").selectExpr(
        *SYMBOL_DATE_KEY, "id as file_id", "record_no", "arrived as landed", "volume"
    )
    # Join on 48-hour time buckets. A report's window spans two, so much older quotes are never compared.
    bucket_template = f"floor(({{}}) / {2 * _MAX_GAP_MICROS}BD)"
    report_buckets = ", ".join(
        bucket_template.format(f"fetched {sign} {_MAX_GAP_MICROS}") for sign in "-+"
    )
    reports_df = reports_df.selectExpr(
        "*", f"explode(array({report_buckets})) as spell"
    )
    quotes_df = quotes_df.selectExpr(
        "*", f"{bucket_template.format('landed')} as spell"
    )
    return (
        skew_many_to_many_join(reports_df, quotes_df, [*SYMBOL_DATE_KEY, "spell"])
        .filter(f"abs(fetched - landed) <= {_MAX_GAP_MICROS}")
        .select(
            "report_id",
            "file_id",
            "record_no",
            *SYMBOL_DATE_KEY,
            "volume",
            "buy",
            "sell",
        )
        .withColumn("agrees", F.expr("buy = volume and sell = volume"))
    )
