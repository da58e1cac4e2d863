"""Aggregate tables maintained by streaming queries.

No watermark is used, because late data must not be dropped. For quotes and weekly flows, Spark's
state store holds one row per output row, and each micro-batch upserts the rows it changed.
Coverage would need a state row per symbol and day, so it uses a table instead of the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_date
from tickerloom.operators.joins import prune_to_batch_dates
from tickerloom.operators.quote_loads import DATE_ORDER
from tickerloom.operators.watchlist import filter_by_watchlist
from tickerloom.schemas import SYMBOL_DATE_KEY, PRICE_COLUMNS
from tickerloom.sources.broker_reports import parse_reports
from tickerloom.sources.quote_snapshots import filter_accepted_quotes, snapshot_lines
from tickerloom.sources.symbol_list import read_watchlist
from tickerloom.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    for_each_batch,
    for_each_feed_batch,
    read_landing_stream,
    stream_table,
)
from tickerloom.workspace import materialize

_DOWNLOADS_SCHEMA = "report_id bigint, symbol string, trade_date date, is_late boolean, is_usable boolean"
_COVERAGE_SCHEMA = "trade_date date, n_reports bigint, n_late bigint, n_covered bigint, coverage double"


def track_latest_quotes(
    spark: SparkSession, snapshots: str, output: str, pace: TriggerConfig = CATCH_UP
) -> DataFrame:
    """Maintain the latest traded quote per symbol. Corrections overwrite it; backfills do not."""
    files_df = read_landing_stream(spark, snapshots, "quote_files", pace)
    output_columns = [
        f"quote.{name}" for name in ("trade_date", *PRICE_COLUMNS, "volume", "file_id")
    ]
    latest_df = (
        filter_accepted_quotes(snapshot_lines(files_df))
        .filter("close_price > 0")
        .groupBy("symbol")
        .agg(F.max(F.struct(*DATE_ORDER, *PRICE_COLUMNS, "volume")).alias("quote"))
        .select("symbol", *output_columns)
    )
    return _upsert_aggregate_stream(latest_df, ["symbol"], output, pace)


def track_weekly_flows(
    spark: SparkSession, trades: str, output: str, pace: TriggerConfig = CATCH_UP
) -> DataFrame:
    """Maintain buy volume, sell volume and net value per broker and week (Monday to Sunday)."""
    flows_df = (
        read_landing_stream(spark, trades, "broker_trades", pace)
        .groupBy("broker", F.trunc("trade_date", "week").alias("week_start"))
        .agg(
            F.expr("count(*) as n_records"),
            F.expr("sum(buy) as buy"),
            F.expr("sum(sell) as sell"),
            F.expr("sum(price * (buy - sell)) as net_value"),
        )
    )
    return _upsert_aggregate_stream(flows_df, ["broker", "week_start"], output, pace)


def track_report_coverage(
    spark: SparkSession,
    watchlist: str,
    reports: str,
    output: str,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain daily download counts and the fraction of the watchlist with a usable report.

    One row per download is stored in `reports` under `output`, partitioned by date. Each
    micro-batch appends the downloads not yet stored and recomputes the totals for its dates.
    """
    watchlist_df = read_watchlist(spark, watchlist)
    n_symbols = watchlist_df.selectExpr("count(distinct symbol)").first()[0]
    downloads_table = stream_table(
        spark, f"{output}/reports", _DOWNLOADS_SCHEMA, partition_by=["trade_date"]
    )
    coverage_table = stream_table(spark, output, _COVERAGE_SCHEMA, key=["trade_date"])

    def update_coverage(batch_df: DataFrame) -> None:
        downloads_df = materialize(
            parse_reports(batch_df)
            .filter("trade_date is not null")
            .withColumn("is_late", utc_date("fetched_at") > F.col("trade_date"))
            .selectExpr(
                "report_id", *SYMBOL_DATE_KEY, "is_late", "reason is null as is_usable"
            )
        )
        existing_df = prune_to_batch_dates(downloads_df, downloads_table.read())
        new_df = downloads_table.append(
            filter_by_watchlist(downloads_df, watchlist_df).join(
                existing_df, "report_id", "left_anti"
            )
        )
        totals_df = (
            existing_df.unionByName(new_df)
            .groupBy("trade_date")
            .agg(
                F.expr("count(*) as n_reports"),
                F.expr("count_if(is_late) as n_late"),
                F.expr("count(distinct if(is_usable, symbol, null)) as n_covered"),
            )
        )
        coverage_table.upsert(
            totals_df.selectExpr("*", f"try_divide(n_covered, {n_symbols}) as coverage")
        )

    for_each_feed_batch(spark, reports, "broker_reports", update_coverage, output, pace)
    return coverage_table.read()


def _upsert_aggregate_stream(
    aggregate_df: DataFrame, key_columns: list[str], output: str, pace: TriggerConfig
) -> DataFrame:
    table = stream_table(
        aggregate_df.sparkSession,
        output,
        aggregate_df.schema,
        key=key_columns,
        sort_by=key_columns,
    )
    for_each_batch(aggregate_df, table.upsert, output, pace)
    return table.read()
