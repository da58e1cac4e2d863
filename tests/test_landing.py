"""Landing directory file discovery, using synthetic files of varying age, size and layout."""

import json
import os
from pathlib import Path
from unittest import mock

import pytest

from tests.catalog import expected_rows
from tests.support import assert_same_rows, create_df, collect_rows, stopping_after
from tickerloom.jobs import quotes
from tickerloom.sinks.quarantine import quarantine_table
from tickerloom.sources import feeds, listing
from tickerloom.sources.tables import table_path
from tickerloom.streaming import alerts, ingest, ratios, runner
from tickerloom.streaming.aggregates import (
    track_latest_quotes,
    track_report_coverage,
    track_weekly_flows,
)

SECONDS_PER_DAY = 86_400
TODAY_EPOCH_SECONDS = 1_726_000_000


@pytest.fixture
def put(tmp_path):
    def write_file(name, text, days_old=0):
        path = Path(tmp_path, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (TODAY_EPOCH_SECONDS - days_old * SECONDS_PER_DAY,) * 2)

    return write_file


def make_snapshot(close):
    return json.dumps([{"Code": "0050", "ClosingPrice": str(close)}])


def read_quarantine_reasons(spark, location):
    return sorted(
        row.reason for row in quarantine_table(spark, location).read().collect()
    )


def test_snapshots_of_any_age_load_once_after_restart(spark, tmp_path, put):
    paths = f"{tmp_path}/quotes", f"{tmp_path}/store"
    for close, days_old in enumerate([0, 8, 366, 15_000], 1):
        put(f"quotes/trading_2024-01-0{close}", make_snapshot(close), days_old)
        ingest.ingest_quotes(spark, *paths)
    stored_df = ingest.ingest_quotes(spark, *paths)
    assert_same_rows(stored_df.select("close_price"), [(1,), (2,), (3,), (4,)])


def test_old_report_loads_after_restart(spark, tmp_path, put):
    put("list.csv", "0050,A")
    paths = f"{tmp_path}/list.csv", f"{tmp_path}/reports", f"{tmp_path}/store"
    for day, days_old in [("2024-09-10", 0), ("2023-09-08", 368)]:
        put(f"reports/{day}/0050.csv", f"t\nt\nt\n1,1020A,34.5,{days_old},0", days_old)
        stored_df = ingest.ingest_reports(spark, *paths)
    assert_same_rows(
        stored_df.selectExpr("year(trade_date)", "buy"), [(2024, 0), (2023, 368)]
    )


@pytest.mark.parametrize("task_entries", [1, 10_000], ids=["level by level", "at once"])
def test_list_files_matches_spark_scan_plus_empty_files(
    spark, tmp_path, put, task_entries
):
    for name in [
        "top",
        "a/b/c/deep",
        "a/b/50% +元.html",
        "_k=v/kept",
        "a/_SUCCESS",
        ".git/x",
    ]:
        put(f"a tree/{name}", name)
    put("a tree/a/upload._COPYING_", "half")
    put("a tree/a/b/empty", "")
    root_dir = f"{tmp_path}/a tree"
    scanned_df = spark.read.load(root_dir, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )
    listed_df = listing.list_files(spark, root_dir, task_entries)
    assert_same_rows(listed_df.filter("length > 0"), scanned_df)
    assert collect_rows(listed_df.filter("length = 0").select("path")) == [
        (f"file:{root_dir}/a/b/empty",)
    ]
    assert listing.list_files(spark, f"{root_dir}/top").count() == 1


def test_batch_load_finds_empty_files_without_collecting_paths(spark, tmp_path, put):
    put("quotes/A/trading_2024-01-02", make_snapshot(1))
    put("quotes/A/trading_2024-01-03", "")
    with mock.patch.object(type(spark.range(1)), "inputFiles", None):
        assert (
            quotes.load_quotes(spark, f"{tmp_path}/quotes", f"{tmp_path}/store").count()
            == 1
        )
    assert read_quarantine_reasons(spark, f"{tmp_path}/store") == ["bad_body"]


def test_micro_batch_includes_its_empty_files_without_directory_listing(
    spark, tmp_path, put
):
    names = [f"{n:02} 50%+元" for n in range(12)]
    for n, name in enumerate(names):
        put(f"quotes/A/{name}", "" if n % 3 == 0 else "[]", days_old=100 - n)
    batches = []
    with mock.patch.object(feeds, "list_files", None):
        runner.for_each_feed_batch(
            spark,
            f"{tmp_path}/quotes",
            "quote_files",
            lambda batch_df: batches.append(
                collect_rows(batch_df.select("file_name", "body"))
            ),
            f"{tmp_path}/a store",
            runner.TriggerConfig(files_per_batch=1),
        )
    assert batches == [
        [(name, "" if n % 3 == 0 else "[]")] for n, name in enumerate(names)
    ]


def test_empty_file_is_quarantined_once_despite_crash(spark, tmp_path, put):
    paths = f"{tmp_path}/quotes", f"{tmp_path}/store"
    put("quotes/trading_2024-01-02", "")
    with stopping_after(1):
        ingest.ingest_quotes(spark, *paths)
    ingest.ingest_quotes(spark, *paths)
    quotes.load_quotes(spark, *paths)
    assert read_quarantine_reasons(spark, paths[1]) == ["bad_body"]


def write_partitioned(spark, tables, name, partition_column, base_dir):
    df = create_df(spark, name, tables[name]).coalesce(1)
    df.write.parquet(table_path(str(base_dir), name), "append", partition_column)
    return table_path(str(base_dir), name)


@pytest.mark.parametrize(
    ("name", "job", "source", "column"),
    [
        (
            "stream_broker_weekly_flows",
            track_weekly_flows,
            "broker_trades",
            "trade_date",
        ),
        ("stream_latest_quotes", track_latest_quotes, "quote_files", "board"),
        (
            "stream_statement_ratios",
            ratios.track_statement_ratios,
            "statement_pages",
            "kind",
        ),
        ("stream_breakout_alerts", alerts.alert_on_breakouts, "daily_bars", "volume"),
        (
            "stream_report_coverage",
            track_report_coverage,
            "broker_reports",
            "fetched_at",
        ),
    ],
)
def test_streams_from_partitioned_table(
    spark, awkward_tables, awkward_dir, tmp_path, name, job, source, column
):
    landing_path = write_partitioned(spark, awkward_tables, source, column, tmp_path)
    needs_watchlist = source in ("daily_bars", "broker_reports")
    watchlist_args = [table_path(awkward_dir, "watchlist")] if needs_watchlist else []
    result_df = job(spark, *watchlist_args, landing_path, f"{tmp_path}/output")
    assert_same_rows(result_df, expected_rows(name, awkward_dir))


def test_long_running_stream_waits_for_partition_discovery(
    spark, awkward_tables, tmp_path
):
    def write_during_sleep(_):
        write_partitioned(spark, awkward_tables, "quote_files", "board", tmp_path)

    Path(tmp_path, "quote_files.parquet").mkdir()
    with mock.patch.object(runner, "time", mock.Mock(sleep=write_during_sleep)):
        interval_trigger = runner.TriggerConfig(interval="1 second")
        stream_df = runner.read_landing_stream(
            spark, f"{tmp_path}/quote_files.parquet", "quote_files", interval_trigger
        )
    processed_rows = []
    runner.for_each_batch(
        stream_df,
        lambda batch_df: processed_rows.extend(collect_rows(batch_df)),
        f"{tmp_path}/output",
        runner.CATCH_UP,
    )
    assert_same_rows(processed_rows, awkward_tables["quote_files"])
