"""Tests that streaming jobs match the batch result across micro-batches, failures and restarts."""

import re
from pathlib import Path

import pytest

from tests.catalog import expected_rows
from tests.support import assert_same_rows, land_file, settings, stopping_after
from tickerloom.jobs.maintenance import adopt_history
from tickerloom.operators.broker_loads import aggregate_daily_totals
from tickerloom.settings import MAX_LIVE_BATCHES
from tickerloom.sinks.quarantine import quarantine_table
from tickerloom.sinks.table import Table
from tickerloom.sources.tables import table_path
from tickerloom.streaming import aggregates, alerts, ingest, matching, ratios
from tickerloom.streaming.runner import TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def split_into_thirds(rows):
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def sort_by_arrival(rows):
    return sorted(rows, key=lambda row: (row[3], row[0]))


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def watchlist(awkward_dir):
    return table_path(awkward_dir, "watchlist")


@pytest.fixture
def stream_roughly(tmp_path):
    """Run a job on three files, injecting a failure after each write of its second micro-batch."""

    def run_with_failures(job, table_name, rows, writes_per_batch):
        first_chunk, *remaining_chunks = split_into_thirds(rows)
        input_path = land_file(tmp_path, table_name, first_chunk, 0)
        job(input_path)
        for file_no, chunk in enumerate(remaining_chunks, 1):
            land_file(tmp_path, table_name, chunk, file_no)
        for n_writes in range(1, writes_per_batch + 1):
            with stopping_after(n_writes):
                job(input_path)
        return job(input_path)

    return run_with_failures


def test_quote_ingestion_recovers_from_failures(
    spark, awkward_tables, awkward_dir, output, stream_roughly
):
    adopt_history(spark, "prices", table_path(awkward_dir, "daily_bars"), output)
    stored_df = stream_roughly(
        lambda input_path: ingest.ingest_quotes(
            spark, input_path, output, ONE_FILE_PER_BATCH
        ),
        "quote_files",
        sort_by_arrival(awkward_tables["quote_files"]),
        writes_per_batch=2,
    )
    ingested_df = stored_df.filter("file_id is not null")
    assert_same_rows(ingested_df, expected_rows("ingest_quotes_stream", awkward_dir))
    quarantined_df = quarantine_table(spark, output).read()
    assert 0 < quarantined_df.count() == quarantined_df.distinct().count()


def test_broker_report_ingestion_recovers_from_failures(
    spark, awkward_tables, awkward_dir, watchlist, output, stream_roughly
):
    adopt_history(spark, "brokers", table_path(awkward_dir, "broker_trades"), output)
    stored_df = stream_roughly(
        lambda input_path: ingest.ingest_reports(
            spark, watchlist, input_path, output, ONE_FILE_PER_BATCH
        ),
        "broker_reports",
        sort_by_arrival(awkward_tables["broker_reports"]),
        writes_per_batch=2,
    )
    daily_totals_df = aggregate_daily_totals(stored_df, "max(report_id)")
    assert_same_rows(
        daily_totals_df, expected_rows("ingest_broker_stream", awkward_dir)
    )


def test_late_bars_revise_alerts(
    spark, awkward_tables, awkward_dir, watchlist, output, stream_roughly
):
    active_alerts_df = stream_roughly(
        lambda input_path: alerts.alert_on_breakouts(
            spark, watchlist, input_path, output, ONE_FILE_PER_BATCH
        ),
        "daily_bars",
        awkward_tables["daily_bars"],
        writes_per_batch=3,
    )
    assert_same_rows(
        active_alerts_df, expected_rows("stream_breakout_alerts", awkward_dir)
    )
    assert (
        alerts.alert_table(spark, output).read().filter("not is_standing").count() > 0
    )


@pytest.mark.parametrize(
    ("name", "job", "source", "n_writes"),
    [
        ("stream_latest_quotes", aggregates.track_latest_quotes, "quote_files", 1),
        (
            "stream_broker_weekly_flows",
            aggregates.track_weekly_flows,
            "broker_trades",
            1,
        ),
        (
            "stream_statement_ratios",
            ratios.track_statement_ratios,
            "statement_pages",
            2,
        ),
    ],
)
def test_handles_out_of_order_input(
    spark,
    awkward_tables,
    awkward_dir,
    output,
    stream_roughly,
    name,
    job,
    source,
    n_writes,
):
    result_df = stream_roughly(
        lambda input_path: job(spark, input_path, output, ONE_FILE_PER_BATCH),
        source,
        awkward_tables[source],
        n_writes,
    )
    assert_same_rows(result_df, expected_rows(name, awkward_dir))


def test_report_coverage_recovers_from_failures(
    spark, awkward_tables, awkward_dir, watchlist, output, stream_roughly
):
    def run_job(input_path):
        return aggregates.track_report_coverage(
            spark, watchlist, input_path, output, ONE_FILE_PER_BATCH
        )

    coverage_df = stream_roughly(
        run_job,
        "broker_reports",
        awkward_tables["broker_reports"],
        writes_per_batch=2,
    )
    assert_same_rows(coverage_df, expected_rows("stream_report_coverage", awkward_dir))


def test_feeds_match_across_batches(
    spark, awkward_tables, awkward_dir, tmp_path, output
):
    feeds = {
        name: split_into_thirds(awkward_tables[name])
        for name in ("quote_files", "broker_reports")
    }
    for file_no, n_writes in enumerate([1, 2, 1]):
        input_paths = [
            land_file(tmp_path, name, chunks[file_no], file_no)
            for name, chunks in feeds.items()
        ]
        with stopping_after(n_writes):
            matching.match_feeds(spark, *input_paths, output)
        matches_df = matching.match_feeds(spark, *input_paths, output)
    assert_same_rows(
        matches_df, expected_rows("stream_quote_broker_match", awkward_dir)
    )


@pytest.mark.parametrize(
    ("name", "job", "static", "source", "side_table"),
    [
        (
            "stream_breakout_alerts",
            alerts.alert_on_breakouts,
            "watchlist",
            "daily_bars",
            "bars",
        ),
        (
            "stream_report_coverage",
            aggregates.track_report_coverage,
            "watchlist",
            "broker_reports",
            "reports",
        ),
        (
            "stream_quote_broker_match",
            matching.match_feeds,
            "quote_files",
            "broker_reports",
            "arrivals",
        ),
    ],
)
def test_live_batches_stay_bounded_and_no_state_store_is_used(
    spark,
    awkward_tables,
    awkward_dir,
    tmp_path,
    output,
    name,
    job,
    static,
    source,
    side_table,
):
    for file_no in range(6):
        input_path = land_file(
            tmp_path, source, awkward_tables[source][file_no::6], file_no
        )
    with settings(spark, {MAX_LIVE_BATCHES.name: "2"}):
        result_df = job(
            spark,
            table_path(awkward_dir, static),
            input_path,
            output,
            ONE_FILE_PER_BATCH,
        )
    assert_same_rows(result_df, expected_rows(name, awkward_dir))
    assert not Path(output, "checkpoint/state").exists()
    for location in (output, f"{output}/{side_table}"):
        input_files = " ".join(Table.open(spark, location).read().inputFiles())
        assert len(set(re.findall(r"batch_no=\d+", input_files))) <= 2
