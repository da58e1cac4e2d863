"""Tests for withdrawing misdated snapshots, using synthetic data."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import assert_same_rows, collect_rows, stopping_after, write_table
from tickerloom.jobs import maintenance, quotes
from tickerloom.jobs.withdrawals import withdraw_misdated
from tickerloom.sinks.stores import (
    exclude_withdrawn_files,
    price_store,
    withdrawn_files_table,
)

NOON = datetime(2024, 1, 8, 12, tzinfo=UTC)
SELECTED_COLUMNS = "close_price", "day(trade_date)", "file_id"
REPAIRED_ROWS = [(1, 4, 4), (2, 8, 1), (3, 4, 4)]


def make_snapshot(*closes):
    return json.dumps(
        [{"Code": "0050", "ClosingPrice": str(close)} for close in closes]
    )


@pytest.fixture
def places(spark, tmp_path):
    """Load the test snapshots and return the snapshot and store paths.

    File 2 duplicates file 1 under an earlier date, so deduplication keeps both bars from file 2.
    """
    snapshots = [
        ("A", "06", make_snapshot(1, 2)),
        ("A", "08", make_snapshot(1, 2)),
        ("A", "02", make_snapshot(1, 2)),
        ("A", "08", make_snapshot(1, 2)),
        ("A", "04", make_snapshot(1, 3)),
        ("B", "09", make_snapshot(1, 2)),
    ]
    files = [
        (file_id, board, f"trading_2024-01-{day}", NOON + timedelta(file_id), body)
        for file_id, (board, day, body) in enumerate(snapshots)
    ]
    paths = write_table(tmp_path, "quote_files", files), f"{tmp_path}/store"
    loaded_df = quotes.load_quotes(spark, *paths).selectExpr(*SELECTED_COLUMNS)
    assert_same_rows(loaded_df, [(1, 2, 2), (2, 2, 2), (3, 4, 4)])
    return paths


def test_restored_bars_survive_reload_and_compaction(spark, places):
    changes_df = withdraw_misdated(spark, *places).selectExpr(
        "outcome", *SELECTED_COLUMNS
    )
    assert_same_rows(
        changes_df,
        [
            ("removed", 1, 2, 2),
            ("removed", 2, 2, 2),
            ("restored", 1, 4, 4),
            ("restored", 2, 8, 1),
        ],
    )
    assert withdraw_misdated(spark, *places).collect() == []
    assert_same_rows(
        quotes.load_quotes(spark, *places).selectExpr(*SELECTED_COLUMNS), REPAIRED_ROWS
    )
    assert_same_rows(
        maintenance.compact_table(spark, places[1], 3).selectExpr(*SELECTED_COLUMNS),
        REPAIRED_ROWS,
    )
    remaining_files_df = exclude_withdrawn_files(
        spark.read.parquet(places[0]), places[1]
    )
    assert {row.file_id for row in remaining_files_df.collect()} == {0, 1, 3, 4, 5}


def test_interrupted_withdrawal_completes_on_rerun(spark, places):
    with stopping_after(1):
        withdraw_misdated(spark, *places)
    assert_same_rows(
        price_store(spark, places[1]).read().selectExpr(*SELECTED_COLUMNS),
        REPAIRED_ROWS,
    )
    for _ in range(2):
        withdraw_misdated(spark, *places)
    withdrawn_df = withdrawn_files_table(spark, places[1]).read()
    assert collect_rows(
        withdrawn_df.selectExpr("file_id", "day(true_date)", "original_id")
    ) == [(2, 8, 1)]
