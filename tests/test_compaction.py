"""Tests for small-batch compaction and for bucket pruning when reading a store by symbol."""

import json
import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.catalog import expected_rows
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    collect_rows,
    settings,
    write_table,
)
from tickerloom import filesystem
from tickerloom.jobs import brokers, maintenance, quotes, screening
from tickerloom.settings import MAX_LIVE_BATCHES
from tickerloom.sinks.compaction import select_batches_to_compact
from tickerloom.sinks.stores import broker_store, price_store, read_trades
from tickerloom.sinks.table import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, f"{tmp_path}/a table", "key bigint, version bigint", key=["key"]
    )


def make_versioned_df(spark, keys, version):
    return spark.createDataFrame(
        pa.table({"key": keys, "version": [version] * len(keys)})
    )


def get_data_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def corrupt_other_buckets(store_path, symbol):
    """Corrupt every file outside the symbol's bucket and return the number of buckets affected."""
    files = list(get_data_file_mtimes(store_path))
    symbols_by_file = {
        file: pq.ParquetFile(file).read()["symbol"].to_pylist() for file in files
    }
    [target_bucket] = {
        file.parent.name for file in files if symbol in symbols_by_file[file]
    }
    other_files = [file for file in files if file.parent.name != target_bucket]
    for file in other_files:
        file.write_bytes(b"spoilt for the test, so that reading it would fail")
    return len({file.parent.name for file in other_files})


@pytest.mark.parametrize("spread", [0, 2], ids=["equal batches", "very uneven batches"])
def test_write_amplification_is_bounded(spread):
    rng = random.Random(1)
    batch_sizes = {0: 10**12}
    bytes_added = 0
    bytes_rewritten = 0
    for batch_no in range(1, 20_000):
        batch_sizes[batch_no] = math.ceil(1000 * rng.lognormvariate(0, spread))
        bytes_added += batch_sizes[batch_no]
        if len(batch_sizes) > 64:
            batch_sizes[-batch_no] = sum(
                map(batch_sizes.pop, select_batches_to_compact(batch_sizes))
            )
            bytes_rewritten += batch_sizes[-batch_no]
        assert len(batch_sizes) <= 64
    assert 0 in batch_sizes
    assert bytes_rewritten < 5 * bytes_added


@pytest.mark.parametrize("seed", [1, 2])
def test_merging_arbitrary_batches_preserves_rows(spark, table, seed):
    rng, expected = random.Random(seed), []
    for version in range(12):
        keys = rng.choices(range(5), k=3)
        if rng.random() < 0.5:
            table.append(make_versioned_df(spark, keys, version))
        else:
            table.upsert(make_versioned_df(spark, keys, version))
            expected = [row for row in expected if row[0] not in keys]
        expected += [(key, version) for key in keys]
        if version > 2 and version % 2:
            table.merge(rng.sample(table.batch_numbers(), 2))
            assert_same_rows(Table.open(spark, table.location).read(), expected)


def test_compaction_rewrites_only_small_batches(spark, table):
    for version, n_rows in enumerate([100, 2, 100, 3, 1]):
        table.append(make_versioned_df(spark, [7] * n_rows, version))
    original_df = table.read()
    large_batch_mtimes = get_data_file_mtimes(f"{table.location}/batch_no=3")
    for _ in range(2):
        assert_same_rows(maintenance.compact_table(spark, table.location), original_df)
    batches_df = maintenance.list_batches(spark, table.location)
    assert collect_rows(batches_df.select("batch_no", "n_rows")) == [
        (1, 100),
        (3, 100),
        (6, 6),
    ]
    assert get_data_file_mtimes(f"{table.location}/batch_no=3") == large_batch_mtimes
    assert len(get_data_file_mtimes(f"{table.location}/batch_no=6")) == 1
    assert {row.version for row in table.read_traced(after=3).collect()} == {3, 4}

    assert_same_rows(
        maintenance.compact_table(spark, table.location, small_rows=101), original_df
    )
    assert table.batch_numbers() == [7]


@pytest.mark.parametrize("step", ["_table.json", "_keeps.json", "_restarts"])
@pytest.mark.parametrize("is_done", [False, True], ids=["before", "after"])
def test_compaction_recovers_from_crash_at_any_step(spark, table, step, is_done):
    for version, n_rows in enumerate([20, 1, 1]):
        table.append(make_versioned_df(spark, [7] * n_rows, version))
    expected = collect_rows(table.read())
    original_create_text = filesystem.create_text

    def crash_at_step(spark, location, text):
        if is_done or step not in location.removeprefix(table.location):
            original_create_text(spark, location, text)
        if step in location.removeprefix(table.location):
            raise SimulatedCrash

    with mock.patch.object(filesystem, "create_text", crash_at_step), pytest.raises(
        SimulatedCrash
    ):
        maintenance.compact_table(spark, table.location)
    assert_same_rows(table.read(), expected)
    table.append(make_versioned_df(spark, [8], 8))
    assert_same_rows(
        maintenance.compact_table(spark, table.location), [*expected, (8, 8)]
    )
    assert len(table.batch_numbers()) == 2


def test_auto_compaction_does_not_rewrite_initial_history(spark, awkward_dir, tmp_path):
    with settings(spark, {MAX_LIVE_BATCHES.name: "3"}):
        store = price_store(spark, f"{tmp_path}/store")
    store.start_from(f"{awkward_dir}/daily_bars.parquet")
    initial_count = store.read().count()
    for day in range(1, 7):
        bar = "A", date(2025, 1, day), *[Decimal(day)] * 4, 1
        store.append(create_df(spark, "daily_bars", [bar]))
        assert len(store.batch_numbers()) <= 3
    assert store.batch_numbers()[0] == 1
    assert store.read().count() == initial_count + 6


def test_single_symbol_watchlist_reads_one_bucket(
    spark, awkward_tables, awkward_dir, tmp_path
):
    store = price_store(spark, f"{tmp_path}/store")
    bars = awkward_tables["daily_bars"]
    for batch in (bars[200:], bars[:100], bars[100:200]):
        store.append(create_df(spark, "daily_bars", batch))
    maintenance.compact_table(spark, store.location)
    symbol = expected_rows("breakout_screen", awkward_dir)[0][0]
    Path(tmp_path, "list.csv").write_text(f'"{symbol}",A')
    assert corrupt_other_buckets(store.location, symbol) > 5

    paths = f"{tmp_path}/list.csv", store.location, f"{tmp_path}/out"
    for query_name, job in (
        ("breakout_screen", screening.screen_watchlist),
        ("breakout_candles", screening.export_candles),
    ):
        expected = [
            row for row in expected_rows(query_name, awkward_dir) if row[0] == symbol
        ]
        assert_same_rows(job(spark, *paths), expected)
    n_bars = sum(bar[0] == symbol for bar in bars)
    assert screening.export_histories(spark, *paths).count() == n_bars


def test_single_symbol_broker_lookup_reads_one_bucket(spark, awkward_tables, tmp_path):
    store = broker_store(spark, f"{tmp_path}/store")
    trades = awkward_tables["broker_trades"][:400]
    for batch in (trades[100:], trades[:50], trades[50:100]):
        store.append(create_df(spark, "broker_trades", batch))
    maintenance.compact_table(spark, store.location)
    assert corrupt_other_buckets(store.location, "0007") == 3

    expected = [trade for trade in trades if trade[0] == "0007"]
    watchlist_df = create_df(spark, "watchlist", [("0007", None)] * 200)
    assert_same_rows(
        read_trades(spark, store.location, watchlist_df).filter("symbol = '0007'"),
        expected,
    )
    view_df = maintenance.view_table(spark, store.location, symbols=["0007"])
    assert_same_rows(view_df.drop("report_id", "record_no"), expected)


def test_single_symbol_correction_reads_one_bucket(spark, awkward_dir, tmp_path):
    def write_snapshot(file_id, close):
        prices = {
            f"{name}Price": close
            for name in ("Opening", "Highest", "Lowest", "Closing")
        }
        body = json.dumps([{"Code": "0007", "TradeVolume": "1", **prices}])
        file_row = (
            file_id,
            "A",
            "trading_2025-01-06",
            datetime(2025, 1, 6, file_id, tzinfo=UTC),
            body,
        )
        return write_table(tmp_path / str(file_id), "quote_files", [file_row])

    store_path = f"{tmp_path}/store"
    quotes.merge_quotes_by_date(
        spark, write_snapshot(1, "5"), store_path, f"{awkward_dir}/daily_bars.parquet"
    )
    assert corrupt_other_buckets(store_path, "0007") > 5
    quotes.merge_quotes_by_date(spark, write_snapshot(2, "6"), store_path)
    bars_df = maintenance.view_table(
        spark, store_path, "trade_date = '2025-01-06'", ["0007"]
    )
    assert collect_rows(bars_df.select("close_price", "outcome")) == [(6, "updated")]


def test_single_symbol_repair_reads_one_bucket(
    spark, awkward_tables, awkward_dir, tmp_path
):
    store = broker_store(spark, f"{tmp_path}/store")
    store.append(create_df(spark, "broker_trades", awkward_tables["broker_trades"]))
    repairs = expected_rows("repair_broker_days", awkward_dir)
    symbol = repairs[0][0]
    assert corrupt_other_buckets(store.location, symbol) == 3

    symbol_reports = [
        report for report in awkward_tables["broker_reports"] if report[1] == symbol
    ]
    actual_df = brokers.repair_days(
        spark, write_table(tmp_path, "broker_reports", symbol_reports), store.location
    )
    assert_same_rows(actual_df, [repair for repair in repairs if repair[0] == symbol])
