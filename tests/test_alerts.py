"""Alerts computed from running sums match a full-history screen without sorting the history."""

import random
from datetime import date, timedelta
from decimal import Decimal
from unittest import mock

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    land_file,
    collect_rows,
    stopping_after,
    write_table,
)
from tickerloom.operators import running_screen, screen
from tickerloom.sinks.table import Table
from tickerloom.streaming import alerts

SYMBOLS = [f"S{number}" for number in range(40)]


def make_bars(days, symbols=SYMBOLS, base_price=100):
    """Generate bars with noisy, slowly rising closes so that the moving averages cross often."""

    def make_bar(symbol, day):
        close = base_price + day // 4 + random.Random(f"{symbol} {day}").randrange(60)
        return (
            symbol,
            date(2024, 1, 1) + timedelta(day),
            Decimal(day),
            0,
            0,
            Decimal(close),
            1,
        )

    return [make_bar(symbol, day) for symbol in symbols for day in days]


@pytest.mark.parametrize(
    "base", [100, 10**14 - 100], ids=["usual prices", "absurd prices"]
)
def test_incremental_breakouts_match_full_history(spark, base):
    rule = screen.Rule(2, 5)
    history_lengths = dict(zip(SYMBOLS, [0, 1, 4, 6, 7, 30] * 6))
    old_bars, new_bars = [], []
    for symbol, length in history_lengths.items():
        old_bars += make_bars(range(length), [symbol], base)
        new_bars += make_bars(range(length, length + 9), [symbol], base)
    states_df = running_screen.build_states(
        create_df(spark, "daily_bars", old_bars), rule
    )
    actual_df = running_screen.latest_breakouts(
        states_df, create_df(spark, "daily_bars", new_bars), rule
    )
    all_breakouts = collect_rows(
        screen.breakout_history(
            create_df(spark, "daily_bars", old_bars + new_bars), rule
        )
    )
    expected = [row for row in all_breakouts if row[1] >= history_lengths[row[0]]]
    assert len(expected) > 20
    assert_same_rows(actual_df, expected)


def test_only_symbols_with_late_bars_are_rescreened(spark, tmp_path):
    watchlist = write_table(
        tmp_path, "watchlist", [(name, "") for name in (*SYMBOLS, "new")]
    )
    output_path, batches = f"{tmp_path}/alerts", []

    def run_stream():
        return alerts.alert_on_breakouts(
            spark, watchlist, f"{tmp_path}/daily_bars.parquet", output_path
        )

    def land_batch(bars):
        land_file(tmp_path, "daily_bars", bars, len(batches))
        batches.append(bars)

    def compute_expected_alerts():
        bars_df = create_df(spark, "daily_bars", sorted(set().union(*batches)))
        return collect_rows(
            screen.first_breakout_per_run(screen.breakout_history(bars_df))
        )

    land_batch(make_bars(range(1, 81)))
    run_stream()
    with mock.patch.object(
        screen, "scan_in_order", side_effect=AssertionError("a sorted history")
    ):
        land_batch(make_bars([80, 81], [*SYMBOLS, "new"]))
        with stopping_after(2):
            run_stream()
        land_batch(make_bars(range(82, 88)))
        active_alerts = collect_rows(run_stream())
    assert_same_rows(active_alerts, compute_expected_alerts())
    assert {row[1] for row in active_alerts} >= {81, 82, 87}
    assert spark.read.parquet(
        f"{output_path}/batch_no=*/batch_mode=*/part-*"
    ).count() == len(active_alerts)

    land_batch(make_bars([0], ["S1"]) + make_bars([88]))
    assert_same_rows(run_stream(), compute_expected_alerts())
    rebuilt_df = (
        Table.open(spark, f"{output_path}/sums").read().filter("outcome = 'rebuilt'")
    )
    assert collect_rows(rebuilt_df.select("symbol")) == [("S1",)]
