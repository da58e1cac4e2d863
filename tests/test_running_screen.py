"""Tests that the incremental screen matches a full recompute without rescanning history."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest

from tests.catalog import expected_rows
from tests.support import assert_same_rows, create_df, collect_rows, write_table
from tickerloom.jobs import maintenance, screening
from tickerloom.operators import running_screen, screen
from tickerloom.operators.screen import Rule
from tickerloom.sinks.stores import price_store
from tickerloom.sinks.table import Table


def make_bar(symbol, day, close):
    return (
        symbol,
        date(2024, 1, 1) + timedelta(day),
        Decimal(day),
        0,
        0,
        Decimal(close),
        1,
    )


@pytest.fixture
def store(spark, tmp_path):
    return price_store(spark, f"{tmp_path}/store")


def test_build_states_computes_running_sums(spark):
    # Closes 1, 2 and 3 have dropped out of the six-bar recent window. They contribute to the
    # two-bar averages ending at bar 2, at bars 2 and 3, and at bars 3 and 4, respectively.
    bars_df = create_df(
        spark,
        "daily_bars",
        [make_bar("A", n, Decimal(n) / 10_000) for n in range(1, 10)],
    )
    [state] = running_screen.build_states(bars_df, Rule(2, 3)).collect()
    assert (state.level, state.moment) == (
        1 + 2 * 2 + 3 * 2,
        2 * (1 * 2 + 2 * 5 + 3 * 7),
    )
    assert [bar.open_price for bar in state.recent] == [4, 5, 6, 7, 8, 9]


@pytest.mark.parametrize("rule", [Rule(1, 2), Rule(3, 8)], ids=["1 and 2", "3 and 8"])
def test_incremental_updates_match_full_recompute(spark, store, rule):
    rng, outcomes = random.Random(1), set()
    for batch_no in range(5):
        days = range(4 * batch_no, 4 * batch_no + 4)
        bars = [
            make_bar(symbol, day, rng.randrange(9)) for symbol in "ABC" for day in days
        ]
        bars += [make_bar("flat", day, 7) for day in days]
        bars += [make_bar("dear", day, 10**14 - rng.randint(1, 9)) for day in days]
        bars += [
            make_bar("B", days[0] - 2, 9),
            make_bar("C", -batch_no, 9),
            make_bar(f"new {batch_no}", 0, 1),
        ]
        store.append(create_df(spark, "daily_bars", bars))
        result_df = screening.update_screen(
            spark, store.location, rule.short, rule.long
        )
        assert_same_rows(
            result_df.drop("outcome"), screen.evaluate_latest_bars(store.read(), rule)
        )
        outcomes = set(collect_rows(result_df.select("symbol", "outcome")))
    assert outcomes >= {
        ("A", "extended"),
        ("B", "extended"),
        ("C", "rebuilt"),
        ("new 0", "kept"),
    }


def test_update_without_backfill_does_not_read_history(
    spark, store, awkward_tables, awkward_dir, tmp_path
):
    bars = awkward_tables["daily_bars"]
    cutoff = date(2024, 4, 20)
    history_path = write_table(
        tmp_path, "daily_bars", [bar for bar in bars if bar[1] < cutoff]
    )
    store.start_from(history_path)
    screening.update_screen(spark, store.location)
    store.append(
        create_df(spark, "daily_bars", [bar for bar in bars if bar[1] >= cutoff])
    )
    Path(history_path).write_bytes(
        b"spoilt for the test, so that reading it would fail"
    )

    paths = f"{awkward_dir}/watchlist.parquet", store.location, f"{tmp_path}/hits"
    expected_hits = expected_rows("breakout_screen", awkward_dir)
    assert_same_rows(screening.screen_watchlist(spark, *paths), expected_hits)
    diagnostics_df = screening.update_screen(spark, store.location).drop(
        "close_price", "outcome"
    )
    assert_same_rows(diagnostics_df, expected_rows("screen_diagnostics", awkward_dir))
    assert_same_rows(screening.screen_watchlist(spark, *paths), expected_hits)


def test_compaction_upsert_and_rewrite_do_not_double_count_bars(spark, store):
    def update_and_verify():
        result_df = screening.update_screen(spark, store.location, 2, 3)
        assert_same_rows(
            result_df.drop("outcome"),
            screen.evaluate_latest_bars(store.read(), Rule(2, 3)),
        )
        return dict(collect_rows(result_df.select("symbol", "outcome")))

    store.append(
        create_df(
            spark,
            "daily_bars",
            [make_bar(s, n, n * n) for s in "ABC" for n in range(9)],
        )
    )
    update_and_verify()
    store.append(create_df(spark, "daily_bars", [make_bar("A", 9, 5)]))
    store.upsert(
        create_df(
            spark, "daily_bars", [("B", date(2025, 1, 1), *make_bar("B", 1, 1)[2:])]
        )
    )
    maintenance.compact_table(spark, store.location, small_rows=100)
    assert update_and_verify() == {"A": "extended", "B": "rebuilt", "C": "kept"}
    maintenance.rewrite_table(spark, store.location)
    assert set(update_and_verify().values()) == {"rebuilt"}


def test_batch_appended_during_update_is_counted_once(spark, store):
    store.append(create_df(spark, "daily_bars", [make_bar("A", 0, 1)]))
    original_read_traced = Table.read_traced

    def append_then_read(table, *args):
        if table.location == store.location:
            store.append(create_df(spark, "daily_bars", [make_bar("A", 1, 2)]))
        return original_read_traced(table, *args)

    with mock.patch.object(Table, "read_traced", append_then_read):
        assert screening.update_screen(spark, store.location).first().n_bars == 1
    assert screening.update_screen(spark, store.location).first().n_bars == 2
