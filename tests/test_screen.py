"""Tests for the breakout screen on short price series with hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_rows
from tickerloom.operators import backtest, screen

# Case name -> (closing prices, whether the last bar passes the screen).
CASES = {
    "shortest": ([100] * 62 + [110], True),
    "one bar short": ([100] * 61 + [110], False),
    "dip against the latest long average": ([100] * 69 + [110], True),
    "flat": (["100.1"] * 70, False),
    "dip at the edge of the lookback": ([100] * 66 + [110] * 4, True),
    "dip past the lookback": ([100] * 65 + [110] * 5, False),
    "old decline": ([200] * 30 + [100] * 69 + [110], False),
    "mirror image, so no slope": ([110] + [100] * 69 + [110], False),
    "tiny": ([100] * 4, False),
}


def make_price_series(symbol, closes, scale=1):
    start = date(2023, 1, 1)
    return [
        (symbol, start + timedelta(n), *[Decimal(n)] * 3, Decimal(close) * scale, 1)
        for n, close in enumerate(closes)
    ]


@pytest.mark.parametrize(
    "scale", [1, 4 * 10**11], ids=["usual prices", "near the type's limit"]
)
def test_screen_matches_hand_computed_cases(spark, scale):
    rows = [
        bar
        for name, (closes, _) in CASES.items()
        for bar in make_price_series(name, closes, scale)
    ]
    bars_df = create_df(spark, "daily_bars", rows[::-1])
    expected_symbols = {name for name, (_, passes) in CASES.items() if passes}

    assert {
        row.symbol
        for row in screen.hits(screen.evaluate_latest_bars(bars_df)).collect()
    } == expected_symbols
    history = screen.breakout_history(bars_df).collect()
    assert {
        row.symbol for row in history if row.bar_no == len(CASES[row.symbol][0])
    } == expected_symbols


def test_slope_and_moving_averages_of_linear_series(spark):
    bars_df = create_df(
        spark,
        "daily_bars",
        make_price_series("line", range(0, 300, 3))
        + make_price_series("short", range(5)),
    )
    result_df = screen.evaluate_latest_bars(bars_df).select(
        "symbol", "ma5", "ma63", "slope"
    )
    assert_same_rows(
        result_df, [("line", 291.0, 204.0, 3.0), ("short", 2.0, None, None)]
    )


def test_breakout_history_matches_daily_screen_runs(spark, awkward_tables):
    rule = screen.Rule(3, 10)
    bars_df = create_df(spark, "daily_bars", awkward_tables["daily_bars"]).filter(
        "symbol = '1101'"
    )
    numbered_df = screen.compute_indicators(bars_df).select(
        *bars_df.columns, "bar_no", "n_rows"
    )
    prefixes_df = numbered_df.withColumn(
        "cut", F.explode(F.sequence("bar_no", "n_rows"))
    )
    prefixes_df = prefixes_df.withColumn("symbol", F.col("cut").cast("string")).select(
        bars_df.columns
    )

    daily_hits_df = screen.hits(
        screen.evaluate_latest_bars(prefixes_df, rule)
    ).selectExpr("int(symbol)", "ma3", "ma10")
    history = collect_rows(
        screen.breakout_history(bars_df, rule).select("bar_no", "ma3", "ma10")
    )
    assert history
    assert_same_rows(daily_hits_df, history)


def test_holding_periods_ignore_breakouts_while_position_is_open(spark):
    closes = [100] * 62 + [110] * 3 + [90] * 5 + [140] * 2
    # At bar 71 the short moving average (100) is still below the long one (100.3).
    holdings_df = backtest.holding_periods(
        create_df(spark, "daily_bars", make_price_series("a", closes))
    )
    result_df = holdings_df.select("entry_bar", "exit_bar", "gain")
    assert_same_rows(result_df, [(63, 68, 90 / 110 - 1), (72, None, None)])


def test_rule_rejects_short_window_longer_than_long_window():
    with pytest.raises(ValueError):
        screen.Rule(63, 5)
