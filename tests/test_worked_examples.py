"""Operator tests on small synthetic datasets with hand-computed results."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, create_df, collect_rows
from tickerloom.operators import (
    backtest,
    bar_audits,
    broker_flows,
    broker_network,
    broker_sketches,
    broker_totals,
    closes,
    market_stats,
    screen,
    splits,
    watchlist,
)
from tickerloom.operators.broker_concentration import broker_concentration
from tickerloom.operators.candles import period_candles
from tickerloom.operators.quote_loads import audit_quote_files, audit_responses


def day(offset):
    """Return the date `offset` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(offset)


@pytest.fixture
def bars(spark):
    """Return a factory that builds daily bars from each symbol's closes; None skips a day."""

    def make_df(**closes_by_symbol):
        rows = [
            (symbol, day(n), *[Decimal(str(close))] * 4, 100)
            for symbol, prices in closes_by_symbol.items()
            for n, close in enumerate(prices)
            if close is not None
        ]
        return create_df(spark, "daily_bars", rows)

    return make_df


@pytest.fixture
def trades(spark):
    """Return a factory that builds one symbol's trades from `(day, broker, price, buy, sell)`."""

    def make_df(*records):
        rows = [
            ("A", day(n), broker, Decimal(price), *volumes)
            for n, broker, price, *volumes in records
        ]
        return create_df(spark, "broker_trades", rows)

    return make_df


def test_split_detection_requires_stable_prices_before_and_after(bars):
    splits_df = splits.detect_splits(
        bars(
            typo_on_the_last_bar=[100, 101, 100.5, 100.2, 10.02],
            typo_on_the_first_bar=[10, 100, 101, 102],
            typo_in_between=[100, 101, 10.1, 101, 102],
            crash=[100, 100, 58, 57],
            also_rose_seven_percent=[99, 100, 53.5, 54],
            reverse=[10, 10, 50, 51],
            twice=[120, 120, 60, 60, 20, 21],
        )
    )
    assert_same_rows(
        splits_df.select("symbol", "trade_date", "new_shares", "old_shares"),
        [
            ("also_rose_seven_percent", day(2), 2, 1),
            ("reverse", day(2), 1, 5),
            ("twice", day(2), 2, 1),
            ("twice", day(4), 3, 1),
        ],
    )


def test_split_adjustment_compounds_multiple_splits(bars):
    adjusted_df = splits.adjust_bars_for_splits(
        bars(A=[120, 120, 60, 60, 20, 21], B=[100, 101, 10.1])
    )
    result_df = adjusted_df.orderBy("symbol", "trade_date").select(
        "close_price", "volume", "share_factor"
    )
    assert collect_rows(result_df) == [
        *[
            (20, 600, 6),
            (20, 600, 6),
            (20, 300, 3),
            (20, 300, 3),
            (20, 100, 1),
            (21, 100, 1),
        ],
        *[(100, 100, 1), (101, 100, 1), (Decimal("10.1"), 100, 1)],
    ]


def test_split_masks_breakout_and_reverse_split_causes_false_positive(bars):
    bars_df = bars(hidden=[100] * 30 + [50] * 39 + [51], faked=[10] * 68 + [50, 50])
    assert_same_rows(
        splits.compare_raw_and_adjusted_screens(bars_df),
        [("hidden", False, True), ("faked", True, False)],
    )


def test_exponential_averages_skip_blank_days(bars):
    averages_df = closes.exponential_averages(
        bars(A=[10, 0, 20, 5], B=[7]), lengths=[3, 7]
    )
    assert_same_rows(
        averages_df.select("symbol", "ema3", "ema7"),
        [("A", 10, 10), ("A", 15, 12.5), ("A", 10, 10.625), ("B", 7, 7)],
    )


def test_weekly_and_monthly_candles(bars):
    assert_same_rows(
        period_candles(bars(A=[10, 14, 0, 9, 11, None, None, 8])),
        [
            ("A", "week", day(0), 10, 14, 9, 11, 400, 4, "up"),
            ("A", "week", day(7), 8, 8, 8, 8, 100, 1, "down"),
            ("A", "month", day(0), 10, 14, 8, 8, 500, 5, "down"),
        ],
    )


def test_detects_bar_quality_issues(spark):
    records = [(0, 10, 10, 10, 10, 1), (1, 0, 0, 0, 0, 0), (2, 11, 11, 11, 11, 0)]
    records += [(3, 11, 10, 12, 11, 1), (3, 13, 13, 13, 13, 1)]
    rows = [
        ("A", day(n), *map(Decimal, prices), volume) for n, *prices, volume in records
    ]
    issues_df = bar_audits.find_quality_issues(create_df(spark, "daily_bars", rows))
    assert_same_rows(
        issues_df.select("trade_date", "close_price", "flaw"),
        [
            (day(1), 0, "blank"),
            (day(2), 11, "no_volume"),
            (day(3), 11, "range"),
            (day(3), 11, "repeated_date"),
            (day(3), 13, "repeated_date"),
            (day(3), 13, "jump"),
        ],
    )


def test_missing_days_count_only_when_other_symbols_traded(bars):
    bars_df = bars(A=[1, None, None, 0, 2, None], B=[1, 2, None, 3, 4, 5])
    assert collect_rows(bar_audits.find_missing_trading_days(bars_df)) == [
        ("A", day(1), day(3), 2)
    ]


def test_market_breadth(bars):
    breadth_df = market_stats.market_breadth(
        bars(A=[1, 2, 3], B=[5, 5, 4], C=[9, None, 8]), length=2
    )
    assert_same_rows(
        breadth_df,
        [
            (day(0), 3, 0, 0, 0, 0, 0),
            (day(1), 2, 1, 0, 1, 1, 1),
            (day(2), 3, 1, 2, 0, 1, 0),
        ],
    )


def test_beta_is_two_when_market_moves_half_as_much(bars):
    betas_df = market_stats.market_beta(
        bars(A=[100, 110, 99], B=[5, 5, 5]), min_returns=2
    )
    assert_same_rows(betas_df, [("A", 2, 0.02**0.5, 2, 1), ("B", 2, 0, 0, None)])


def test_response_audit_classifies_outcomes(spark):
    noon = datetime(2024, 1, 5, 12, tzinfo=UTC)
    date_header = "Fri, 05 Jan 2024 21:00:00 GMT"
    responses = [(200, date_header, "[]")] * 2
    responses += [(500, None, ""), (200, "today", "[]"), (200, date_header, "[")]
    rows = [(n, "A", noon, *response) for n, response in enumerate(responses)]
    expected_outcomes = ["replaced", "archived", "bad_status", "bad_date", "bad_body"]
    audit_df = audit_responses(create_df(spark, "quote_responses", rows))
    assert_same_rows(
        audit_df.select("response_id", "outcome"), list(enumerate(expected_outcomes))
    )


def test_top_broker_share_denominator_includes_brokers_outside_top_n(trades):
    trades_df = trades(
        (0, "a", 9, 50, 20), (0, "b", 9, 30, 0), (0, "c", 9, 15, 0), (0, "d", 9, 0, 75)
    )
    assert_same_rows(
        broker_flows.top_brokers(trades_df, n=1).select(
            "side", "broker", "net", "side_share"
        ),
        [("buy", "a", 30, 0.4), ("sell", "d", -75, 1)],
    )


def test_cost_basis_averages_buys_and_tracks_oversold_shares(trades):
    trades_df = trades(
        (0, "a", 10, 100, 0),
        (1, "a", 99, 0, 50),
        (2, "a", 16, 100, 0),
        (0, "b", 9, 5, 8),
    )
    assert_same_rows(
        broker_flows.cost_basis(trades_df),
        [("A", "a", 150, 0, 14), ("A", "b", 0, 3, None)],
    )


def test_buying_streak_spans_non_trading_days_but_breaks_when_broker_is_inactive(
    trades,
):
    trades_df = trades(
        *[(n, "a", 9, 10, 0) for n in (0, 1, 5, 7, 8, 9)], (6, "b", 9, 1, 0)
    )
    assert_same_rows(
        broker_flows.buying_streaks(trades_df).drop("symbol"),
        [("a", day(0), day(5), 3, 30, False), ("a", day(7), day(9), 3, 30, True)],
    )


def test_overnight_flip_is_capped_at_shares_bought(trades):
    trades_df = trades(
        (0, "a", 9, 10, 0), (3, "a", 9, 0, 99), (4, "a", 9, 30, 0), (5, "a", 9, 7, 0)
    )
    assert collect_rows(broker_flows.overnight_flips(trades_df)) == [
        ("a", 2, 1, 40, 10, 0.25)
    ]


def test_positions_use_volume_weighted_prices_and_accumulate_across_days(trades):
    trades_df = trades((0, "a", 10, 100, 0), (0, "a", 13, 50, 30), (2, "a", 12, 0, 70))
    assert_same_rows(
        broker_flows.broker_positions(trades_df).drop("symbol", "broker"),
        [(day(0), 150, 30, 120, 11, 13, 120), (day(2), 0, 70, -70, None, 12, 50)],
    )


def test_market_share_includes_buys_and_sells_and_resets_monthly(trades):
    trades_df = trades(
        (0, "a", 10, 30, 10),
        (1, "b", 20, 20, 0),
        (30, "c", 10, 0, 20),
        (31, "c", 10, 1, 0),
    )
    market_share_df = broker_totals.broker_market_share(trades_df)
    assert_same_rows(
        market_share_df.select("broker", "turnover", "market_share", "place"),
        [("a", 400, 0.4, 1), ("b", 400, 0.4, 1), ("c", 200, 0.2, 3), ("c", 10, 1, 1)],
    )


def test_profit_marks_open_positions_to_last_non_blank_close(trades, bars):
    trades_df = trades((0, "a", 10, 100, 0), (1, "a", 11, 0, 40), (0, "b", 10, 0, 100))
    ranking_df = broker_totals.broker_profit_ranking(trades_df, bars(A=[10, 12, 0]))
    assert_same_rows(
        ranking_df.select("broker", "n_winning", "profit", "place"),
        [("a", 1, 160, 1), ("b", 0, -200, 2)],
    )


def test_peak_volume_tie_breaks_on_lower_price(trades):
    buys = (
        (0, "a", 9, 20, 0),
        (1, "b", 9, 20, 0),
        (0, "a", 10, 40, 5),
        (0, "a", 11, 20, 0),
    )
    assert_same_rows(
        broker_totals.volume_at_price(trades(*buys, (0, "c", 12, 0, 50))).drop(
            "symbol"
        ),
        [(9, 40, 2, 0.4, True), (10, 40, 1, 0.8, False), (11, 20, 1, 1, False)],
    )


def test_volume_reconciliation_classifies_each_mismatch_type(trades, bars):
    trades_df = trades(
        (0, "a", 10, 100, 100),
        (2, "a", 10, 100, 90),
        (3, "a", 11, 50, 50),
        (4, "a", 10, 5, 5),
    )
    reconciled_df = broker_totals.reconcile_volumes(
        trades_df, bars(A=[10] * 4)
    ).orderBy("trade_date")
    assert collect_rows(reconciled_df.select("outcome", "n_outside")) == [
        ("ok", 0),
        ("no_report", 0),
        ("unbalanced", 0),
        ("volume_differs", 1),
        ("no_bar", 0),
    ]


def test_concentration_nets_each_broker_over_window_before_ranking(trades):
    first_day_trades = (0, "a", 9, 60, 0), (0, "b", 9, 40, 0), (0, "c", 9, 0, 100)
    trades_df = trades(*first_day_trades, (3, "a", 9, 0, 100), (3, "b", 9, 100, 0))
    assert_same_rows(
        broker_concentration(trades_df, windows=(1, 2), n=1).drop("symbol"),
        [
            (day(0), 1, 3, 100, 60, 100, -0.4),
            (day(3), 1, 2, 100, 100, 100, 0),
            (day(3), 2, 3, 200, 140, 100, 0.2),
        ],
    )


def test_single_co_buying_day_does_not_form_pair_or_group(trades):
    buyers_by_day = enumerate(["ab", "ab", "ac"])
    trades_df = trades(
        *[(n, broker, 9, 10, 0) for n, buyers in buyers_by_day for broker in buyers]
    )
    assert_same_rows(
        broker_network.find_co_buying_pairs(trades_df), [("a", "b", 2, 3, 2, 2 / 3)]
    )
    assert_same_rows(
        broker_network.broker_groups(trades_df),
        [("a", "b", "a", 2), ("b", "a", "a", 2), ("c", None, "c", 1)],
    )


def test_watchlist_symbol_requires_63_bars_to_be_ready(spark, trades, bars):
    entries = [("A", "x"), ("A", "y"), ("B", None), ("A ", "padded"), (None, "z")]
    coverage_df = watchlist.compute_watchlist_coverage(
        create_df(spark, "watchlist", entries),
        bars(A=range(1, 64), B=range(1, 63)),
        trades((0, "a", 9, 1, 0), (0, "b", 9, 0, 1), (1, "a", 9, 1, 1)),
    )
    assert_same_rows(
        coverage_df.select(
            "symbol", "n_entries", "n_bars", "n_broker_days", "readiness"
        ),
        [
            ("A", 2, 63, 2, "ready"),
            ("B", 1, 62, 0, "too_short"),
            ("A ", 1, 0, 0, "no_bars"),
        ],
    )


def test_price_step_triggers_four_breakouts_with_next_step_as_forward_return(bars):
    # From the fifth bar at 110 onward, none of the last five short averages is below the long one.
    bars_df = bars(A=[100] * 62 + [110] * 5 + [121] * 20)
    march = date(2024, 3, 1)
    assert_same_rows(
        backtest.forward_returns(bars_df),
        [
            (march, 5, True, 4, 4, 0.1),
            (march, 5, False, 16, 1, 0.1 / 16),
            (march, 20, True, 4, 4, 0.1),
            (march, 20, False, 1, 1, 0.1),
        ],
    )
    assert_same_rows(
        backtest.parameter_sweep(bars_df).filter("short_len = 5 and long_len >= 63"),
        [(5, 63, 4, 1, 4, 0.1), (5, 126, 0, 0, 0, None)],
    )


def test_portfolio_excludes_entry_day_return_and_includes_exit_day_return(bars):
    portfolio_df = backtest.portfolio(
        bars(A=[100] * 62 + [110, 121, 55, 110], B=[10] * 66)
    )
    assert_same_rows(
        portfolio_df.filter(portfolio_df.trade_date >= day(62)).drop("market_value"),
        [
            (day(62), 0, 1.0, 1.05, 1.0, 1.0),
            (day(63), 1, 1.1, 1.05, 1.1, 1.0),
            (day(64), 1, 5 / 11, 8 / 11, 0.5, 5 / 11),
            (day(65), 0, 1.0, 1.5, 0.5, 5 / 11),
        ],
    )


def test_lookback_window_covers_only_seven_days_before_breakout(bars, trades):
    breakouts_df = screen.breakout_history(bars(A=[100] * 62 + [110]))
    in_window_trades = [
        (55, "a", 9, 30, 0),
        (61, "a", 9, 0, 10),
        *[(60, "b", 9, 10, 0)] * 2,
    ]
    trades_df = trades(
        *in_window_trades, (54, "c", 9, 99, 0), (62, "c", 9, 99, 0), (60, "d", 9, 5, 5)
    )
    assert_same_rows(
        broker_flows.top_buyers_before_events(breakouts_df, trades_df),
        [("A", day(62), 1, "a", 20, 2), ("A", day(62), 2, "b", 20, 1)],
    )


def test_heavy_hitter_threshold_is_inclusive(trades):
    trades_df = trades(*((0, broker, 9, 1, 0) for broker in "aaaaaaaabbbc"))
    assert_same_rows(
        broker_sketches.find_heavy_hitters(trades_df, 4), [("a", "A", 8), ("b", "A", 3)]
    )


def test_file_audit_counts_rejected_duplicate_and_added_records(spark, bars):
    noon = datetime(2024, 1, 9, 12, tzinfo=UTC)
    body = json.dumps(
        [{"Code": "stored"}, {"Code": "new"}, {"Code": "new"}, {"Code": ""}]
    )
    snapshots = [
        ("01-03", body),
        ("01-02", body),
        ("01-06", body),
        ("02-30", body),
        ("01-04", "["),
    ]
    files = [
        (n, "A", f"trading_2024-{month_day}", noon, text)
        for n, (month_day, text) in enumerate(snapshots)
    ]
    assert_same_rows(
        audit_quote_files(create_df(spark, "quote_files", files), bars(stored=[0])),
        [
            (0, day(2), "read", 4, 1, 3, 0),
            (1, day(1), "read", 4, 1, 2, 1),
            (2, day(5), "weekend", 0, 0, 0, 0),
            (3, None, "bad_name", 0, 0, 0, 0),
            (4, day(3), "bad_body", 0, 0, 0, 0),
        ],
    )
