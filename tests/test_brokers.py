"""Tests for broker sketch accuracy against exact counts, and for broker network edge cases."""

from collections import defaultdict

import pyarrow as pa
import pytest

from tests.brute_force.basics import group_by, load
from tests.catalog import expected_rows
from tests.support import assert_same_rows, collect_rows
from tickerloom.operators.broker_concentration import broker_concentration
from tickerloom.operators.broker_network import find_closest_partners
from tickerloom.operators.graphs import find_roots
from tickerloom.plans import brokers
from tickerloom.sources.tables import read_table


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_close_to_exact_counts(spark, folder):
    trades_by_broker_period = defaultdict(list)
    for row in load(folder, "broker_trades"):
        for period in (f"{row.trade_date:%Y-%m}", "all"):
            trades_by_broker_period[row.broker, period].append(
                (row.symbol, row.trade_date)
            )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(brokers.approx_broker_reach(spark, folder))
    }
    assert actual.keys() == trades_by_broker_period.keys()
    for key, symbol_days in trades_by_broker_period.items():
        exact_counts = len({symbol for symbol, _ in symbol_days}), len(set(symbol_days))
        assert actual[key][0] == len(symbol_days)
        assert actual[key][1:] == pytest.approx(exact_counts, rel=0.05)


def test_trade_size_quantiles_are_within_rank_error(spark, folder):
    nonzero_trades = (
        row for row in load(folder, "broker_trades") if row.buy + row.sell > 0
    )
    trades_by_symbol = group_by(nonzero_trades, lambda row: row.symbol)
    actual = collect_rows(brokers.approx_trade_size_quantiles(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(trades_by_symbol)
    for symbol, n, *estimates in actual:
        sizes = [row.buy + row.sell for row in trades_by_symbol[symbol]]
        assert n == len(sizes)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in sizes
            assert sum(size <= estimate for size in sizes) >= (q - 0.005) * n - 1
            assert sum(size < estimate for size in sizes) <= (q + 0.005) * n + 1


def test_concentration_is_independent_of_sharding(spark, awkward_dir):
    sharded_df = broker_concentration(
        read_table(spark, awkward_dir, "broker_trades"), max_cells=200
    )
    assert_same_rows(sharded_df, expected_rows("broker_concentration", awkward_dir))


def test_find_roots_resolves_long_chains(spark):
    chain_df = spark.range(100).selectExpr(
        "id as node", "if(id in (0, 90), id, id - 1) as parent"
    )
    assert_same_rows(
        find_roots(chain_df), [(n, 0 if n < 90 else 90) for n in range(100)]
    )


def test_closest_partners_are_ranked_by_exact_fractions(spark):
    large_count = 10**12
    assert large_count / (large_count + 1) == (large_count + 1) / (large_count + 2)
    pairs = {
        "broker_a": ["a", "a"],
        "broker_b": ["b", "c"],
        "n_together": [large_count, large_count + 1],
        "n_a": [large_count + 1, large_count + 1],
        "n_b": [large_count, large_count + 2],
    }
    partners_df = find_closest_partners(spark.createDataFrame(pa.table(pairs)))
    assert_same_rows(partners_df, [("a", "c"), ("b", "a"), ("c", "a")])
