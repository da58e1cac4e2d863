"""Check correlated peers and similar charts against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force.basics import daily_closes, group_by
from tests.brute_force.listings import compute_peer_correlations
from tests.support import collect_rows
from tickerloom.operators import charts, listings, peers
from tickerloom.plans import prices
from tickerloom.sources.tables import read_table


def check_peers(result_df, data_dir):
    actual = group_by(sorted(collect_rows(result_df)), lambda row: row[:2])
    expected = compute_peer_correlations(data_dir)
    assert expected and actual.keys() == expected.keys()
    for member, rows in actual.items():
        top_correlations = sorted(
            (value for _, value in expected[member].values()), reverse=True
        )[:3]
        assert [row[2] for row in rows] == list(range(1, len(top_correlations) + 1))
        assert [row[5] for row in rows] == pytest.approx(top_correlations, abs=1e-9)
        assert len({row[3] for row in rows}) == len(rows)
        for *_, peer, n_days, correlation in rows:
            assert (n_days, correlation) == pytest.approx(
                expected[member][peer], abs=1e-9
            )


def test_peers_match_brute_force_on_sample_data(spark, sample_dir):
    check_peers(prices.correlated_peers(spark, sample_dir), sample_dir)


@pytest.mark.parametrize("tile_rows", [1, 3, 1000])
def test_peers_are_independent_of_tile_size(spark, awkward_dir, tile_rows):
    pages_df, bars_df = (
        read_table(spark, awkward_dir, name) for name in ("listing_pages", "daily_bars")
    )
    members_df = listings.current_symbols(listings.parse_listed_shares(pages_df))
    check_peers(
        peers.find_correlated_peers(members_df, bars_df, tile_rows=tile_rows),
        awkward_dir,
    )


def test_correlation_is_nan_when_returns_are_constant_on_common_days():
    missing = np.nan
    returns = np.array(
        [
            [0.1, 0.1, 0.1, 0.3, 0.2, 0.5, 0.4],
            [0.1, 0.1 + 1e-9, 0.1 + 2e-9, 0.3, 0.2, 0.5, 0.4],
            [0.01, 0.02, 0.03, missing, missing, missing, missing],
        ]
    )
    _, correlation = peers._pairwise_correlation(returns, returns, min_days=3)
    assert np.isnan(correlation[0, 2]) and np.isnan(correlation[2, 0])
    assert correlation[1, 2] == pytest.approx(1)


def standardize(values):
    values = np.asarray(values, float)
    return (values - values.mean()) / values.std()


def compute_recall(result_df, shapes):
    """Validate the result's ranks and distances, and return recall against the exact top five."""
    symbols = list(shapes)
    matrix = np.array(list(shapes.values()))
    actual = group_by(
        sorted(collect_rows(result_df), key=lambda row: row[3]), lambda row: row[0]
    )
    k = min(5, len(symbols) - 1)
    assert actual.keys() == shapes.keys()
    in_top_k = []
    for symbol, rows in actual.items():
        exact_distances = dict(
            zip(symbols, np.linalg.norm(matrix - shapes[symbol], axis=1))
        )
        del exact_distances[symbol]
        _, neighbours, distances, ranks = zip(*rows)
        assert ranks == tuple(range(1, k + 1)) and len(set(neighbours)) == k
        assert list(zip(distances, neighbours)) == sorted(zip(distances, neighbours))
        assert distances == pytest.approx(
            [exact_distances[name] for name in neighbours], abs=1e-9
        )
        kth_distance = np.partition(list(exact_distances.values()), k - 1)[k - 1]
        in_top_k += [distance <= kth_distance + 1e-9 for distance in distances]
    return np.mean(in_top_k)


def search(spark, shapes, **options):
    table = pa.table({"symbol": list(shapes), "shape": list(shapes.values())})
    return charts.find_similar_charts(spark.createDataFrame(table), **options)


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_similar_charts_recall_on_market_data(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    recent_closes = {
        symbol: [close for _, close in days[-63:]]
        for symbol, days in daily_closes(data_dir).items()
    }
    shapes = {
        s: standardize(c)
        for s, c in recent_closes.items()
        if len(c) == 63 and len(set(c)) > 1
    }
    assert compute_recall(prices.similar_charts(spark, data_dir), shapes) >= 0.9


def test_similar_charts_recall_on_random_walks_with_many_duplicates(spark):
    walks = np.random.default_rng(0).normal(size=(2000, 63)).cumsum(axis=1)
    shapes = {f"walk{n}": standardize(walk) for n, walk in enumerate(walks)}
    shapes |= {f"copy{n}": standardize(walks[0] * (n + 1)) for n in range(1000)}
    assert compute_recall(search(spark, shapes, tile_rows=64), shapes) >= 0.9


@pytest.mark.parametrize("n_shapes", [1, 2, 7])
def test_similar_charts_with_few_identical_shapes(spark, n_shapes):
    shapes = {str(n): standardize(range(63)) for n in range(n_shapes)}
    result_df = search(spark, shapes)
    assert (
        result_df.count() == 0
        if n_shapes == 1
        else compute_recall(result_df, shapes) == 1
    )
