"""Check each query against its SQL or brute-force reference on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.catalog import EXACT_QUERIES, QUERIES, assert_matches_expected
from tests.support import settings
from tickerloom.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS

# These limits force a small dataset through the large-scale code paths.
LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS.name: "7",
    MAX_BROADCAST_BYTES.name: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def side_by_side(request, check):
    """Run `check(name)` concurrently for a class's selected tests; one query leaves cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(check, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_awkward(request, spark, awkward_dir):
    with side_by_side(
        request, lambda name: assert_matches_expected(spark, name, awkward_dir)
    ) as futures:
        yield futures


@pytest.fixture(scope="class")
def on_sample(request, spark, sample_dir):
    with side_by_side(
        request, lambda name: assert_matches_expected(spark, name, sample_dir)
    ) as futures:
        yield futures


@pytest.fixture(scope="class")
def on_empty(request, spark, empty_dir):
    def check(name):
        if name in EXACT_QUERIES:
            assert_matches_expected(spark, name, empty_dir)
        else:
            assert QUERIES[name](spark, empty_dir).collect() == []

    with side_by_side(request, check) as futures:
        yield futures


@pytest.fixture(scope="class")
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


class TestAwkwardMarket:
    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_result(self, on_awkward, name):
        assert on_awkward[name].result() > 0


class TestSampleMarket:
    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_result(self, on_sample, name):
        on_sample[name].result()


@pytest.mark.usefixtures("as_if_huge")
class TestSplitGroupsAndNoBroadcasts:
    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_result(self, on_awkward, name):
        assert on_awkward[name].result() > 0


class TestEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, on_empty, name):
        on_empty[name].result()
