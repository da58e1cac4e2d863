"""Check that every join strategy returns the same rows as a plain join."""

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, collect_rows, settings
from tickerloom.operators import skew
from tickerloom.operators.bloom import BloomFilter
from tickerloom.operators.joins import (
    fits_broadcast,
    skew_many_to_many_join,
    skew_lookup_join,
    anti_join_stored,
    prefilter_by_keys,
)
from tickerloom.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS

JOIN_KEYS = ["symbol", "day"]
JOIN_STRATEGY_CONFS = {
    "broadcast": {},
    "shuffle": {MAX_BROADCAST_BYTES.name: "1"},
    "hot keys apart": {MAX_BROADCAST_BYTES.name: "1", MAX_GROUP_ROWS.name: "5"},
    "too many hot keys": {MAX_BROADCAST_BYTES.name: "1", MAX_GROUP_ROWS.name: "1"},
}


@pytest.fixture(params=JOIN_STRATEGY_CONFS)
def sides(request, spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 5)
    key_counts = {
        ("a", 1): 30,
        ("a", 2): 1,
        ("a", None): 9,
        (None, 1): 9,
        ("b", 1): 9,
        ("c", 1): 2,
    }
    fact_rows = [
        dict(zip(JOIN_KEYS, key), n=n)
        for key, count in key_counts.items()
        for n in range(count)
    ]
    lookup_rows = [
        dict(zip(JOIN_KEYS, key), detail=str(key))
        for key in [("a", 1), ("a", 2), ("z", 1)]
    ]
    with settings(spark, JOIN_STRATEGY_CONFS[request.param]):
        yield [
            spark.createDataFrame(pa.Table.from_pylist(rows))
            for rows in (fact_rows, lookup_rows)
        ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(sides, how):
    fact_df, lookup_df = sides
    assert_same_rows(
        skew_lookup_join(fact_df, lookup_df, JOIN_KEYS, how),
        fact_df.join(lookup_df, JOIN_KEYS, how),
    )


def test_anti_join_excludes_stored_keys(sides):
    batch_df, stored_df = sides
    expected = [
        row for row in collect_rows(batch_df) if row[:2] not in [("a", 1), ("a", 2)]
    ]
    assert_same_rows(anti_join_stored(batch_df, stored_df, JOIN_KEYS), expected)


def test_many_to_many_join_matches_plain_join(sides):
    left_df = sides[0]
    right_df = sides[0].filter("n < 7").withColumnRenamed("n", "m")
    assert_same_rows(
        skew_many_to_many_join(left_df, right_df, JOIN_KEYS),
        left_df.join(right_df, JOIN_KEYS),
    )


def test_hot_keys_beyond_list_limit_are_spread_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, JOIN_STRATEGY_CONFS["hot keys apart"] | shuffle_conf):
        fact_df = spark.range(4000).selectExpr("id % 4 as key", "id")
        joined_df = skew_lookup_join(
            fact_df, spark.range(4).toDF("key"), ["key"], "inner"
        )
        per_task = joined_df.selectExpr("key", "spark_partition_id() as task").groupBy(
            "key", "task"
        )
        assert max(row["count"] for row in per_task.count().collect()) < 250


def test_broadcast_size_is_measured_in_bytes(spark):
    with settings(spark, {MAX_BROADCAST_BYTES.name: "1000"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(1).selectExpr("repeat('x', 1000) as name")
        )
        assert not fits_broadcast(
            spark.range(1).selectExpr("array_repeat(0L, 200) as months")
        )


@pytest.mark.parametrize(
    ("limit", "most_others"), [(100_000, 0.01), (21_000, 0.05), (6_500, 0.45)], ids=str
)
def test_large_batch_prefilters_store_with_bloom_filter(spark, limit, most_others):
    stored_df = spark.range(220_000).selectExpr(
        "string(id % 997) as symbol", "id as day"
    )
    batch_df = stored_df.filter("day % 11 = 0")
    with settings(spark, {MAX_BROADCAST_BYTES.name: str(limit)}):
        candidates_df = prefilter_by_keys(
            batch_df.union(batch_df), stored_df, JOIN_KEYS
        )
        assert anti_join_stored(
            batch_df, stored_df.filter("day > 0"), JOIN_KEYS
        ).collect() == [("0", 0)]
    assert candidates_df.columns == stored_df.columns
    n_matches, n_false_positives = candidates_df.selectExpr(
        *(f"count_if(day % 11 {op} 0)" for op in "=>")
    ).first()
    assert n_matches == 20_000
    assert 0 < n_false_positives < most_others * 200_000


def test_bloom_filter_is_built_only_within_size_limit():
    assert BloomFilter.sized(100_000_000, 32 << 20).n_blocks * 512 <= 32 << 20
    assert BloomFilter.sized(200_000_000, 32 << 20) is None
