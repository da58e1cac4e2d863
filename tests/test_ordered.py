"""Check window functions over split groups against a pure Python reference."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, settings
from tickerloom.operators import ordered, skew
from tickerloom.settings import MAX_GROUP_ROWS

GROUP_SIZES = {"hot": 400, "just over": 41, "at the limit": 40, "lone": 1}
SPLIT_AT_40_CONF = {
    MAX_GROUP_ROWS.name: "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(0)
    return {
        key: sorted(rng.choice([7, rng.randrange(90)]) for _ in range(size))
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    random.Random(0).shuffle(records)
    with settings(spark, SPLIT_AT_40_CONF):
        yield spark.createDataFrame(pa.Table.from_pylist(records))


@pytest.mark.parametrize(
    "listed", [10, 1], ids=["few oversized groups", "too many to list"]
)
def test_window_frames_and_running_totals_span_block_boundaries(
    rows, groups, listed, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed)

    def add_lag_and_lead(df, window):
        lag = F.lag("value", 3).over(window)
        lead = F.lead("value", 2).over(window)
        return df.withColumns({"behind": lag, "ahead": lead})

    totals = {"total": F.col("behind")}
    scanned_df = ordered.scan_in_order(
        rows,
        ["key"],
        ["value"],
        frames=add_lag_and_lead,
        before=3,
        after=2,
        totals=totals,
    )
    expected = []
    for key, values in groups.items():
        lag_values, lead_values = [None] * 3 + values, values[2:] + [None] * 2
        columns = zip(
            values,
            lag_values,
            lead_values,
            accumulate(value or 0 for value in lag_values),
        )
        expected += [
            (key, v, n, len(values), *rest) for n, (v, *rest) in enumerate(columns, 1)
        ]
    assert_same_rows(scanned_df, expected)


def test_ties_get_same_rank(rows, groups):
    expected = [
        (key, value, 1 + sum(other > value for other in values))
        for key, values in groups.items()
        for value in values
    ]
    assert_same_rows(
        ordered.with_rank(rows, ["key"], "value", "rank", descending=True), expected
    )


def test_skewed_group_is_split_across_tasks(rows):
    scanned_df = ordered.scan_in_order(
        rows, ["key"], ["value"], totals={"total": F.col("value")}
    )
    hot_key_df = scanned_df.withColumn("task", F.spark_partition_id()).filter(
        "key = 'hot' and total >= 0"
    )
    assert (
        max(row["count"] for row in hot_key_df.groupBy("task").count().collect())
        < GROUP_SIZES["hot"] / 4
    )
