"""Data skew helpers for detecting hot keys, which have too many rows for a single task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.settings import BULK_TASK_ROWS, MAX_GROUP_ROWS

MAX_LISTED_KEYS = 10_000


class HotKeys(NamedTuple):
    """A test for the biggest of those keys; `is_complete` unless there were too many to list."""

    test: Column
    is_complete: bool

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into regular-key rows and hot-key rows, in that order."""
        return rows.filter(~self.test.eqNullSafe(True)), rows.filter(self.test)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """The keys with over `spark.tickerloom.maxGroupRows` rows, if any. This counts all groups."""
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        rows.groupBy(*keys)
        .count()
        .filter(f"count > {MAX_GROUP_ROWS.of(rows.sparkSession)}")
        .orderBy(F.desc("count"))
        .selectExpr(keys[0], key_hash)
        .take(MAX_LISTED_KEYS)
    )
    if not hot_keys:
        return None
    first_key_values, hashes = zip(*hot_keys)
    predicate = F.expr(f"{key_hash} in ({', '.join(map(str, hashes))})")
    if all(isinstance(value, str) for value in first_key_values):
        # The hashes determine the match; also filtering on symbol or board enables data skipping.
        predicate = F.col(keys[0]).isin(set(first_key_values)) & predicate
    return HotKeys(predicate, len(hot_keys) < MAX_LISTED_KEYS)


def estimate_num_tasks(rows: DataFrame) -> int:
    """Enough tasks to use all cores and keep to `spark.tickerloom.bulkTaskRows`. This counts rows.

    Spark's own choice goes by shuffled bytes, of which narrow rows take five times as many to sort.
    """
    spark = rows.sparkSession
    min_tasks = math.ceil(rows.count() / BULK_TASK_ROWS.of(spark))
    return max(min_tasks, spark.sparkContext.defaultParallelism)
