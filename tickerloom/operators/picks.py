"""Top-N selection and deduplication by key.

Spark limits every group to `n` rows in each task before the shuffle, so these functions are safe
on groups of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`."""
    return top_n_per_key(df, keys, order, 1).drop("place")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order`."""
    return first_per_key(df, keys, [F.desc(name) for name in order])
