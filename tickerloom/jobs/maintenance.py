"""Maintenance jobs that bootstrap stores from existing data, and inspect and compact tables."""

from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.sinks.stores import STORE_FACTORIES
from tickerloom.sinks.table import Table


def adopt_history(
    spark: SparkSession, kind: Literal["prices", "brokers"], existing: str, store: str
) -> DataFrame:
    """Initialize a store from an existing Parquet table without copying or modifying it."""
    table = STORE_FACTORIES[kind](spark, store)
    table.start_from(existing)
    return table.read()


def compact_table(
    spark: SparkSession, table: str, small_rows: int | None = None
) -> DataFrame:
    """Compact the small batches of a store or other table into one, leaving large ones untouched.

    A batch is small if it has fewer than `small_rows` rows, by default a quarter of the table's
    row count. Compaction is atomic and does not change any rows.
    """
    target_table = Table.open(spark, table)
    row_counts = dict(_count_rows_per_batch(target_table).collect())
    threshold = sum(row_counts.values()) / 4 if small_rows is None else small_rows
    target_table.merge(
        [
            batch_no
            for batch_no in target_table.batch_numbers()
            if row_counts.get(batch_no, 0) < threshold
        ]
    )
    return target_table.read()


def rewrite_table(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite a table as one batch, dropping superseded rows and copying in adopted data."""
    target_table = Table.open(spark, table)
    target_table.compact()
    return target_table.read()


def list_batches(spark: SparkSession, table: str) -> DataFrame:
    """List a table's active batches with their size in bytes and current row count."""
    source_table = Table.open(spark, table)
    batch_numbers, sizes = zip(*source_table.batch_bytes().items())
    batches_df = spark.createDataFrame(
        pa.table({"batch_no": batch_numbers, "n_bytes": sizes})
    )
    return (
        batches_df.join(_count_rows_per_batch(source_table), "batch_no", "left")
        .fillna(0)
        .orderBy("batch_no")
    )


def view_table(
    spark: SparkSession,
    table: str,
    where: str = "true",
    symbols: list[str] | None = None,
) -> DataFrame:
    """Return the current rows of a table that match a SQL condition, such as "volume > 0".

    If `symbols` is given, only their rows are returned and the store scan is pruned to them.
    """
    source_table = Table.open(spark, table)
    if not symbols:
        return source_table.read().filter(where)
    symbols_df = spark.createDataFrame(pa.table({"symbol": symbols}))
    return (
        source_table.read(symbols_of=symbols_df)
        .filter(F.col("symbol").isin(symbols))
        .filter(where)
    )


def _count_rows_per_batch(table: Table) -> DataFrame:
    return table.read_traced().groupBy("batch_no").agg(F.expr("count(*) as n_rows"))
