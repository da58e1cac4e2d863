"""Export the symbol list and the stores as plain CSV or Parquet files."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import filesystem
from tickerloom.schemas import TOTAL_TYPE
from tickerloom.sinks.stores import STORE_FACTORIES, read_existing_store
from tickerloom.sources.symbol_list import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    read_watchlist,
)
from tickerloom.workspace import materialize

# SQL expressions for the manifest's name, date, price and share count, by dataset kind.
_FIGURES = {
    "symbols": ("nullif(name, '')", "null", "null", "null"),
    "prices": ("null", "trade_date", "close_price", "volume"),
    "brokers": ("null", "trade_date", "price", "cast(buy as decimal(20,0)) + sell"),
}
_UNMARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def export_store(
    spark: SparkSession,
    kind: Literal["symbols", "prices", "brokers"],
    store: str,
    output: str,
) -> DataFrame:
    """Export the current rows of a symbol list to headerless CSV, or of a store to Parquet.

    `output` must not already exist. The `_SUCCESS` marker is written only after the files are read
    back and reconciled with the store. Returns the manifest, with one row of totals per symbol.
    """
    if kind == "symbols":
        source_df = read_watchlist(spark, store)
        source_df.write.options(**CSV_WRITE_OPTIONS, **_UNMARKED).csv(output)
        exported_df = (
            spark.read.schema(source_df.schema).options(**CSV_READ_OPTIONS).csv(output)
        )
    else:
        source_df = read_existing_store(STORE_FACTORIES[kind](spark, store))
        source_df.write.options(**_UNMARKED).parquet(output)
        exported_df = spark.read.parquet(output)

    actual_df = materialize(_build_manifest(exported_df, kind))
    expected_df = _build_manifest(source_df, kind)
    if (
        not actual_df.union(expected_df)
        .groupBy(*actual_df.columns)
        .count()
        .filter("count <> 2")
        .isEmpty()
    ):
        raise OSError(f"the files at {output} do not agree with {store}")
    filesystem.create_text(spark, f"{output}/_SUCCESS", "")
    return actual_df


def _build_manifest(rows: DataFrame, kind: str) -> DataFrame:
    name_expr, date_expr, price_expr, shares_expr = _FIGURES[kind]
    return rows.groupBy(F.lit(kind).alias("dataset"), "symbol").agg(
        F.expr("count(*) as n_rows"),
        F.expr(f"min(string({name_expr})) as name"),
        F.expr(f"min(date({date_expr})) as first_date"),
        F.expr(f"max(date({date_expr})) as last_date"),
        F.expr(f"sum(cast({price_expr} as {TOTAL_TYPE})) as price_total"),
        F.expr(f"sum(cast({shares_expr} as decimal(38,0))) as share_total"),
    )
