"""Bounded-size summaries of broker trades: distinct counts, quantiles and heavy hitters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^13 registers give a standard error of about 1.2%.
_HLL_PRECISION = 13


def monthly_reach_sketches(trades: DataFrame) -> DataFrame:
    """Build record counts and HyperLogLog sketches of symbols and symbol-days per broker-month."""
    return trades.groupBy(
        "broker", F.trunc("trade_date", "month").alias("month_start")
    ).agg(
        F.expr("count(*) as n_records"),
        # Hash the input because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_PRECISION).alias("symbols"),
        F.hll_sketch_agg(F.xxhash64("symbol", "trade_date"), _HLL_PRECISION).alias(
            "symbol_days"
        ),
    )


def estimate_reach(sketches: DataFrame, span_name: Column) -> DataFrame:
    """Merge monthly sketches by broker and `span_name`, and estimate the distinct counts."""
    labelled_sketches = sketches.withColumn("span_name", span_name)
    return labelled_sketches.groupBy("broker", "span_name").agg(
        F.expr("sum(n_records) as n_records"),
        F.expr("hll_sketch_estimate(hll_union_agg(symbols)) as n_symbols"),
        F.expr("hll_sketch_estimate(hll_union_agg(symbol_days)) as n_symbol_days"),
    )


def trade_size_quantiles(trades: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate each symbol's median, 90th and 99th percentile of shares per record."""
    quantiles = F.percentile_approx("size", [0.5, 0.9, 0.99], int(1 / rank_error))
    return (
        trades.selectExpr("symbol", "buy + sell as size")
        .filter("size > 0")
        .groupBy("symbol")
        .agg(F.expr("count(*) as n_records"), quantiles.alias("q"))
        .selectExpr("symbol", "n_records", "q[0] as p50", "q[1] as p90", "q[2] as p99")
    )


def find_heavy_hitters(trades: DataFrame, inverse_support: int = 10_000) -> DataFrame:
    """Find broker-symbol pairs that account for at least `1 / inverse_support` of all records.

    Counts are exact. Map-side aggregation leaves one row per pair and task, so no sketch is needed.
    """
    total_records = trades.selectExpr("count(*)").scalar()
    return (
        trades.groupBy("broker", "symbol")
        .agg(F.expr("count(*) as n_records"))
        .filter(F.col("n_records") * inverse_support >= total_records)
    )
