"""Incrementally load fetched pages into the five financial tables."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_date
from tickerloom.functions.periods import fiscal_year
from tickerloom.jobs.statements import merge_statements
from tickerloom.jobs.summaries import merge_summaries
from tickerloom.operators.page_audit import PAGE_KEY
from tickerloom.operators.summaries import STORED_SUMMARIES, is_supported_summary
from tickerloom.sinks.quarantine import (
    quarantine_invalid_rows,
    quarantine_invalid_paths,
)
from tickerloom.sources.feeds import read_feed


def load_financial_pages(
    spark: SparkSession,
    market_pages: str,
    statement_pages: str,
    output: str,
    kind: str | None = None,
    year: int | None = None,
    period: int | None = None,
    fetched_before: datetime.date | None = None,
) -> DataFrame:
    """Load new pages into the revenue, balance, income, dividend and statement tables in `output`.

    Previously processed pages are skipped, and a newer page replaces all rows for its period.
    Optional filters restrict the load by page kind, year (ROC or Gregorian), period (month or
    quarter) or an exclusive UTC fetch date cutoff. Returns the pages that now have stored rows.
    """
    optional_filters = (
        (kind, F.col("kind") == kind),
        (year, fiscal_year(F.col("report_year")) == fiscal_year(F.lit(year))),
        (period, F.col("period_no") == period),
        (fetched_before, utc_date("fetched_at") < F.lit(fetched_before)),
    )
    active_filters = [
        condition for option, condition in optional_filters if option is not None
    ]

    def read_filtered_pages(location: str, source: str) -> DataFrame:
        quarantine_invalid_paths(spark, location, source, output)
        return reduce(
            DataFrame.where,
            active_filters,
            read_feed(spark, location, f"{source}_pages"),
        )

    market_df = read_filtered_pages(market_pages, "market")
    unsupported_df = market_df.filter(~is_supported_summary()).withColumnRenamed(
        "raw_bytes", "content"
    )
    quarantine_invalid_rows(
        unsupported_df.withColumn("reason", F.lit("bad_key")),
        output,
        "page_id",
        "market",
    )
    page_key_dfs = [
        merge_summaries(spec, market_df, f"{output}/{spec.kind}").selectExpr(
            "page_id", *spec.archive_key()
        )
        for spec in STORED_SUMMARIES
    ]
    statements_df = merge_statements(
        read_filtered_pages(statement_pages, "statement"), f"{output}/statements"
    )
    page_key_dfs.append(
        statements_df.selectExpr("page_id", "'statement'", "symbol", *PAGE_KEY[2:])
    )
    stored_df = reduce(DataFrame.union, page_key_dfs)
    return stored_df.groupBy("page_id", *PAGE_KEY).agg(F.expr("count(*) as n_rows"))
