"""Queries over the board-level summary pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import summaries as jobs
from tickerloom.jobs import training
from tickerloom.operators import dividends, summary_trends
from tickerloom.operators.summaries import DIVIDENDS, INCOME, REVENUE
from tickerloom.sources.tables import read_table, table_path
from tickerloom.workspace import new_scratch_dir


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_pages")


def _run_summary_job(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(
        spark,
        table_path(data_dir, "market_pages"),
        new_scratch_dir(spark, job.__name__),
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each company's monthly revenue from both page layouts."""
    return _run_summary_job(jobs.load_revenue, spark, data_dir).drop("other_cells")


def market_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quarterly balance sheets of all industries into a unified schema."""
    return _run_summary_job(jobs.load_balance, spark, data_dir)


def market_income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quarterly income statements of all industries into a unified schema."""
    return _run_summary_job(jobs.load_income, spark, data_dir)


def market_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every cell of the annual dividend tables with its original label."""
    return _run_summary_job(jobs.load_dividends, spark, data_dir)


def market_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join balance sheet, income and revenue data to compute ratios per company and quarter."""
    return _run_summary_job(jobs.combine_fundamentals, spark, data_dir)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each company's revenue for the latest three months from the preceding months."""
    return _run_summary_job(training.forecast_revenue, spark, data_dir)


def harmonize_market_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize dividends to one typed cash and stock dividend per company and year."""
    return dividends.normalize_dividends(DIVIDENDS.stack(_pages(spark, data_dir)))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month, year-over-year and trailing 12-month revenue metrics."""
    return summary_trends.revenue_growth(REVENUE.per_company(_pages(spark, data_dir)))


def trailing_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute single-quarter and trailing four-quarter net income."""
    return summary_trends.compute_trailing_income(
        INCOME.per_company(_pages(spark, data_dir))
    )


def missing_revenue_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each board's missing revenue months, with the key of the page to fetch."""
    return summary_trends.find_missing_revenue_months(_pages(spark, data_dir))
