"""Queries over company financial statements and the ratios computed from them."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import statements as jobs
from tickerloom.operators import backtest, fundamentals, statement_audits, statements
from tickerloom.operators.summaries import BALANCE, INCOME
from tickerloom.sources.tables import read_table, table_path
from tickerloom.streaming import ratios
from tickerloom.workspace import new_scratch_dir


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_pages")


def extract_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all HTML table rows from the listing, market and statement pages."""
    archive_paths = [
        table_path(data_dir, f"{kind}_pages")
        for kind in ("listing", "market", "statement")
    ]
    return jobs.extract_tables(
        spark, *archive_paths, new_scratch_dir(spark, "table-rows")
    )


def company_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each company statement from its latest non-empty page."""
    output_path = new_scratch_dir(spark, "statements")
    return jobs.load_statements(
        spark, table_path(data_dir, "statement_pages"), output_path
    )


def statement_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract equity, assets, liabilities, capital, net income and EPS by quarter."""
    return statements.extract_line_items(_pages(spark, data_dir))


def company_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's cash dividend per share by quarter."""
    return statements.extract_company_dividends(_pages(spark, data_dir))


def insider_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares held by each company's directors and supervisors by month."""
    return statements.insider_holdings(_pages(spark, data_dir))


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the reporting quarter and months available to each ratio request."""
    return fundamentals.reporting_periods(read_table(spark, data_dir, "ratio_requests"))


def fundamental_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven financial ratios per request, excluding requests for future years."""
    return jobs.answer_ratio_requests(
        spark,
        requests=table_path(data_dir, "ratio_requests"),
        pages=table_path(data_dir, "statement_pages"),
        store=table_path(data_dir, "daily_bars"),
        output=new_scratch_dir(spark, "ratios"),
    )


def annual_ratio_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven ratios per company and full year, and rank each across the market."""
    bars_df = read_table(spark, data_dir, "daily_bars")
    return fundamentals.rank_ratios(
        fundamentals.annual_ratios(_pages(spark, data_dir), bars_df)
    )


def ratio_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-year returns for the companies in each quintile of each ratio."""
    bars_df = read_table(spark, data_dir, "daily_bars")
    return backtest.quintile_returns(annual_ratio_ranks(spark, data_dir), bars_df)


def daily_price_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily P/E ratios using the annual earnings known before each date."""
    bars_df = read_table(spark, data_dir, "daily_bars")
    return fundamentals.daily_price_earnings(bars_df, _pages(spark, data_dir))


def missing_statement_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the company pages that the ratio requests need but that have not been fetched."""
    periods_df = reporting_periods(spark, data_dir)
    return statement_audits.find_missing_pages(periods_df, _pages(spark, data_dir))


def statement_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line item label usage across companies to help find unmapped synonyms."""
    return statement_audits.summarize_label_usage(_pages(spark, data_dir))


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that changed between fetches of the same statement."""
    return statement_audits.find_restatements(_pages(spark, data_dir))


def statement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between company statements and the board-level summaries."""
    market_pages_df = read_table(spark, data_dir, "market_pages")
    line_items_df = statement_line_items(spark, data_dir)
    return statement_audits.reconcile_with_summaries(
        line_items_df,
        BALANCE.per_company(market_pages_df),
        INCOME.per_company(market_pages_df),
    )


def stream_statement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all statement pages and return three ratios per company and quarter."""
    output_path = new_scratch_dir(spark, "statement-ratios")
    return ratios.track_statement_ratios(
        spark, table_path(data_dir, "statement_pages"), output_path
    )
