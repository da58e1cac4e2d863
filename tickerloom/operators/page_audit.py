"""Audit every fetched page as active, superseded, or invalid with a reason."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import skew_lookup_join
from tickerloom.operators.listings import parse_listed_shares
from tickerloom.operators.statements import read_statements
from tickerloom.operators.summaries import (
    BALANCE,
    DIVIDENDS,
    INCOME,
    REVENUE,
    is_supported_summary,
)
from tickerloom.schemas import PAGE_VERSION_COLUMNS
from tickerloom.workspace import materialize

# Pages with the same key are versions of the same page. `subject` is a board or a symbol, and
# columns that do not apply to a page are null.
PAGE_KEY = ["source", "subject", "kind", "fiscal_year", "period_no"]


def audit_pages(
    listing_pages: DataFrame, market_pages: DataFrame, statement_pages: DataFrame
) -> DataFrame:
    """Return each page's `outcome`, `n_rows` and `standing_page_id` (its key's active version)."""

    def select_audit_columns(parsed_pages: DataFrame, *key_exprs: str) -> DataFrame:
        n_rows = "if(reason is null, bigint(size(rows)), 0) as n_rows"
        return parsed_pages.selectExpr(
            *key_exprs, *PAGE_VERSION_COLUMNS, "reason", n_rows
        )

    summaries = (REVENUE, BALANCE, INCOME, DIVIDENDS)
    audit_dfs = [
        *(
            select_audit_columns(summary.read(market_pages), *summary.archive_key())
            for summary in summaries
        ),
        select_audit_columns(
            parse_listed_shares(listing_pages),
            "'listing'",
            "board",
            "null",
            "null",
            "null",
        ),
        select_audit_columns(
            read_statements(statement_pages), "'statement'", "symbol", *PAGE_KEY[2:]
        ),
    ]
    pages = materialize(_with_null_safe_key(reduce(DataFrame.union, audit_dfs)))
    latest_page_id = F.max(F.struct(*PAGE_VERSION_COLUMNS))["page_id"].alias(
        "standing_page_id"
    )
    active_pages = pages.filter("reason is null").groupBy("slot").agg(latest_page_id)
    outcome = """coalesce(
        decode(reason, 'null_page', 'no_content', 'no_tables', 'no_table', reason),
        if(page_id = standing_page_id, 'standing', 'superseded')) as outcome"""
    unsupported = market_pages.filter(~is_supported_summary()).selectExpr(
        "'market'", "page_id", "'bad_key'", "0", "null"
    )
    return (
        skew_lookup_join(pages, active_pages, ["slot"], "left")
        .selectExpr("source", "page_id", outcome, "n_rows", "standing_page_id")
        .union(unsupported)
    )


def diff_active_pages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each page active `after` a load as 'added', 'kept' or 'replaced' relative to `before`."""
    previous_pages = _with_null_safe_key(before).selectExpr(
        "slot", "page_id as previous_page_id"
    )
    outcome = """case when previous_page_id is null then 'added'
                      when previous_page_id = page_id then 'kept' else 'replaced' end"""
    return (
        _with_null_safe_key(after)
        .join(previous_pages, "slot", "left")
        .select("source", "page_id", *PAGE_KEY[1:], "n_rows", "previous_page_id")
        .withColumn("outcome", F.expr(outcome))
    )


def _with_null_safe_key(pages: DataFrame) -> DataFrame:
    """Add the page key as the struct column `slot`, so that null fields compare equal in joins."""
    return pages.withColumn("slot", F.struct(*PAGE_KEY))
