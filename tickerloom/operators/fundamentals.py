"""Compute company financial ratios from statements and prices."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_date
from tickerloom.functions.numbers import safe_divide
from tickerloom.functions.periods import roc_year
from tickerloom.functions.ratios import RATIOS, ratio_columns
from tickerloom.operators import statements
from tickerloom.operators.closes import (
    symbol_date_window,
    daily_closes,
    year_to_date_averages,
)
from tickerloom.operators.joins import skew_lookup_join, prefilter_by_keys
from tickerloom.operators.ordered import with_rank
from tickerloom.operators.picks import last_per_key
from tickerloom.operators.watchlist import filter_by_watchlist
from tickerloom.schemas import PAGE_VERSION_COLUMNS
from tickerloom.workspace import materialize

# Maps each statement kind used by the ratios to the request column that holds its period.
RATIO_STATEMENTS = {
    "balance": "season",
    "income": "season",
    "dividend": "season",
    "holdings": "n_months",
}

# Requests with the same key have the same result; `season` is derived from `n_months`.
_PERIOD_KEY = ["symbol", "fiscal_year", "n_months"]


def reporting_periods(requests: DataFrame) -> DataFrame:
    """Resolve the months and season (quarter) available to each request on its `as_of` date.

    Monthly figures are available after the 15th of the next month. One season counts as available
    for every four such months, so both can be below 1 early in the year. Both are null for a
    future year.
    """
    timing_sql = """case when fiscal_year > year(as_of) then 'future'
                     when fiscal_year < year(as_of) then 'past' else 'current' end"""
    n_months_sql = """case timing when 'past' then 12
                              when 'current' then month(as_of) - if(day(as_of) > 15, 1, 2) end"""
    return (
        statements.with_fiscal_year(requests)
        .withColumns(
            {"roc_year": roc_year(F.col("fiscal_year")), "timing": F.expr(timing_sql)}
        )
        .withColumn("n_months", F.expr(n_months_sql))
        .withColumn(
            "season", F.expr("if(timing = 'past', 4, int(floor(n_months / 4)))")
        )
        .drop("report_year", "as_of")
    )


def list_required_statements(
    periods: DataFrame, period_columns: Mapping[str, str]
) -> DataFrame:
    """Expand `reporting_periods` output to one row per required `kind` and `period_no`."""
    stack_args = ", ".join(
        f"'{kind}', {column}" for kind, column in period_columns.items()
    )
    required = periods.selectExpr(
        "*", f"stack({len(period_columns)}, {stack_args}) as (kind, period_no)"
    )
    return required.filter("period_no >= 1")


def prefilter_pages(required: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter `pages`, without a shuffle, to a superset of the materialized `required` keys."""
    return prefilter_by_keys(
        required, statements.with_fiscal_year(pages), statements.STATEMENT_KEY
    )


def compute_requested_ratios(
    periods: DataFrame, pages: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute the seven ratios for each `reporting_periods` row, except future years.

    Each page is parsed once in the scan stage, however many requests need it, and only the
    extracted figures are joined.
    """
    key_columns = statements.STATEMENT_KEY
    requests = periods.filter("timing <> 'future'")
    required = (
        list_required_statements(requests, RATIO_STATEMENTS)
        .select(*key_columns, "n_months")
        .distinct()
    )
    required = materialize(required)
    valid_statements = statements.get_valid_statements(
        prefilter_pages(required, pages), *RATIO_STATEMENTS
    )
    ratio_inputs = _build_ratio_inputs(
        statements.get_latest_figures(
            statements.extract_page_figures(
                valid_statements, key_columns, RATIO_STATEMENTS
            ),
            key_columns,
        )
        .join(required, list(key_columns))
        .drop("kind", "period_no")
    )
    bars_with_year = bars.withColumn("fiscal_year", F.year("trade_date"))
    average_closes = _average_closes(
        prefilter_by_keys(required, bars_with_year, ["symbol", "fiscal_year"])
    )
    period_lookup = ratio_inputs.join(
        average_closes.join(required, _PERIOD_KEY, "left_semi"), _PERIOD_KEY, "full"
    )
    return skew_lookup_join(requests, period_lookup, _PERIOD_KEY, "left").select(
        "request_id",
        *statements.SEASON_KEY,
        "n_months",
        "average_close",
        *ratio_columns(*RATIOS),
    )


def annual_ratios(pages: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the seven ratios per company and year with a year-end balance or income statement."""
    year_end_pages = pages.filter(
        "period_no in (4, 12) and (period_no = 12) = (kind = 'holdings')"
    )
    valid_statements = statements.get_valid_statements(
        year_end_pages, *RATIO_STATEMENTS
    )
    annual_statements = valid_statements.withColumn("n_months", F.lit(12))
    return (
        _build_ratio_inputs(
            statements.extract_page_figures(
                annual_statements, _PERIOD_KEY, RATIO_STATEMENTS
            )
        )
        .filter("has_items")
        .join(_average_closes(bars), _PERIOD_KEY, "left")
        .select("symbol", "fiscal_year", *ratio_columns(*RATIOS))
    )


def rank_ratios(ratios: DataFrame) -> DataFrame:
    """Rank each non-null ratio within its year. Values equal to six decimal places share a rank."""
    group_columns = ["fiscal_year", "ratio"]
    ratio_values = materialize(
        ratios.unpivot(["symbol", "fiscal_year"], list(RATIOS), "ratio", "ratio_value")
        .filter("ratio_value is not null")
        .withColumn("level", F.round("ratio_value", 6))
    )
    # Safe to broadcast: seven rows per year.
    group_sizes = F.broadcast(
        ratio_values.groupBy(*group_columns).agg(F.expr("count(*) as n_companies"))
    )
    return (
        with_rank(ratio_values, group_columns, "level", "rank")
        .join(group_sizes, group_columns)
        .selectExpr(
            "symbol",
            *group_columns,
            "ratio_value",
            "n_companies",
            "rank - 1 as n_below",
            "(rank - 1) / greatest(n_companies - 1, 1) as percentile_rank",
        )
    )


def with_latest_ratios(hits: DataFrame, pages: DataFrame, bars: DataFrame) -> DataFrame:
    """Enrich each hit with its latest annual ratios from before the year of its `trade_date`."""
    hits = materialize(hits)
    prior_ratios = (
        annual_ratios(
            prefilter_by_keys(hits, pages, ["symbol"]), filter_by_watchlist(bars, hits)
        )
        .join(hits.select("symbol", "trade_date"), "symbol")
        .filter("fiscal_year < year(trade_date)")
        .drop("trade_date")
    )
    return hits.join(
        last_per_key(prior_ratios, ["symbol"], ["fiscal_year"]), "symbol", "left"
    )


def daily_price_earnings(bars: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute point-in-time daily P/E using the latest annual EPS fetched before each day (UTC).

    EPS updates are unioned with the closes and forward-filled, so no range join is needed and
    a restatement never changes an earlier day.
    """
    eps_updates = (
        statements.get_valid_statements(pages.filter("period_no = 4"), "income")
        .withColumn("eps", statements.figure_columns("income")["eps"])
        .filter("eps is not null")
        .groupBy("symbol", F.date_add(utc_date("fetched_at"), 1).alias("trade_date"))
        .agg(F.max(F.struct("fiscal_year", *PAGE_VERSION_COLUMNS, "eps")).alias("news"))
    )
    latest_eps = F.max("news").over(
        symbol_date_window().rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_closes(bars)
        .unionByName(eps_updates, allowMissingColumns=True)
        .withColumn("known", latest_eps)
        .filter("close_price is not null")
        .select("symbol", "trade_date", "close_price", "known.fiscal_year", "known.eps")
        .withColumn("price_earnings", safe_divide("close_price", "eps"))
    )


def _build_ratio_inputs(figures: DataFrame) -> DataFrame:
    return statements.get_latest_figures(figures, _PERIOD_KEY).select(
        *_PERIOD_KEY,
        *statements.line_item_columns(),
        "dividend.dividend",
        statements.scale_insider_holding("holdings.held"),
        F.expr("balance is not null or income is not null as has_items"),
    )


def _average_closes(bars: DataFrame) -> DataFrame:
    averages = year_to_date_averages(bars).withColumnRenamed("month_no", "n_months")
    return averages.select(*_PERIOD_KEY, "average_close")
