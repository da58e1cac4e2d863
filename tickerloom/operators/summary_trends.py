"""Growth rates, trailing totals and ratios computed from the board-wide summaries.

Inputs have one row per company and period, so window partitions are bounded by the number of
periods. Prior periods are looked up with range frames, so a missing period yields null instead of
falling back to an older row.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numbers import safe_divide
from tickerloom.functions.periods import calendar_month, month_index, revenue_page_key
from tickerloom.functions.ratios import ratio_columns
from tickerloom.operators.statements import PAR_VALUE, SEASON_KEY
from tickerloom.operators.summaries import REVENUE
from tickerloom.schemas import TOTAL_TYPE


def _month_index_column() -> Column:
    return month_index(F.col("fiscal_year"), F.col("month_no"))


def _lag_by_periods(column: str, periods: int, window: WindowSpec) -> Column:
    return F.max(column).over(window.rangeBetween(-periods, -periods))


def _season_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy(F.expr("fiscal_year * 4L + season"))


def revenue_growth(revenue: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth and trailing twelve-month revenue."""
    window = Window.partitionBy("symbol").orderBy("month")
    ttm_window = window.rangeBetween(-11, 0)

    def growth_rate(months: int) -> Column:
        prior_revenue = _lag_by_periods("revenue", months, window)
        return F.when(prior_revenue > 0, safe_divide("revenue", prior_revenue) - 1)

    ttm_revenue = F.when(
        F.count("*").over(ttm_window) == 12, F.sum("revenue").over(ttm_window)
    )
    return revenue.withColumn("month", _month_index_column()).select(
        "symbol",
        "fiscal_year",
        "month_no",
        "revenue",
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
        ttm_revenue.cast(TOTAL_TYPE).alias("trailing_revenue"),
    )


def compute_trailing_income(income: DataFrame) -> DataFrame:
    """Derive single-quarter and trailing four-quarter net income from year-to-date values."""
    window = _season_window()
    # Exactly one of the four preceding quarters is a Q4, which holds the prior year's total.
    prior_year_income = F.max(F.expr("if(season = 4, net_income, null)")).over(
        window.rangeBetween(-4, -1)
    )
    quarter_income_sql = "if(season = 1, net_income, net_income - season_before)"
    ttm_income_sql = "if(season = 4, net_income, net_income + last_year - year_before)"
    return income.withColumns(
        {
            "season_before": _lag_by_periods("net_income", 1, window),
            "year_before": _lag_by_periods("net_income", 4, window),
            "last_year": prior_year_income,
        }
    ).selectExpr(
        *SEASON_KEY,
        "net_income",
        f"cast({quarter_income_sql} as {TOTAL_TYPE}) as season_income",
        f"cast({ttm_income_sql} as {TOTAL_TYPE}) as trailing_income",
    )


def compute_market_fundamentals(
    balance: DataFrame, income: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Return figures and ratios for each company and quarter present in `balance` or `income`."""
    key = list(SEASON_KEY)
    ytd_revenue = (
        revenue.selectExpr(
            "*", "explode(sequence(int(ceil(month_no / 3)), 4)) as season"
        )
        .groupBy(*key)
        .agg(
            F.expr(
                f"cast(if(count(*) = 3 * season, sum(revenue), null) as {TOTAL_TYPE}) as revenue"
            )
        )
    )
    equity_sum = F.col("equity") + _lag_by_periods("equity", 4, _season_window())
    return (
        balance.select(*key, "assets", "liabilities", "equity", "capital")
        .withColumn("average_equity", equity_sum.cast("double") / 2)
        .withColumn("shares", F.expr(f"double(capital) / {PAR_VALUE}"))
        .join(income.select(*key, "net_income"), key, "full")
        .join(ytd_revenue, key, "left")
        .select(
            *key,
            "assets",
            "equity",
            "net_income",
            "revenue",
            *ratio_columns("debt_ratio"),
            safe_divide("net_income", "revenue").alias("net_margin"),
            *ratio_columns("return_on_equity", "net_worth_per_share"),
        )
    )


def find_missing_revenue_months(pages: DataFrame) -> DataFrame:
    """Find months with no revenue rows, from each board's first page to the latest of any board."""
    latest_month = (
        REVENUE.own_pages(pages).select(F.max(_month_index_column())).scalar()
    )
    next_fetched_month = F.lead("month").over(
        Window.partitionBy("board").orderBy("month")
    )
    # Expand each fetched month into a range that ends just before the board's next fetched month.
    return (
        REVENUE.read(pages)
        .groupBy("board", _month_index_column().alias("month"))
        .agg(F.expr("count(*) as n_pages"), F.expr("any(reason is null) as has_rows"))
        .withColumn("following", next_fetched_month)
        .withColumn("through", F.coalesce(F.col("following") - 1, latest_month))
        .selectExpr("*", "explode(sequence(month, through)) as expected")
        .filter("expected > month or not has_rows")
        .withColumns(calendar_month(F.col("expected")))
        .select(
            "board",
            "fiscal_year",
            "month_no",
            revenue_page_key(F.col("fiscal_year"), F.col("month_no")).alias("page_key"),
            F.expr("if(expected = month, n_pages, 0) as n_fetched"),
        )
    )
