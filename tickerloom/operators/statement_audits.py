"""Data quality checks for archived statements: missing pages, unknown labels and restatements."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.periods import roc_year, statement_period_key
from tickerloom.operators import statements
from tickerloom.operators.fundamentals import (
    RATIO_STATEMENTS,
    list_required_statements,
    prefilter_pages,
)
from tickerloom.operators.ordered import scan_in_order
from tickerloom.operators.statements import ITEM_LABELS, SEASON_KEY, STATEMENT_KEY
from tickerloom.schemas import PAGE_VERSION_COLUMNS, TOTAL_TYPE
from tickerloom.workspace import materialize

# Requests also fetch the cash flow statement, although no ratio uses it.
_REQUIRED_STATEMENTS = RATIO_STATEMENTS | {"cash_flow": "season"}


def find_missing_pages(periods: DataFrame, pages: DataFrame) -> DataFrame:
    """Return required statements with no valid archived page, identified by their fetch keys."""
    key = list(STATEMENT_KEY)
    required = (
        list_required_statements(periods, _REQUIRED_STATEMENTS)
        .groupBy(*key)
        .agg(F.expr("count(*) as n_requests"))
    )
    required = materialize(required)
    fetched = (
        statements.read_statements(prefilter_pages(required, pages))
        .groupBy(*key)
        .agg(F.expr("count(*) as n_fetched"), F.expr("any(reason is null) as is_met"))
    )
    return (
        required.join(fetched, key, "left")
        .filter("is_met is not true")
        .select(
            "symbol",
            "kind",
            roc_year(F.col("fiscal_year")).alias("roc_year"),
            statement_period_key(F.col("kind"), F.col("period_no")).alias("period_key"),
            "n_requests",
            F.expr("coalesce(n_fetched, 0) as n_fetched"),
        )
    )


def summarize_label_usage(pages: DataFrame) -> DataFrame:
    """Count the uses of each balance and income label, and flag those mapped to a line item."""
    known_labels = [
        f"('{kind}', '{label}')"
        for kind, items in ITEM_LABELS.items()
        for labels in items.values()
        for label in labels
    ] + [f"('income', '{statements.EPS_LABEL}')"]
    row_labels = F.expr("transform(rows, r -> r.cells[0]) as labels")
    return (
        statements.get_latest_statements(
            statements.get_valid_statements(pages, *ITEM_LABELS), row_labels
        )
        .selectExpr("*", "explode(labels) as label")
        .filter("label <> ''")
        .groupBy("kind", "label", "symbol")
        .agg(
            F.expr("count(*) as n_rows"),
            F.expr("count(distinct page_id) as n_statements"),
            F.expr("min(fiscal_year) as first_year"),
            F.expr("max(fiscal_year) as last_year"),
        )
        .groupBy("kind", "label")
        .agg(
            F.expr("sum(n_rows) as n_rows"),
            F.expr("sum(n_statements) as n_statements"),
            F.expr("count(*) as n_symbols"),
            F.expr("min(first_year) as first_year"),
            F.expr("max(last_year) as last_year"),
        )
        .withColumn("is_known", F.expr(f"(kind, label) in ({', '.join(known_labels)})"))
    )


def find_restatements(pages: DataFrame) -> DataFrame:
    """Return the figures that changed between consecutive versions of a statement."""

    def add_previous_items(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("old_items", F.lag("items").over(window))

    def build_item_map(kind: str) -> Column:
        figures = statements.figure_columns(kind)
        figures.pop("prior_equity", None)
        item_map = F.map_from_arrays(F.lit(list(figures)), F.array(*figures.values()))
        return F.when(F.col("kind") == kind, item_map)

    versions = materialize(
        statements.get_valid_statements(pages, *ITEM_LABELS).select(
            *STATEMENT_KEY,
            *PAGE_VERSION_COLUMNS,
            F.coalesce(*map(build_item_map, ITEM_LABELS)).alias("items"),
        )
    )
    return (
        scan_in_order(
            versions,
            STATEMENT_KEY,
            PAGE_VERSION_COLUMNS,
            frames=add_previous_items,
            before=1,
        )
        .filter("old_items is not null")
        .selectExpr("*", "explode(items) as (item, new_value)")
        .selectExpr(
            "page_id",
            "item",
            "symbol",
            "fiscal_year",
            "period_no as season",
            "fetched_at",
            "old_items[item] as old_value",
            "new_value",
        )
        .filter("old_value is distinct from new_value")
    )


def reconcile_with_summaries(
    line_items: DataFrame, balance: DataFrame, income: DataFrame
) -> DataFrame:
    """Return the figures that differ between company `line_items` and the market summaries.

    `balance` and `income` must have one row per company and quarter.
    """
    key = list(SEASON_KEY)
    balance_items = list(ITEM_LABELS["balance"])
    income_items = list(ITEM_LABELS["income"])
    company_values = line_items.unpivot(
        key, balance_items + income_items, "item", "company_value"
    )
    market_values = balance.unpivot(
        key, balance_items, "item", "market_value"
    ).unionByName(income.unpivot(key, income_items, "item", "market_value"))
    return (
        company_values.join(market_values, [*key, "item"])
        .filter("company_value <> market_value")
        .withColumn(
            "difference", F.expr(f"cast(company_value - market_value as {TOTAL_TYPE})")
        )
    )
