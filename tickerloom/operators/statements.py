"""Parse company statements and extract their figures.

Figures are extracted within each page, so only a few values per page are shuffled.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import amount
from tickerloom.functions.periods import fiscal_year
from tickerloom.operators.picks import last_per_key
from tickerloom.schemas import PAGE_VERSION_COLUMNS
from tickerloom.sources.pages import parse_statement_pages, with_rows

STATEMENT_KEY = ("symbol", "kind", "fiscal_year", "period_no")
SEASON_KEY = ("symbol", "fiscal_year", "season")

# Labels for each line item, by statement kind: the preferred label, then the fallback.
ITEM_LABELS = {
    "balance": {
        "equity": ("權益總額", "權益總計"),
        "assets": ("資產總額", "資產總計"),
        "liabilities": ("負債總額", "負債總計"),
        "capital": ("股本合計", "股本"),
    },
    "income": {"net_income": ("本期淨利（淨損）", "本期稅後淨利（淨損）")},
}
# Basic earnings per share. The label appears twice: first as a heading, then with its value.
EPS_LABEL = "基本每股盈餘"
# Total shares held by directors and supervisors.
INSIDERS_LABEL = "全體董監持股合計"

# Zero-based table and cell positions within a page.
_STATEMENT_TABLE_INDEX = 1
_HOLDINGS_TABLE_INDEX = 4
_AMOUNT_CELL_INDEX = 1
_PRIOR_AMOUNT_CELL_INDEX = 3
_CASH_DIVIDEND_CELL_INDEX = 7

PAR_VALUE = 10


def with_fiscal_year(df: DataFrame) -> DataFrame:
    """Add `fiscal_year` by converting `report_year` to the Gregorian calendar."""
    return df.withColumn("fiscal_year", fiscal_year(F.col("report_year")))


def read_statements(pages: DataFrame) -> DataFrame:
    """Parse each page into statement `rows`, setting `reason` if it contains no statement."""
    table_index = (
        f"if(kind = 'holdings', {_HOLDINGS_TABLE_INDEX}, {_STATEMENT_TABLE_INDEX})"
    )
    body_rows = F.expr(f"filter(get(tables, {table_index}).rows, r -> not r.is_header)")
    return with_rows(parse_statement_pages(with_fiscal_year(pages)), body_rows)


def get_valid_statements(pages: DataFrame, *kinds: str) -> DataFrame:
    """Return the valid statement pages of the given kinds, including superseded versions."""
    return read_statements(pages.filter(F.col("kind").isin(*kinds))).filter(
        "reason is null"
    )


def get_latest_statements(statements: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` from the latest valid page of each statement."""
    projected = statements.select(*STATEMENT_KEY, *PAGE_VERSION_COLUMNS, *columns)
    return last_per_key(projected, STATEMENT_KEY, PAGE_VERSION_COLUMNS)


def explode_statement_rows(statements: DataFrame) -> DataFrame:
    """Explode the latest valid page of each statement into one row per line."""
    return (
        get_latest_statements(statements, "rows")
        .selectExpr("*", "inline(rows)")
        .select(*STATEMENT_KEY, "row_idx", "cells", "page_id", "fetched_at")
    )


def _lookup_figure(
    labels: Sequence[str], cell_index: int = _AMOUNT_CELL_INDEX, occurrence: int = 0
) -> Column:
    """Read an amount from the matching row at index `occurrence`, trying `labels` in order.

    A blank cell does not trigger a fallback to the next label.
    """
    matches = ", ".join(
        f"filter(rows.cells, c -> c[0] = '{label}')" for label in labels
    )
    return amount(F.expr(f"get(get(concat({matches}), {occurrence}), {cell_index})"))


def figure_columns(kind: str) -> dict[str, Column]:
    """Map each figure of a statement kind to the expression that extracts it from `rows`."""
    if kind == "dividend":
        return {
            "dividend": amount(
                F.expr(f"get(rows[0].cells, {_CASH_DIVIDEND_CELL_INDEX})")
            )
        }
    if kind == "holdings":
        return {"held": _lookup_figure([INSIDERS_LABEL])}
    items = {item: _lookup_figure(labels) for item, labels in ITEM_LABELS[kind].items()}
    if kind == "income":
        return items | {"eps": _lookup_figure([EPS_LABEL], occurrence=1)}
    return items | {
        "prior_equity": _lookup_figure(
            ITEM_LABELS[kind]["equity"], _PRIOR_AMOUNT_CELL_INDEX
        )
    }


def extract_page_figures(
    statements: DataFrame, key: Sequence[str], kinds: Iterable[str]
) -> DataFrame:
    """Return each valid page's `key` plus its version and figures in a struct named by kind."""

    def build_figures_struct(kind: str) -> Column:
        fields = [value.alias(name) for name, value in figure_columns(kind).items()]
        return F.when(
            F.expr(f"kind = '{kind}'"), F.struct(*PAGE_VERSION_COLUMNS, *fields)
        ).alias(kind)

    return statements.select(*key, *map(build_figures_struct, kinds))


def extract_season_figures(statements: DataFrame) -> DataFrame:
    """Apply `extract_page_figures` to balance and income pages, keyed by company and quarter."""
    quarterly_statements = statements.withColumnRenamed("period_no", "season")
    return extract_page_figures(quarterly_statements, SEASON_KEY, ITEM_LABELS)


def get_latest_figures(page_figures: DataFrame, key: Sequence[str]) -> DataFrame:
    """Reduce the output of `extract_page_figures` to the latest figures of each kind per `key`.

    The result can be unioned with more page figures and aggregated again.
    """
    kinds = [name for name in page_figures.columns if name not in key]
    return page_figures.groupBy(*key).agg(
        *[F.expr(f"max({kind}) as {kind}") for kind in kinds]
    )


def line_item_columns() -> list[Column]:
    """Return the flattened `balance` and `income` items, plus `average_equity` and `shares`."""
    return [
        F.expr(sql)
        for sql in (
            "balance.equity",
            "balance.prior_equity",
            "balance.assets",
            "balance.liabilities",
            "balance.capital",
            "income.net_income",
            "income.eps",
            "double(balance.equity + balance.prior_equity) / 2 as average_equity",
            f"double(balance.capital) / {PAR_VALUE} as shares",
        )
    ]


def extract_line_items(pages: DataFrame) -> DataFrame:
    """Return the balance and income line items for each company and quarter."""
    latest = get_latest_figures(
        extract_season_figures(get_valid_statements(pages, *ITEM_LABELS)), SEASON_KEY
    )
    return latest.select(*SEASON_KEY, *line_item_columns())


def extract_company_dividends(pages: DataFrame) -> DataFrame:
    """Return the cash dividend per share from the latest resolution in each dividend statement."""
    dividend = figure_columns("dividend")["dividend"].alias("dividend")
    n_rows = F.expr("bigint(size(rows)) as n_rows")
    return get_latest_statements(
        get_valid_statements(pages, "dividend"), dividend, n_rows
    ).selectExpr(
        "symbol", "fiscal_year", "period_no as season", "dividend", "n_rows", "page_id"
    )


def scale_insider_holding(held_column: str) -> Column:
    """Return the shares held divided by 10, as `insider_holding`.

    Statements report shares in thousands, so dividing this by their `shares` gives a percentage.
    """
    return F.expr(f"double({held_column}) / 10 as insider_holding")


def insider_holdings(pages: DataFrame) -> DataFrame:
    """Return the shares `held` by directors and supervisors for each company and month."""
    shares_held = figure_columns("holdings")["held"].alias("held")
    return (
        get_latest_statements(get_valid_statements(pages, "holdings"), shares_held)
        .withColumnRenamed("period_no", "month_no")
        .select(
            "symbol",
            "fiscal_year",
            "month_no",
            "held",
            scale_insider_holding("held"),
            "page_id",
        )
    )
