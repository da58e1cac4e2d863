"""Parse board-wide summary pages into revenue, balance, income and dividend tables.

Header labels vary between tables, so they are looked up as data and never used as column names.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import evaluate_once
from tickerloom.functions.numbers import amount
from tickerloom.operators.picks import last_per_key, first_per_key
from tickerloom.operators.statements import with_fiscal_year
from tickerloom.schemas import PAGE_VERSION_COLUMNS
from tickerloom.sources.pages import parse_market_pages, with_rows

# Header labels of each column, in order of preference.
SYMBOL_LABEL = "公司代號"
COMPANY_LABELS = {"symbol": (SYMBOL_LABEL,), "name": ("公司名稱",)}
REVENUE_LABELS = COMPANY_LABELS | {"revenue": ("當月營收",)}
BALANCE_LABELS = COMPANY_LABELS | {
    "assets": ("資產總計", "資產總額"),
    "liabilities": ("負債總計", "負債總額"),
    "equity": ("權益總計", "權益總額"),
    "capital": ("股本",),
    "book_value_per_share": ("每股參考淨值",),
}
INCOME_LABELS = COMPANY_LABELS | {
    "net_income": ("本期淨利（淨損）", "本期稅後淨利（淨損）"),
    "other_comprehensive": (
        "其他綜合損益",
        "其他綜合損益（稅後）",
        "其他綜合損益（淨額）",
        "其他綜合損益（稅後淨額）",
        "本期其他綜合損益（稅後淨額）",
    ),
    "total_comprehensive": ("本期綜合損益總額", "本期綜合損益總額（稅後）"),
}
# Value of the symbol cell in an industry's total row.
TOTAL_LABEL = "合計"

ColumnLabels = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class SummarySpec:
    """Parsing configuration for one kind of summary page.

    `period` is the column name to use for `period_no`, and `n_periods` is the number of periods
    per year; both are None for annual pages. `pick_rows` adds the `rows` column to parsed pages.
    """

    kind: str
    pick_rows: Callable[[DataFrame], DataFrame]
    period: str | None = None
    n_periods: int | None = None

    @property
    def period_key(self) -> list[str]:
        """The columns that identify a reporting period."""
        return ["fiscal_year", self.period] if self.period else ["fiscal_year"]

    @property
    def page_key(self) -> list[str]:
        """The columns that identify a page across refetches."""
        return ["board", *self.period_key]

    def archive_key(self) -> list[str]:
        """Return `page_key` as SQL expressions in the key schema shared by all page kinds."""
        kind = f"'{self.kind}' as kind"
        period = f"int({self.period or 'null'}) as period_no"
        return ["'market' as source", "board as subject", kind, "fiscal_year", period]

    def accepts(self) -> Column:
        """Check whether a page is of this kind and has a valid period."""
        is_valid_period = (
            f"period_no between 1 and {self.n_periods}" if self.period else "true"
        )
        return F.expr(f"kind = '{self.kind}' and {is_valid_period}")

    def own_pages(self, pages: DataFrame) -> DataFrame:
        """Filter to the pages this spec accepts and normalize their period columns."""
        pages = with_fiscal_year(pages.filter(self.accepts()))
        return (
            pages.withColumnRenamed("period_no", self.period) if self.period else pages
        )

    def read(self, pages: DataFrame) -> DataFrame:
        """Parse each page of this kind into `rows`, setting `reason` if it yields none."""
        return self.pick_rows(parse_market_pages(self.own_pages(pages)))

    def standing_rows(self, parsed_pages: DataFrame) -> DataFrame:
        """Return the rows of the latest valid page for each board and period."""
        valid_pages = parsed_pages.filter("reason is null").select(
            *self.page_key, *PAGE_VERSION_COLUMNS, "rows"
        )
        latest_rows = last_per_key(
            valid_pages, self.page_key, PAGE_VERSION_COLUMNS
        ).selectExpr("* except (rows)", "inline(rows)")
        index_columns = [name for name in latest_rows.columns if name.endswith("_idx")]
        leading_columns = ["page_id", *index_columns, *self.page_key]
        return latest_rows.selectExpr(
            *leading_columns, f"* except ({', '.join(leading_columns)})"
        )

    def stack(self, pages: DataFrame) -> DataFrame:
        """Parse `pages` of this kind and return the latest rows for each board and period."""
        return self.standing_rows(self.read(pages))

    def per_company(self, pages: DataFrame) -> DataFrame:
        """Deduplicate the output of `stack`, keeping the first row per symbol and period."""
        return first_per_key(
            self.stack(pages).filter("symbol is not null"),
            ["symbol", *self.period_key],
            ["board", "table_idx", "row_idx"],
        )


def _filter_tables_by_width(pages: DataFrame, width_condition: str) -> DataFrame:
    """Add `used`: the tables whose `n_cols` meets `width_condition`, with `headers` and `body`."""
    tables_sql = f"""transform(filter(tables, t -> t.n_cols {width_condition}), t -> struct(
        t.table_idx, t.rows,
        filter(t.rows, r -> r.is_header).cells as headers,
        filter(t.rows, r -> not r.is_header) as body))"""
    return pages.withColumn("used", evaluate_once(F.expr(tables_sql)))


def _locate_columns(header_sql: str, labels: ColumnLabels) -> Column:
    """Return the `used` tables with `header` and `at`, each column's 1-based position or null."""

    def position_sql(candidate_labels: Sequence[str]) -> str:
        lookups = ", ".join(
            f"array_position(t.header, '{label}')" for label in candidate_labels
        )
        return f"int(get(array_remove(array({lookups}), 0L), 0))"

    positions = ", ".join(
        f"{position_sql(candidates)} as {name}" for name, candidates in labels.items()
    )
    return F.expr(f"""transform(
            transform(used, t -> struct(t.table_idx, t.body, {header_sql} as header)),
            t -> struct(t.table_idx, t.body, t.header, struct({positions}) as at))""")


def _build_typed_rows(labels: ColumnLabels, keep_others: bool = False) -> Column:
    """Flatten the body rows of all `used` tables into structs with one typed field per column."""

    def parse_row(table: Column, row: Column) -> Column:
        fields = [
            table["table_idx"].alias("table_idx"),
            row["row_idx"].alias("row_idx"),
        ]
        cells, positions = row["cells"], table["at"]
        for name in labels:
            cell = F.try_element_at(cells, positions[name])
            value = F.when(cell != "", cell) if name in COMPANY_LABELS else amount(cell)
            fields.append(value.alias(name))
        if keep_others:
            mapped_positions = F.array(
                *[F.coalesce(positions[name], F.lit(0)) for name in labels]
            )
            labelled_cells = F.arrays_zip(table["header"], cells).cast(
                "array<struct<label: string, cell: string>>"
            )
            other_cells = F.filter(
                labelled_cells,
                lambda c, i: (c["label"] != "")
                & ~F.array_contains(mapped_positions, i + 1),
            )
            fields.append(other_cells.alias("other_cells"))
        return F.struct(*fields)

    return F.flatten(
        F.transform(
            "used",
            lambda table: F.transform(table["body"], lambda r: parse_row(table, r)),
        )
    )


def _extract_revenue_rows(pages: DataFrame, keep_others: bool = False) -> DataFrame:
    """Extract revenue rows, excluding industry totals.

    Newer pages have column labels in each table's second header row; older ones use a body row.
    """
    label_row = (
        f"get(filter(flatten(used.rows).cells, c -> c[0] = '{SYMBOL_LABEL}'), 0)"
    )
    header_sql = f"coalesce(get(t.headers, 1), slice({label_row}, 1, 10))"
    pages_with_tables = _filter_tables_by_width(pages, "between 6 and 11").withColumn(
        "used", _locate_columns(header_sql, REVENUE_LABELS)
    )
    rows = F.filter(
        _build_typed_rows(REVENUE_LABELS, keep_others),
        lambda row: row["revenue"].isNotNull() & ~row["symbol"].eqNullSafe(TOTAL_LABEL),
    )
    return with_rows(pages_with_tables, rows).drop("used")


def _extract_season_rows(pages: DataFrame, labels: ColumnLabels) -> DataFrame:
    """Extract quarterly summary rows.

    Also adds `lacking`, the `table_idx` and `column_name` of each column with no matching label.
    """
    tables = F.filter(
        _locate_columns("try_element_at(t.headers, -1)", labels),
        lambda table: table["at"]["symbol"].isNotNull(),
    )
    missing_names = ", ".join(
        f"if(t.at.{name} is null, '{name}', null)" for name in labels
    )
    missing_columns_sql = f"""flatten(transform(used, t -> transform(
        array_compact(array({missing_names})), name -> struct(t.table_idx, name as column_name))))"""
    pages_with_tables = _filter_tables_by_width(pages, ">= 11").withColumn(
        "used", evaluate_once(tables)
    )
    parsed_pages = with_rows(
        pages_with_tables.withColumn("lacking", F.expr(missing_columns_sql)),
        _build_typed_rows(labels),
    )
    return parsed_pages.drop("used")


def _extract_dividend_cells(pages: DataFrame) -> DataFrame:
    cells_sql = """flatten(transform(used, t -> flatten(transform(t.body, r -> transform(
        r.cells, (cell, col_idx) -> struct(
            t.table_idx, r.row_idx, col_idx as col_idx,
            get(try_element_at(t.headers, -1), col_idx) as label, cell as cell))))))"""
    return with_rows(
        _filter_tables_by_width(pages, "between 6 and 20"), F.expr(cells_sql)
    ).drop("used")


REVENUE = SummarySpec("revenue", _extract_revenue_rows, "month_no", 12)
# Same as REVENUE, plus `other_cells`: the `label` and `cell` of every other labelled column.
FULL_REVENUE = SummarySpec(
    "revenue", lambda pages: _extract_revenue_rows(pages, True), "month_no", 12
)
BALANCE = SummarySpec(
    "balance", lambda pages: _extract_season_rows(pages, BALANCE_LABELS), "season", 4
)
INCOME = SummarySpec(
    "income", lambda pages: _extract_season_rows(pages, INCOME_LABELS), "season", 4
)
DIVIDENDS = SummarySpec("dividend", _extract_dividend_cells)
STORED_SUMMARIES = (FULL_REVENUE, BALANCE, INCOME, DIVIDENDS)


def is_supported_summary() -> Column:
    """Check whether any summary spec accepts a page. The result is never null."""
    return F.greatest(F.lit(False), *(spec.accepts() for spec in STORED_SUMMARIES))
