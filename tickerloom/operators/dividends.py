"""Normalize long-format dividend cells from any layout into one typed row per company and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import first_matching_case
from tickerloom.functions.numbers import amount
from tickerloom.functions.periods import fiscal_year
from tickerloom.operators.picks import first_per_key
from tickerloom.schemas import AMOUNT_TYPE

# Header labels for each field. Tables without a header are mapped by position, in this order.
_FIELD_LABELS = {
    "symbol": ("公司代號", "代號"),
    "name": ("公司名稱", "名稱"),
    "earnings_year": ("股利年度", "年度"),
    "resolved_on": ("決議日",),
    "cash_dividend": ("現金股利", "現金"),
    "share_dividend": ("股票股利", "股票"),
}


def normalize_dividends(cells: DataFrame) -> DataFrame:
    """Return cash and share dividends per share for each symbol and its page's `fiscal_year`.

    Some tables split a dividend by source (earnings or reserves); these parts are summed.
    A dividend is null if none of its cells is numeric. `earnings_year` is the year whose profit
    is distributed, and `is_labelled` is false where fields were mapped by position. Deduplication
    prefers rows with amounts, then the latest resolution date, then the first in source order.
    """
    field_by_label = first_matching_case(
        {name: F.col("label").isin(*labels) for name, labels in _FIELD_LABELS.items()}
    )
    field_by_position = F.get(F.lit(list(_FIELD_LABELS)), "col_idx")

    def get_text(name: str) -> Column:
        return F.expr(
            f"nullif(min_by(cell, col_idx) filter (where field = '{name}'), '')"
        )

    def sum_amounts(name: str) -> Column:
        return (
            F.sum(F.when(F.col("field") == name, amount(F.col("cell"))))
            .cast(AMOUNT_TYPE)
            .alias(name)
        )

    parsed_rows = (
        cells.withColumn(
            "field",
            F.when(F.isnull("label"), field_by_position).otherwise(field_by_label),
        )
        .filter("field is not null")
        .groupBy("board", "fiscal_year", "table_idx", "row_idx")
        .agg(
            get_text("symbol").alias("symbol"),
            get_text("name").alias("name"),
            _parse_year(get_text("earnings_year")).alias("earnings_year"),
            _parse_slash_date(get_text("resolved_on")).alias("resolved_on"),
            sum_amounts("cash_dividend"),
            sum_amounts("share_dividend"),
            F.expr("count(label) > 0 as is_labelled"),
        )
        .filter(F.col("symbol").rlike(r"\A[0-9A-Za-z]+\z"))
    )
    order_by = [
        F.expr("cash_dividend is null and share_dividend is null"),
        F.desc_nulls_last("resolved_on"),
        "board",
        "table_idx",
        "row_idx",
    ]
    key_columns = ["symbol", "fiscal_year"]
    value_columns = [name for name in _FIELD_LABELS if name not in key_columns]
    return first_per_key(parsed_rows, key_columns, order_by).select(
        *key_columns, *value_columns, "is_labelled"
    )


def _parse_year(text: Column) -> Column:
    """Parse the leading ROC or Gregorian year in `text` into a Gregorian year."""
    return fiscal_year(
        F.regexp_extract(text, r"\A[0-9]{2,4}(?![0-9])", 0).try_cast("int")
    )


def _parse_slash_date(text: Column) -> Column:
    """Parse an ROC or Gregorian date such as `112/03/26` or `2023/03/26`."""
    month_and_day = F.regexp_extract(text, r"\A[0-9]+(/[0-9]{1,2}/[0-9]{1,2})\z", 1)
    date_string = F.concat(
        _parse_year(text).cast("string"), F.translate(month_and_day, "/", "-")
    )
    return F.when(month_and_day != "", date_string.try_cast("date"))
