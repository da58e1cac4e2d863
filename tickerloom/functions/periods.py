"""Helpers for fiscal years, Republic of China (ROC) years and reporting period page keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year 1 of the ROC calendar is 1912.
ROC_OFFSET = 1911

# Company statement kinds published monthly; all other kinds are quarterly.
MONTHLY_KINDS = ("holdings", "revenue")

# Market revenue page keys have a '_0' suffix after this ROC year.
_LAST_UNSUFFIXED_YEAR = 98


def fiscal_year(report_year: Column) -> Column:
    """Normalize an ROC or Gregorian `report_year` to a Gregorian year."""
    return F.when(report_year <= ROC_OFFSET, report_year + ROC_OFFSET).otherwise(
        report_year
    )


def roc_year(year: Column) -> Column:
    """Convert a Gregorian year to an ROC year."""
    return year - ROC_OFFSET


def month_index(year: Column, month: Column) -> Column:
    """Count the months since January of year 0, so that consecutive months differ by one."""
    return year.cast("bigint") * 12 + month - 1


def calendar_month(index: Column) -> dict[str, Column]:
    """Convert a month index to `fiscal_year` and `month_no` columns."""
    return {
        "fiscal_year": F.floor(index / 12).cast("int"),
        "month_no": (F.pmod(index, F.lit(12)) + 1).cast("int"),
    }


def statement_period_key(kind: Column, period: Column) -> Column:
    """Format the period for a statement request: two digits for months, one for quarters."""
    padded = F.format_string("%02d", period)
    return F.when(kind.isin(*MONTHLY_KINDS), padded).otherwise(period.cast("string"))


def revenue_page_key(year: Column, month: Column) -> Column:
    """Build the key of a monthly market revenue page, such as `98_11` or `113_4_0`."""
    roc = roc_year(year)
    suffix = F.when(roc > _LAST_UNSUFFIXED_YEAR, "0")
    return F.concat_ws("_", roc.cast("string"), month.cast("string"), suffix)
