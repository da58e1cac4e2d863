"""Date parsing and formatting for the source feeds, independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month names used in HTTP dates.
_DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
_MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_HTTP_DATE_PATTERN = (
    rf"\A({'|'.join(_DAY_NAMES)}), [0-9]{{2}} ({'|'.join(_MONTH_NAMES)}) {_YEAR_PATTERN} "
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] GMT\z"
)
_SNAPSHOT_PREFIX = "trading_"
_SNAPSHOT_NAME_PATTERN = (
    rf"\A{_SNAPSHOT_PREFIX}({_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}})\z"
)
_SLASHED_DATE_PATTERN = rf"\A{_YEAR_PATTERN}/[0-9]{{2}}/[0-9]{{2}}\z"


def snapshot_date(file_name: Column | str) -> Column:
    """Parse the date from a file name that is exactly `trading_YYYY-MM-DD`, or return null."""
    return F.regexp_extract(file_name, _SNAPSHOT_NAME_PATTERN, 1).try_cast("date")


def snapshot_name(day: Column) -> Column:
    """Build the snapshot file name for `day`."""
    return F.concat(F.lit(_SNAPSHOT_PREFIX), day.cast("string"))


def publication_date(header: Column) -> Column:
    """The date of a header like `Fri, 05 Jan 2024 21:00:00 GMT`, as written; else null."""
    month = F.array_position(F.lit(_MONTH_NAMES), header.substr(9, 3)).cast("string")
    date_str = F.concat_ws("-", header.substr(13, 4), month, header.substr(6, 2))
    return F.when(header.rlike(_HTTP_DATE_PATTERN), date_str.try_cast("date"))


def broker_report_date(text: Column | str) -> Column:
    """Parse a date in strict `YYYY/MM/DD` format, or return null if it is invalid."""
    return F.translate(
        F.regexp_extract(text, _SLASHED_DATE_PATTERN, 0), "/", "-"
    ).try_cast("date")


def date_sql(day: datetime.date | None) -> str:
    """Format a date as a SQL literal. Unlike `lit`, this supports mistyped, very early years."""
    return f"date'{day.isoformat()}'" if day else "date(null)"


def is_weekend(day: Column | str) -> Column:
    """Check whether `day` is a Saturday or Sunday. Holidays are not considered."""
    return F.weekday(day) > 4


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
