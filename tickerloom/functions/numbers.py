"""Strict numeric parsing and safe division. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.schemas import AMOUNT_TYPE, PRICE_TYPE

# A cast alone would also accept '1e3', '+5', '.5' and non-ASCII digits.
_INTEGER_PATTERN = r"\A *-?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"

TICKS_PER_UNIT = 10_000


def plain_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint, ignoring surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def plain_decimal(text: Column, data_type: str = PRICE_TYPE) -> Column:
    """Parse a plain integer with an optional fractional part as `data_type`, rounding half up."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def amount(text: Column) -> Column:
    """Parse a financial statement amount as a plain decimal after removing commas."""
    return plain_decimal(F.replace(text, F.lit(",")), AMOUNT_TYPE)


def _to_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return F.try_divide(_to_double(numerator), _to_double(denominator))


def price_return(end_price: Column | str, start_price: Column | str) -> Column:
    """Compute `end_price / start_price - 1`, or return null unless both prices are positive.

    Prices are converted to whole ticks so equal ratios give identical doubles at any price level.
    """
    end, start = (
        F.rint(_to_double(price) * TICKS_PER_UNIT) for price in (end_price, start_price)
    )
    return F.when(F.least(start, end) > 0, end / start - 1)
