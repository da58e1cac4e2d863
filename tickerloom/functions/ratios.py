"""Financial ratio definitions. Ratios are not annualized, and negative values are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator and denominator of each ratio.
RATIOS = {
    "return_on_equity": ("net_income", "average_equity"),
    "payout_ratio": ("dividend", "eps"),
    "dividend_yield": ("dividend", "average_close"),
    "price_earnings": ("average_close", "eps"),
    "debt_ratio": ("liabilities", "assets"),
    "insider_holding_ratio": ("insider_holding", "shares"),
    "net_worth_per_share": ("assets - liabilities", "shares"),
}


def ratio_columns(*names: str) -> list[Column]:
    """Build a column per named ratio. A null input or zero denominator nulls only that ratio."""
    return [
        F.expr("try_divide(double({}), double({}))".format(*RATIOS[name])).alias(name)
        for name in names
    ]
