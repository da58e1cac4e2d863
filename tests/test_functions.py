"""Check number, date and period functions against hand-computed values.

The malformed inputs are synthetic.
"""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows
from tickerloom.functions import dates, numbers, periods
from tickerloom.operators.fundamentals import reporting_periods

CASES = {
    numbers.plain_decimal: {
        "34.5": Decimal("34.5"),
        " -007 ": Decimal(-7),
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "0." + "3" * 60: Decimal("0.3333"),
        "9" * 14: Decimal("9" * 14),
        **dict.fromkeys(
            ["9" * 15, "9" * 14 + ".99995", "1,200", "NaN", "1e3", "+1", ".5", "5."]
        ),
        **dict.fromkeys(["", " ", "--", "１", "1\n", "\t1", None]),
    },
    numbers.plain_integer: {
        " 12 ": 12,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), "10.0", "1,000", "1 0", "", None]),
    },
    numbers.amount: {
        "-1,234,567.5": Decimal("-1234567.5"),
        "9" * 20: Decimal("9" * 20),
        **dict.fromkeys(["9" * 21, "(5)", ",", "--", "", None]),
    },
    dates.snapshot_date: {
        "trading_2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["trading_2023-02-29", "trading_2024-1-05", "trading_2024-01-05.tmp"]
        ),
        **dict.fromkeys(
            ["copy_trading_2024-01-05", "trading_0000-01-05", "trading_latest", None]
        ),
    },
    dates.publication_date: {
        "Fri, 05 Jan 2024 21:00:00 GMT": date(2024, 1, 5),
        "Mon, 31 Dec 2023 23:59:59 GMT": date(2023, 12, 31),
        **dict.fromkeys(
            ["Fri, 31 Apr 2024 21:00:00 GMT", "Fri, 05 Jan 2024 24:00:00 GMT"]
        ),
        **dict.fromkeys(["Fri, 5 Jan 2024 21:00:00 GMT", "2024-01-05", "", None]),
    },
    dates.broker_report_date: {
        "2024/01/05": date(2024, 1, 5),
        **dict.fromkeys(
            ["2024-01-05", "2024/1/5", "113/01/05", "2024/08/32", "", None]
        ),
    },
    dates.is_weekend: {date(2024, 1, day): day in (6, 7) for day in range(5, 9)},
    periods.fiscal_year: {113: 2024, 2024: 2024, 1911: 3822, 1912: 1912},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function(spark, function):
    input_df = spark.createDataFrame(pa.table({"value": list(CASES[function])}))
    assert (
        dict(collect_rows(input_df.select("value", function(F.col("value")))))
        == CASES[function]
    )


def test_resolve_reporting_periods(spark):
    expected_periods = {
        (2023, date(2024, 1, 10)): (12, 4),
        (2024, date(2024, 1, 10)): (-1, -1),
        (2024, date(2024, 5, 15)): (3, 0),
        (113, date(2024, 5, 16)): (4, 1),
        (2024, date(2024, 9, 16)): (8, 2),
        (2024, date(2024, 12, 31)): (11, 2),
        (2025, date(2024, 12, 31)): (None, None),
    }
    requests = [
        (request_id, "1101", *params)
        for request_id, params in enumerate(expected_periods)
    ]
    periods_df = reporting_periods(
        create_df(spark, "ratio_requests", requests)
    ).orderBy("request_id")
    assert collect_rows(periods_df.select("n_months", "season")) == list(
        expected_periods.values()
    )
