"""Parse broker buy/sell reports: Big5-HKSCS CSV with two records side by side on each line."""

import csv
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import first_matching_case, evaluate_once
from tickerloom.functions.dates import broker_report_date
from tickerloom.functions.numbers import plain_decimal, plain_integer
from tickerloom.sources.documents import decode_and_parse

# Report layout: title line count, column offsets of each line's two records, and record fields.
_TITLE_LINE_COUNT = 3
_RECORD_OFFSETS = (1, 7)
_RECORD_FIELDS = ("broker", "price", "buy", "sell")
_BRANCH_CODE_LENGTH = 4

_RAW_RECORDS_TYPE = pa.list_(pa.struct({name: pa.string() for name in _RECORD_FIELDS}))


def with_trade_date(reports: DataFrame) -> DataFrame:
    """Add `trade_date`, which is null if `report_date` is not a valid date."""
    return reports.withColumn("trade_date", broker_report_date("report_date"))


def parse_reports(reports: DataFrame) -> DataFrame:
    """Add each report's `trade_date` and typed `records`, or a rejection `reason`.

    The reasons are 'bad_date', 'bad_bytes', 'bad_record' and 'no_data'. A single malformed number
    rejects the whole report, since a partially loaded day would never be reloaded.
    Rejected reports keep their raw bytes in `content`.
    """
    raw_records = decode_and_parse(
        _split_csv_records, _RAW_RECORDS_TYPE, F.col("raw_bytes"), F.lit("big5hkscs")
    )
    has_invalid_number = (
        "exists(records, r -> r.price is null or r.buy is null or r.sell is null)"
    )
    reason = first_matching_case(
        {
            "bad_date": F.expr("trade_date is null"),
            "bad_bytes": F.expr("_halves is null"),
            "bad_record": F.expr(has_invalid_number),
            "no_data": F.expr("size(records) = 0"),
        }
    )
    return (
        with_trade_date(reports)
        .withColumn("_halves", evaluate_once(raw_records))
        .withColumn("records", evaluate_once(F.transform("_halves", _parse_record)))
        .withColumn("reason", reason)
        .selectExpr(
            "* except (report_date, raw_bytes, _halves, records)",
            "if(reason is null, records, array()) as records",
            "if(reason is null, null, raw_bytes) as content",
        )
    )


def get_valid_reports(reports: DataFrame) -> DataFrame:
    """Parse the reports and drop the rejected ones."""
    return parse_reports(reports).filter("reason is null").drop("reason", "content")


def explode_report_records(parsed_reports: DataFrame) -> DataFrame:
    """Explode parsed reports into one row per record, numbered line by line, left to right."""
    return parsed_reports.selectExpr(
        "*", "posexplode(records) as (position, record)"
    ).selectExpr(
        "report_id", "position + 1 as record_no", "symbol", "trade_date", "record.*"
    )


def sum_shares_traded(side: str) -> Column:
    """Sum the shares on `side` ('buy' or 'sell') across a parsed report's records."""
    return F.expr(f"aggregate(records.{side}, 0L, (total, shares) -> total + shares)")


def _parse_record(half: Column) -> Column:
    return F.struct(
        F.substring(half["broker"], 1, _BRANCH_CODE_LENGTH).alias("branch_code"),
        F.substr(half["broker"], F.lit(_BRANCH_CODE_LENGTH + 1)).alias("broker"),
        plain_decimal(half["price"]).alias("price"),
        plain_integer(half["buy"]).alias("buy"),
        plain_integer(half["sell"]).alias("sell"),
    )


def _split_csv_records(text: str) -> list[tuple[str, ...]]:
    """Return the fields of each record that has a broker. Malformed CSV yields one blank record."""
    body = "".join(text.split("\n", _TITLE_LINE_COUNT)[_TITLE_LINE_COUNT:])
    n_fields = len(_RECORD_FIELDS)
    padding = [""] * (_RECORD_OFFSETS[-1] + n_fields)
    csv.field_size_limit(max(csv.field_size_limit(), len(body)))
    try:
        lines = [cells + padding for cells in csv.reader(io.StringIO(body))]
    except csv.Error:
        return [tuple(padding[:n_fields])]
    return [
        tuple(cells[offset : offset + n_fields])
        for cells in lines
        for offset in _RECORD_OFFSETS
        if cells[offset]
    ]
