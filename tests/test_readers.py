"""Parsing edge cases for quote snapshots and broker reports, using synthetic inputs."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.support import create_df, collect_rows
from tickerloom.sources.broker_reports import explode_report_records, get_valid_reports
from tickerloom.sources.quote_snapshots import normalize_quotes

NOON = datetime(2024, 1, 8, 12, tzinfo=UTC)


def parse_quote_body(spark, body):
    files_df = create_df(
        spark, "quote_files", [(1, "A", "trading_2024-01-08", NOON, body)]
    )
    return collect_rows(
        normalize_quotes(files_df).select("symbol", "close_price", "volume", "rejected")
    )


@pytest.mark.parametrize("tail", [",[]] junk", ',[{"Code":"x"}]]', ",[]", " junk", "]"])
def test_rejects_trailing_content_after_json_array(spark, tail):
    assert parse_quote_body(spark, '[{"Code":"A","ClosingPrice":"1"}]' + tail) == []


def test_unquoted_numbers_are_read_verbatim(spark):
    body = """[{"Code":50,"ClosingPrice":12345678.5,"TradeVolume" : 7 },
        {"Code":1.50,"ClosingPrice":0.0005,"Name":"\\"Code\\":1,"},
        {"Code":"C","ClosingPrice":1e3}]"""
    assert parse_quote_body(spark, body) == [
        ("50", Decimal("12345678.5"), 7, False),
        ("1.50", Decimal("0.0005"), 0, False),
        ("C", None, 0, True),
    ]
    assert parse_quote_body(spark, '[{"Code":0050}]') == []


def test_parses_report_with_very_long_field(spark):
    text = f"t\nt\nt\n{'9' * 140_000},1020A,34.5,2000,0"
    reports_df = create_df(
        spark, "broker_reports", [(1, "0050", "2024/01/08", NOON, text.encode())]
    )
    assert collect_rows(
        explode_report_records(get_valid_reports(reports_df)).select("broker", "buy")
    ) == [("A", 2000)]
