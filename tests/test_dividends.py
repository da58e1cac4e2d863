"""Tests for normalizing dividend table layouts to one schema, using a synthetic page."""

from datetime import UTC, date, datetime
from decimal import Decimal

from tests.brute_force.summaries import market_dividends
from tests.support import assert_same_rows, collect_rows, write_table
from tickerloom.plans.summaries import harmonize_market_dividends

PAGE = """
<table><tr><th>公司代號<th>公司名稱<th>股票股利<th>現金股利<th>股利年度<th>決議日
  <tr><td>0050<td>甲<td>0.5<td>1.00<td>111<td>112/03/01
  <tr><td>0050<td>甲<td><td>1,200.25<td>111<td>112/06/26
  <tr><td>0050<td>甲<td>--<td>--<td>111<td>112/09/01
  <tr><td>合計<td><td>9<td>9<td><td>
  <tr><td><td>無<td>9<td>9<td><td></table>
<table><tr><th rowspan=2>代號<th rowspan=2>名稱
    <th colspan=2>期間<th colspan=2>盈餘<th colspan=2>公積
  <tr><th>年度<th>決議日<th>現金<th>股票<th>現金<th>股票
  <tr><td>1101<td>乙<td>2022<td>2023/02/30<td>1.5<td>0.5<td>0.25<td>
  <tr><td>1101<td>乙<td>2022<td>2023/02/30<td>1.5<td>0.5<td>0.25<td></table>
<table><tr><td>2330<td>丙<td>111年<td>112<td>未定<td>0<td>7</table>
"""


def test_every_layout_yields_one_row_per_company(spark, tmp_path):
    page_row = (
        1,
        "A",
        "dividend",
        112,
        None,
        datetime(2024, 1, 1, tzinfo=UTC),
        PAGE.encode("big5"),
    )
    write_table(tmp_path, "market_pages", [page_row])
    assert_same_rows(
        harmonize_market_dividends(spark, str(tmp_path)),
        [
            (
                "0050",
                2023,
                "甲",
                2022,
                date(2023, 6, 26),
                Decimal("1200.25"),
                None,
                True,
            ),
            ("1101", 2023, "乙", 2022, None, Decimal("1.75"), Decimal("0.5"), True),
            ("2330", 2023, "丙", 2022, None, None, Decimal(0), False),
        ],
    )


def test_retains_all_companies_in_sample_data(spark, sample_dir):
    first_cells = {
        (row[7], row[5]) for row in market_dividends(sample_dir) if row[3] == 0
    }
    expected_keys = [
        (symbol, year) for symbol, year in first_cells if symbol and symbol.isascii()
    ]
    actual = collect_rows(harmonize_market_dividends(spark, sample_dir))
    assert_same_rows([row[:2] for row in actual], expected_keys)
