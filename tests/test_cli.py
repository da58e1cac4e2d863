"""End-to-end CLI tests using synthetic raw input files."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import assert_same_rows, collect_rows
from tickerloom import cli
from tickerloom.sinks.quarantine import quarantine_table
from tickerloom.sinks.stores import read_trades
from tickerloom.sinks.table import Table


@pytest.fixture
def put(tmp_path):
    def write_file(relative_path, text, charset="utf-8"):
        Path(tmp_path, relative_path).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, relative_path).write_bytes(text.encode(charset))

    return write_file


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding `~` to the test's temp directory."""
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def make_html_table(*rows):
    body = "".join("<tr><td>" + row.replace("|", "<td>") for row in rows)
    return f"<table>{body}</table>"


def put_close_prices(put, closes_by_date):
    for index, (day, close) in enumerate(closes_by_date.items()):
        quote = {"OpeningPrice": str(index), "ClosingPrice": str(close)}
        put(
            f"quotes/trading_{day}",
            json.dumps([{"Code": code, **quote} for code in ("0050", "9")]),
        )


def test_screening_pipeline_end_to_end(spark, tmp_path, put, run, capsys):
    put(
        "listing/main/today.html", make_html_table("題", "0050　恒|||||ESVUFR"), "cp950"
    )
    put_close_prices(
        put, {date(2023, 1, 2) + timedelta(weeks=n): 100 + n // 62 for n in range(63)}
    )
    run("build-symbol-list --pages ~/listing --output ~/list")
    run("stream-quotes --snapshots ~/quotes --store ~/prices --files-per-batch 40")
    run("screen --watchlist ~/list --store ~/prices --output ~/hits")
    run("view --table ~/hits --where symbol='0050'")

    assert "|0050  |2024-03-11|101.0000" in capsys.readouterr().out
    assert_same_rows(
        Table.open(spark, f"{tmp_path}/hits").read().select("symbol", "ma5"),
        [("0050", 100.2)],
    )


@pytest.mark.parametrize(
    ("eps", "payout", "price_earnings"),
    [("3", 0.5, 10.0), ("0", None, None)],
    ids=["a profit", "no earnings"],
)
def test_ratios_match_hand_computed_values(
    spark, tmp_path, put, run, eps, payout, price_earnings
):
    title_html = make_html_table("0050")
    balance_html = make_html_table(
        "權益總計|1,200||800",
        "資產總計|1",
        "資產總額|3,000",
        "負債總額|1,800",
        "股本|500",
    )
    income_html = make_html_table(
        "本期淨利（淨損）|150", "基本每股盈餘|", f"　基本每股盈餘|{eps}"
    )
    put("pages/balance/112/4/0050.html", title_html + balance_html)
    put("pages/income/2023/4/0050.second-try.html", title_html + income_html)
    put(
        "pages/dividend/112/4/0050.html",
        title_html + make_html_table("決議|||||||1.5", "決議|||||||9"),
    )
    put(
        "pages/holdings/112/12/0050.html",
        title_html * 4 + make_html_table("全體董監持股合計|10,000"),
    )
    put_close_prices(put, {"2023-01-03": 20, "2023-01-04": 20, "2023-02-01": 50})
    run("load-quotes --snapshots ~/quotes --store ~/prices")
    path_args = "--pages ~/pages --store ~/prices --output ~/out"
    run(f"ratios --symbols 0050 --year 2023 --as-of 2024-01-10 {path_args}")

    expected_ratios = 0.15, payout, 0.05, price_earnings, 0.6, 20.0, 24.0
    assert_same_rows(
        Table.open(spark, f"{tmp_path}/out").read(),
        [(1, "0050", 2023, 4, 12, 30.0, *expected_ratios)],
    )


def test_loads_broker_report_files(spark, tmp_path, put, run):
    put("list.csv", "0050,恒")
    put(
        "reports/2024-01-05/0050.csv",
        "t\r\nt\r\nt\r\n1,1020邨證券,34,2000,0\r\n",
        "big5hkscs",
    )
    run(
        "load-broker-reports --watchlist ~/list.csv --reports ~/reports --store ~/brokers"
    )
    stored_rows = collect_rows(read_trades(spark, f"{tmp_path}/brokers"))
    assert stored_rows == [("0050", date(2024, 1, 5), "邨證券", 34, 2000, 0)]


def test_loads_revenue_from_market_page_files(spark, tmp_path, put, run):
    page = make_html_table("公司代號|公司名稱|當月營收|||", "0050|名|1,000")
    put("pages/main/revenue/98/11.html", page, "big5")
    run("load-revenue --pages ~/pages --output ~/revenue")
    stored_df = Table.open(spark, f"{tmp_path}/revenue").read()
    actual = collect_rows(
        stored_df.select("board", "fiscal_year", "month_no", "symbol", "revenue")
    )
    assert actual == [("main", 2009, 11, "0050", 1000)]


@pytest.mark.parametrize("command", ["load-quotes", "stream-quotes"])
def test_quarantines_empty_and_truncated_files(spark, tmp_path, put, run, command):
    put("quotes/主 板%/trading_2024-01-02", "")
    put("quotes/主 板%/trading_2024-01-03", "[{")
    for _ in range(2):
        run(f"{command} --snapshots ~/quotes --store ~/prices")
    rejects_df = (
        quarantine_table(spark, f"{tmp_path}/prices").read().select("reason", "content")
    )
    assert_same_rows(rejects_df, [("bad_body", b""), ("bad_body", b"[{")])


@pytest.mark.parametrize("command", ["load-statements", "stream-statement-ratios"])
def test_quarantines_empty_pages_and_invalid_paths(spark, tmp_path, put, run, command):
    put("pages/balance/112/4/0050.html", "")
    put("pages/balance/latest/0050.html", "lost")
    run(f"{command} --pages ~/pages --output ~/out")
    rejects_df = (
        quarantine_table(spark, f"{tmp_path}/out").read().select("reason", "content")
    )
    assert_same_rows(rejects_df, [("no_tables", b""), ("bad_path", b"lost")])


def test_runs_query_by_name(spark, awkward_dir, awkward_tables, tmp_path, run):
    run(f"query reporting_periods --data-dir {awkward_dir} --output ~/out")
    output_df = Table.open(spark, f"{tmp_path}/out").read()
    assert output_df.count() == len(awkward_tables["ratio_requests"])


@pytest.mark.parametrize("command", [*cli.JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out
