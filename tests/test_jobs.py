"""What the batch jobs do beyond their results: first use, reruns, stops, merges and quarantine.

All snapshots, reports and pages here, the broken ones too, are made up for the tests.
"""

import csv
import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.catalog import expected_rows
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_rows,
    stopping_after,
    write_table,
)
from tickerloom.jobs import (
    brokers,
    evening,
    exports,
    financials,
    listings,
    maintenance,
    quotes,
    statements,
    summaries,
)
from tickerloom.operators.broker_loads import aggregate_daily_totals
from tickerloom.operators.quote_loads import archive_to_quote_files
from tickerloom.sinks.quarantine import quarantine_table
from tickerloom.sinks.stores import read_bars, read_trades, snapshot_archive
from tickerloom.sinks.table import Table
from tickerloom.sources import pages as page_source
from tickerloom.sources.symbol_list import read_watchlist, write_symbol_list
from tickerloom.sources.tables import table_path

NOON = datetime(2024, 1, 8, 12, tzinfo=UTC)


def make_snapshot(*values):
    keys = [
        "OpeningPrice",
        "HighestPrice",
        "LowestPrice",
        "ClosingPrice",
        "TradeVolume",
    ]
    return json.dumps([{"Code": "0050", **dict(zip(keys, map(str, values)))}])


def read_quarantine(spark, location, *columns):
    return collect_rows(quarantine_table(spark, location).read().select(*columns))


def import_existing_store(spark, kind, existing, tmp_path):
    maintenance.adopt_history(spark, kind, existing, f"{tmp_path}/store")
    return f"{tmp_path}/store"


def test_a_bar_is_known_by_its_prices(spark, tmp_path):
    store = f"{tmp_path}/store"
    arrivals = [
        ("2024-01-02", make_snapshot(10, 11, 9, 10.5, 100)),
        ("2024-01-03", make_snapshot(10, 11, 9, "10.50", 999)),
        ("2024-01-04", make_snapshot("", "", "", "", "")),
        ("2024-01-05", make_snapshot()),
        ("2024-01-06", make_snapshot(12, 13, 11, 12, 100)),
        ("2024-01-02", make_snapshot(10, 11, 9, 10.6, 100)),
    ]
    for number, (day, body) in enumerate(arrivals):
        file = (number, "A", f"trading_{day}", NOON, body)
        stored = quotes.load_quotes(
            spark, write_table(tmp_path / str(number), "quote_files", [file]), store
        )
    assert_same_rows(
        stored.selectExpr("file_id", "day(trade_date)", "close_price"),
        [(0, 2, Decimal("10.5")), (2, 4, 0), (5, 2, Decimal("10.6"))],
    )


def test_a_load_reads_only_the_buckets_of_its_symbols(spark, tmp_path):
    def load(number, body):
        file = (number, "A", "trading_2024-01-02", NOON, body)
        landed = write_table(tmp_path / str(number), "quote_files", [file])
        quotes.load_quotes(spark, landed, f"{tmp_path}/store")

    load(1, json.dumps([{"Code": f"{code:04}"} for code in range(200)]))
    files = list(tmp_path.glob("store/*/*/bucket=*/*.parquet"))
    others = [
        file
        for file in files
        if "0050" not in pq.read_table(file)["symbol"].to_pylist()
    ]
    assert (len(files), len(others)) == (16, 15)
    for file in others:
        file.write_bytes(b"spoilt, so that reading it would fail")
    load(2, make_snapshot(10, 11, 9, 10, 100))
    [added] = tmp_path.glob("store/batch_no=2/*/bucket=*/*.parquet")
    assert pq.read_table(added)["symbol"].to_pylist() == ["0050"]
    assert not Path(tmp_path, "store/quarantine").exists()


def test_bad_snapshots_and_records_are_quarantined_once(spark, tmp_path):
    records = [{"Code": "1"}, {}, {"Code": "2", "LowestPrice": "--"}]
    files = [
        (1, "A", "trading_latest", NOON, "[]"),
        (2, "A", "trading_2024-01-02", NOON, "[{"),
        (3, "A", "trading_2024-01-02", NOON, json.dumps(records)),
        (4, "A", "trading_2024-01-06", NOON, "[{"),
    ]
    for _ in range(2):
        stored = quotes.load_quotes(
            spark, write_table(tmp_path, "quote_files", files), f"{tmp_path}/s"
        )
    assert stored.count() == 1
    assert_same_rows(
        read_quarantine(
            spark, f"{tmp_path}/s", "source_id", "record_no", "reason", "content"
        ),
        [
            (1, None, "bad_name", b"[]"),
            (2, None, "bad_body", b"[{"),
            (3, 2, "no_symbol", b"{}"),
            (3, 3, "bad_price", b'{"Code":"2","LowestPrice":"--"}'),
        ],
    )


def test_a_missing_store_is_an_error_not_an_empty_market(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_bars(spark, f"{tmp_path}/misspelt")


MERGING_JOBS = {
    "archive_daily_quotes": (quotes.archive_quotes, "quote_responses"),
    "symbol_history": (listings.update_symbol_history, "listing_pages"),
    "company_statements": (statements.load_statements, "statement_pages"),
    "monthly_revenue": (summaries.load_revenue, "market_pages"),
    "market_balance_sheet": (summaries.load_balance, "market_pages"),
    "market_dividends": (summaries.load_dividends, "market_pages"),
}


@pytest.mark.parametrize("name", MERGING_JOBS)
def test_overlapping_loads_in_any_order_equal_one(
    spark, awkward_tables, awkward_dir, tmp_path, name
):
    job, source = MERGING_JOBS[name]
    rows = awkward_tables[source]
    output = f"{tmp_path}/output"
    job(
        spark,
        write_table(tmp_path / "first", source, rows[: len(rows) * 2 // 3]),
        output,
    )
    second = write_table(tmp_path / "second", source, rows[len(rows) // 2 :])
    with stopping_after(2):
        job(spark, second, output)
    merged = job(spark, second, output).drop("other_cells")
    assert_same_rows(merged, expected_rows(name, awkward_dir))
    ids = read_quarantine(spark, output, "source_id")
    assert 0 < len(ids) == len(set(ids))


def test_the_archive_keeps_bodies_unchanged(
    spark, awkward_tables, awkward_dir, tmp_path
):
    quotes.archive_quotes(
        spark, table_path(awkward_dir, "quote_responses"), str(tmp_path)
    )
    files = archive_to_quote_files(snapshot_archive(spark, str(tmp_path)).read())
    responses = {
        row[0]: (*row[:3], row[5]) for row in awkward_tables["quote_responses"]
    }
    standing = [
        responses[row[3]] for row in expected_rows("archive_daily_quotes", awkward_dir)
    ]
    assert_same_rows(files.select("file_id", "board", "landed_at", "body"), standing)
    assert list(tmp_path.glob("*/*/trade_date=2024-*/*.json"))

    board, day, _, response_id, *_ = expected_rows("archive_daily_quotes", awkward_dir)[
        0
    ]
    [retrieved] = quotes.retrieve_snapshot(spark, str(tmp_path), board, day).collect()
    assert retrieved.body == responses[response_id][-1]


def test_the_archive_holds_only_the_latest_body_and_can_be_loaded(spark, tmp_path):
    archive = f"{tmp_path}/archive"
    header = "Fri, 05 Jan 2024 21:00:00 GMT"
    for hour in (2, 3, 1, 2):
        answer = (
            hour,
            "A",
            NOON + timedelta(hours=hour),
            200,
            header,
            make_snapshot(1, 1, 1, hour),
        )
        offered = write_table(tmp_path / str(hour), "quote_responses", [answer])
        standing = quotes.archive_quotes(spark, offered, archive)
    assert collect_rows(standing.select("response_id", "n_replaced")) == [(3, 2)]
    assert collect_rows(Table.open(spark, archive).read().select("body")) == [
        (make_snapshot(1, 1, 1, 3),)
    ]
    for _ in range(2):
        stored = quotes.load_quotes(spark, archive, f"{tmp_path}/store")
    assert collect_rows(stored.select("close_price", "file_id")) == [(3, 3)]


def test_financial_pages_are_loaded_by_period_and_parsed_once(spark, tmp_path):
    html = "<table><td>0050</table><table><td>股本<td>5</table>"
    pages = [
        (n, "0050", "balance", 113, season, NOON, html)
        for n, season in enumerate([1, 2, 2])
    ]
    archives = [
        write_table(
            tmp_path, "market_pages", [(9, "A", "revenue", 113, 13, NOON, b"")]
        ),
        write_table(tmp_path, "statement_pages", pages),
    ]

    def parsed_by_load(**options):
        with mock.patch.object(
            page_source, "with_tables", wraps=page_source.with_tables
        ) as parser:
            stored = financials.load_financial_pages(
                spark, *archives, f"{tmp_path}/out", **options
            )
        parsed = [
            row.page_id
            for call in parser.call_args_list
            for row in call.args[0].collect()
        ]
        return sorted(parsed), sorted(row.page_id for row in stored.collect())

    assert parsed_by_load(kind="balance", year=2024, period=2) == ([1, 2], [2])
    assert parsed_by_load() == ([0], [0, 2])
    assert parsed_by_load() == ([], [0, 2])
    assert read_quarantine(spark, f"{tmp_path}/out", "source_id", "reason") == [
        (9, "bad_key")
    ]


def test_exports_open_with_ordinary_readers(spark, awkward_dir, tmp_path):
    symbols = [("0050", 'A, "B"'), ("0050", 'A, "B"'), ("0051", " 恒 ")]
    for listed in ([("1101", "old")], symbols):
        write_symbol_list(
            spark.createDataFrame(listed, ["symbol", "name"]), f"{tmp_path}/list"
        )
    exports.export_store(spark, "symbols", f"{tmp_path}/list", f"{tmp_path}/csv")
    text = b"".join(file.read_bytes() for file in tmp_path.glob("csv/*.csv")).decode()
    assert sorted(map(tuple, csv.reader(text.split("\r\n")[:-1]))) == symbols
    assert len(spark.read.csv(f"{tmp_path}/csv", escape='"').columns) == 2

    store = import_existing_store(
        spark, "prices", table_path(awkward_dir, "daily_bars"), tmp_path
    )
    stored = quotes.load_quotes(spark, table_path(awkward_dir, "quote_files"), store)
    exports.export_store(spark, "prices", store, f"{tmp_path}/parquet")
    exported = pq.read_table(f"{tmp_path}/parquet", columns=stored.columns)
    assert_same_rows(stored, [tuple(row.values()) for row in exported.to_pylist()])
    assert Path(tmp_path, "parquet/_SUCCESS").exists()


def test_an_export_spoils_no_other_and_is_marked_only_when_checked(
    spark, awkward_dir, tmp_path
):
    places = "brokers", table_path(awkward_dir, "broker_trades"), f"{tmp_path}/out"
    with mock.patch.object(
        exports, "materialize", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        exports.export_store(spark, *places)
    assert (
        list(tmp_path.glob("out/*.parquet"))
        and not Path(tmp_path, "out/_SUCCESS").exists()
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.export_store(spark, *places)


def test_merging_by_date_survives_stops_and_late_files(
    spark, awkward_tables, awkward_dir, tmp_path
):
    store = f"{tmp_path}/store"
    bars = table_path(awkward_dir, "daily_bars")
    files = awkward_tables["quote_files"]
    halves = [
        write_table(tmp_path / str(n), "quote_files", files[n::2]) for n in range(2)
    ]
    with stopping_after(1):
        quotes.merge_quotes_by_date(spark, halves[0], store, bars)
    for half in [*halves, halves[0]]:
        merged = quotes.merge_quotes_by_date(spark, half, store, bars)
    expected = [row[:-1] for row in expected_rows("upsert_bars_by_date", awkward_dir)]
    assert_same_rows(merged.drop("outcome"), expected)


def test_the_evening_run_can_be_stopped_after_any_write(spark, awkward_dir, tmp_path):
    def runner(folder):
        names = ("quote_responses", "quote_files", "watchlist")
        store = import_existing_store(
            spark, "prices", table_path(awkward_dir, "daily_bars"), folder
        )
        places = [
            *(table_path(awkward_dir, name) for name in names),
            f"{folder}/archive",
            store,
        ]
        return lambda: evening.daily_close(spark, *places, f"{folder}/hits", "tonight")

    def tables(folder):
        return [
            Table.open(spark, f"{folder}/{name}").read()
            for name in ("archive", "store", "hits")
        ]

    smooth_run = runner(tmp_path / "smooth")
    smooth_run()
    with mock.patch.multiple(quotes, snapshot_lines=None, check_responses=None):
        # With the parsers taken away, a second run shows that it needs neither.
        smooth_run()
    run = runner(tmp_path / "stopped")
    # Finished steps are skipped, so the count restarts for the archive, the sums, the opening
    # verdicts, each load, the sums again and the hits.
    for n_writes in [1, 2, 3, 4, 1, 1, 1, 2, 3, 1, 2, 3, 1, 1]:
        with stopping_after(n_writes):
            run()
    assert_same_rows(run(), expected_rows("daily_close_run", awkward_dir))
    for stopped, smooth in zip(
        tables(tmp_path / "stopped"), tables(tmp_path / "smooth")
    ):
        assert_same_rows(stopped, smooth)


def test_broker_reports_fill_a_new_store_once(spark, tmp_path):
    good = (
        "title\nsymbol\nheader\n"
        "1,1020甲證券,34.50,2000,0,,2,9A00邨證券,34.55,0,1000\n\n"
        "3,1020甲證券,34.50,2000,0,,,,,,"
    )
    texts = [
        good + "\n4,1020甲證券,34.5,--,0",
        "查無資料",
        good,
        good.replace("2000", "1"),
    ]
    reports = [
        (n, "0050", "2024/01/05", NOON + timedelta(n), text.encode("big5hkscs"))
        for n, text in enumerate(texts)
    ]
    Path(tmp_path, "list.csv").write_text("0050,元大\r\n")
    landed = write_table(tmp_path, "broker_reports", reports)
    places = f"{tmp_path}/list.csv", landed, f"{tmp_path}/store"

    added = brokers.load_reports(spark, *places).select(
        "report_id", "record_no", "broker", "buy"
    )
    assert_same_rows(
        added, [(2, 1, "甲證券", 2000), (2, 2, "邨證券", 0), (2, 3, "甲證券", 2000)]
    )
    assert brokers.load_reports(spark, *places).collect() == []
    assert read_trades(spark, places[-1]).count() == 3
    assert read_quarantine(spark, places[-1], "reason", "content") == [
        ("bad_record", reports[0][-1])
    ]


def test_repair_touches_only_its_days_and_only_once(spark, awkward_dir, tmp_path):
    store = import_existing_store(
        spark, "brokers", table_path(awkward_dir, "broker_trades"), tmp_path
    )
    reports = table_path(awkward_dir, "broker_reports")
    totals = {
        row[:2]: row[2:]
        for row in collect_rows(aggregate_daily_totals(read_trades(spark, store)))
    }
    totals |= {
        row[:2]: row[-3:]
        for row in collect_rows(brokers.repair_days(spark, reports, store))
    }

    assert brokers.repair_days(spark, reports, store).collect() == []
    for tidy in (maintenance.compact_table, maintenance.rewrite_table):
        assert_same_rows(
            aggregate_daily_totals(tidy(spark, store)),
            [day + n for day, n in totals.items()],
        )


def test_the_symbol_list_is_plain_csv_and_a_rerun_replaces_it(spark, tmp_path):
    def pages(folder, *first_cells):
        rows = "".join(
            f"<tr><td>{cell}<td><td><td><td><td>ESVUFR" for cell in ("題", *first_cells)
        )
        page = (1, "A", NOON, f"<table>{rows}".encode("cp950"))
        return write_table(tmp_path / folder, "listing_pages", [page])

    output = f"{tmp_path}/list"
    listings.build_symbol_list(spark, pages("old", "1101　舊"), output)
    names = ['A, "B" \\', " 恒", "two\nlines", "#1", "null", ""]
    listings.build_symbol_list(
        spark, pages("new", *(f"0050　{name}" for name in names)), output
    )

    assert_same_rows(read_watchlist(spark, output), [("0050", name) for name in names])
    [written] = Path(output).glob("batch_no=2/*/*.csv")
    assert written.read_bytes().startswith(
        '0050,"A, ""B"" \\"\r\n0050, 恒\r\n'.encode()
    )


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_a_hand_written_watchlist_is_read_as_text(spark, tmp_path, line_end):
    lines = ["0050,元大", ' 1101,"A, ""B"""', "2330", ",無"]
    Path(tmp_path, "list.csv").write_bytes(line_end.join(lines).encode())
    assert_same_rows(
        read_watchlist(spark, f"{tmp_path}/list.csv"),
        [("0050", "元大"), (" 1101", 'A, "B"'), ("2330", None), (None, "無")],
    )


def write_market_page(tmp_path, kind, charset, headers, cells):
    head = "".join("<tr><th>" + "<th>".join(header) for header in headers)
    html = f"<table>{head}<tr><td>{'<td>'.join(cells)}"
    return write_table(
        tmp_path, "market_pages", [(7, "A", kind, 113, 1, NOON, html.encode(charset))]
    )


def test_the_revenue_table_keeps_the_other_labelled_cells(spark, tmp_path):
    headers = [["單月"], ["公司代號", "備註", "公司名稱", "當月營收", "", "備註"]]
    pages = write_market_page(
        tmp_path, "revenue", "big5", headers, ["0050", "a", "名", "1,000", "x", ""]
    )
    [row] = summaries.load_revenue(spark, pages, f"{tmp_path}/out").collect()
    assert (row.revenue, row.other_cells) == (1000, [("備註", "a"), ("備註", "")])


def test_tables_that_lack_a_label_are_reported(spark, tmp_path):
    header = [
        "公司代號",
        "公司名稱",
        "本期稅後淨利（淨損）",
        "其他綜合損益（淨額）",
    ] + ["其他"] * 7
    pages = write_market_page(
        tmp_path, "income", "utf-8", [header], ["0050", "名", "5", "6"]
    )
    summaries.load_income(spark, pages, f"{tmp_path}/out")
    report = summaries.missing_labels_table(spark, f"{tmp_path}/out").read()
    assert collect_rows(report) == [(7, "A", 2024, 1, 0, "total_comprehensive")]


def test_unreadable_pages_are_quarantined_with_a_reason(spark, tmp_path):
    contents = [None, b"<table><td>\xff", b"<p>busy</p>", b"<table><td>fine"]
    contents.append(b"<table><td colspan=99999999999>wide")
    archives = [
        write_table(
            tmp_path,
            "listing_pages",
            [(n, "A", NOON, c) for n, c in enumerate(contents)],
        ),
        write_table(tmp_path, "market_pages", []),
        write_table(
            tmp_path, "statement_pages", [(0, "0050", "income", 113, 1, NOON, None)]
        ),
    ]
    assert statements.extract_tables(spark, *archives, f"{tmp_path}/out").count() == 1
    assert_same_rows(
        read_quarantine(spark, f"{tmp_path}/out", "source", "source_id", "reason"),
        [
            ("listing", 0, "null_page"),
            ("listing", 1, "undecodable"),
            ("listing", 2, "no_tables"),
            ("listing", 4, "too_large"),
            ("statement", 0, "null_page"),
        ],
    )


def test_requests_for_future_years_are_refused(spark, awkward_dir, tmp_path):
    names = "ratio_requests", "statement_pages", "daily_bars"
    requests, *inputs = (table_path(awkward_dir, name) for name in names)
    statements.answer_ratio_requests(spark, requests, *inputs, str(tmp_path))
    future = [
        row
        for row in expected_rows("reporting_periods", awkward_dir)
        if row[4] == "future"
    ]
    refused = read_quarantine(spark, str(tmp_path), "source_id", "reason")
    assert_same_rows(refused, [(row[0], "future_year") for row in future])
    with pytest.raises(ValueError, match="has not begun"):
        statements.company_ratios(
            spark, ["1101"], 114, date(2024, 12, 31), *inputs, str(tmp_path)
        )
