"""Tests for importing SQL dumps, using synthetic valid and malformed lines."""

import gzip
import json
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    settings,
    stopping_after,
    write_table,
)
from tickerloom.jobs import quotes
from tickerloom.jobs.imports import import_dump
from tickerloom.operators.store_totals import compute_control_totals
from tickerloom.schemas import BAR_COLUMNS
from tickerloom.sinks.quarantine import quarantine_table
from tickerloom.workspace import get_shared_dir

DAY = date(2024, 1, 5)


@pytest.fixture
def run_import(spark, tmp_path):
    def run(kind, *lines):
        dump_bytes = "\r\n".join(lines).encode(errors="surrogateescape")
        Path(tmp_path, "dump.sql.gz").write_bytes(gzip.compress(dump_bytes))
        return import_dump(spark, kind, f"{tmp_path}/dump.sql.gz", f"{tmp_path}/store")

    return run


def test_import_rounds_prices_and_supports_incremental_loads(
    spark, tmp_path, run_import
):
    stored_df = run_import(
        "prices",
        "BEGIN TRANSACTION;",
        "CREATE TABLE table_0050 (date TEXT, open_price REAL);",
        "INSERT INTO table_0050 VALUES('2024-01-05',34.549999999999997,1.0e+3,5.0e-05,4.9e-05,7);",
        *['INSERT INTO "table_a ""b" VALUES(\'2024-01-05\',0.0,0.0,0.0,0.0,0);'] * 2,
    )
    bar = "0050", DAY, Decimal("34.55"), 1000, Decimal("0.0001"), 0, 7
    assert_same_rows(
        stored_df.select(*BAR_COLUMNS), [bar, *[('a "b', DAY, 0, 0, 0, 0, 0)] * 2]
    )

    duplicate_quote = dict(
        Code="0050", OpeningPrice="34.55", HighestPrice="1000", LowestPrice="0.0001"
    )
    file_row = (
        1,
        "A",
        "trading_2024-01-08",
        datetime.now(UTC),
        json.dumps([duplicate_quote, {"Code": "0050"}]),
    )
    snapshots_path = write_table(tmp_path, "quote_files", [file_row])
    assert quotes.load_quotes(spark, snapshots_path, f"{tmp_path}/store").count() == 4


def test_escaped_strings_round_trip_in_very_long_line(run_import):
    names_by_literal = {
        r"甲, (乙)　 ": "甲, (乙)　 ",
        r"O\'Hare \"x\"": 'O\'Hare "x"',
        r"it''s\'''": "it's''",
        r"\\n\n\\\'\\": "\\n\n\\'\\",
        r"\0\b\r\t\Z": "\0\b\r\t\x1a",
        r"\'),(\'2024-01-05\',1); VALUES ": "'),('2024-01-05',1); VALUES ",
        "": "",
        r"\'" * 50_000: "'" * 50_000,
    }
    rows = [
        f"('2024-01-05','{name}',1.5,2,-3)"
        for name in [*names_by_literal, *["x"] * 30_000]
    ]
    stored_df = run_import("brokers", f"INSERT INTO `0050` VALUES {','.join(rows)};")
    assert_same_rows(
        compute_control_totals(stored_df, "brokers"),
        [
            ("brokers", "0050", name, n, DAY, DAY, Decimal("1.5") * n, -n, 5 * n)
            for name, n in (
                dict.fromkeys(names_by_literal.values(), 1) | {"x": 30_000}
            ).items()
        ],
    )


def test_malformed_lines_are_quarantined_in_full_exactly_once(
    spark, tmp_path, run_import
):
    valid_row = "('2024-01-05','A',1,2,3)"
    reasons_by_suffix = {
        f"VALUES {valid_row};": "bad_table",
        f"`1` VALUES {valid_row},('2024-01-05','cut": "bad_syntax",
        f"`1` VALUES {valid_row}": "bad_syntax",
        f"`1` VALUES {valid_row},('2024-01-05','A',1,2);": "bad_syntax",
        f"`1` VALUES {valid_row},('0000-00-00','A',1,2,3);": "bad_value",
        "`1` VALUES ('2024-01-05',NULL,1,2,3);": "bad_value",
        "`1` VALUES ('2024-01-05','A',1e99,2,3);": "bad_value",
        "`1` VALUES ('2024-01-05','A',1,2.5,3);": "bad_value",
        "`1` VALUES ('2024-01-05','\udcff',1,2,3);": "bad_bytes",
    }
    invalid_lines = {
        f"INSERT INTO {suffix}": reason for suffix, reason in reasons_by_suffix.items()
    }
    with stopping_after(1):
        run_import("brokers", *invalid_lines)
    assert (
        run_import(
            "brokers", *invalid_lines, f"INSERT INTO `2` VALUES {valid_row};"
        ).count()
        == 1
    )
    assert_same_rows(
        quarantine_table(spark, f"{tmp_path}/store").read().select("content", "reason"),
        [
            (line.encode(errors="surrogateescape"), reason)
            for line, reason in invalid_lines.items()
        ],
    )


def test_rerun_is_idempotent_and_corrected_line_backfills_missing_rows(run_import):
    first_line = (
        "INSERT INTO `0050` VALUES ('2024-01-04','A',1,1,0),('2024-01-05','A',1,1,0);"
    )
    second_line = (
        "INSERT INTO `0050` VALUES ('2024-01-05','A',1,1,0),('2024-01-08','A',1,1,0);"
    )
    assert run_import("brokers", first_line, second_line[:-9]).count() == 2
    for _ in range(2):
        days_df = run_import("brokers", first_line, second_line).selectExpr(
            "day(trade_date)"
        )
        assert sorted(collect_rows(days_df)) == [(4,), (5,), (5,), (8,)]


@pytest.mark.parametrize("stored_day", [None, "2024-01-04", "2024-01-05"])
def test_skewed_day_is_sorted_in_bounded_partitions(
    spark, tmp_path, run_import, stored_day
):
    existing_lines = (
        [f"INSERT INTO `0050` VALUES ('{stored_day}','A',1,-1,0);"]
        if stored_day
        else []
    )
    if existing_lines:
        run_import("brokers", *existing_lines)
    new_lines = [
        f"INSERT INTO `0050` VALUES ('2024-01-05','A',1,{n},0);" for n in range(3000)
    ]
    with settings(spark, {"spark.tickerloom.bulkTaskRows": "100"}):
        stored_df = run_import("brokers", *existing_lines, *new_lines)
    assert_same_rows(
        stored_df.select("buy"), [(n,) for n in range(-len(existing_lines), 3000)]
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 200
    )


def test_import_does_not_cache_or_leave_staging_files(spark, tmp_path, run_import):
    line = "INSERT INTO `0050` VALUES ('2024-01-05','A',1,1,0);"
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    initial_paths = set(shared_dir.iterdir())
    with mock.patch.object(
        type(spark.range(0)), "persist"
    ) as mock_persist, stopping_after(1):
        run_import("brokers", line)
    mock_persist.assert_not_called()
    assert set(shared_dir.iterdir()) == initial_paths
    assert run_import("brokers", line).count() == 1
    assert (
        not list(shared_dir.glob("staged-*")) and Path(tmp_path, "dump.sql.gz").exists()
    )


def test_shuffles_partial_sums_only_for_skewed_symbols(spark, capsys):
    max_long = 2**63 - 1
    counts = {("0050", "A"): 30, ("0050", "B"): 20, ("50", "A"): 2, (None, "A"): 1}
    trades = [
        (s, DAY, b, Decimal(2), max_long, 1)
        for (s, b), n in counts.items()
        for _ in range(n)
    ]
    with settings(spark, {"spark.tickerloom.maxGroupRows": "10"}):
        totals_df = compute_control_totals(
            create_df(spark, "broker_trades", trades), "brokers"
        )
    totals_df.explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert ["broker#" in shuffle for shuffle in shuffles] == [False, True]
    assert_same_rows(
        totals_df,
        [
            (
                "brokers",
                *group_key,
                n,
                DAY,
                DAY,
                2 * n,
                n * (max_long + 1),
                n * (max_long - 1),
            )
            for group_key, n in counts.items()
        ],
    )
