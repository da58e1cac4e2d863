"""Quote archive tests for very large response bodies and corrupt files, using synthetic data."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.support import assert_same_rows, collect_rows, stopping_after, write_table
from tickerloom import filesystem
from tickerloom.jobs import quotes
from tickerloom.sinks.table import Table

NOON = datetime(2024, 1, 8, 12, tzinfo=UTC)
BODIES = [f'[{{"Code":"005{day}","ClosingPrice":"{day}"}}]' for day in range(1, 6)]


def write_responses(directory, bodies):
    """Write a table of feed responses, with the nth body dated January n."""
    responses = [
        (day, "A", NOON, 200, f"Mon, {day:02} Jan 2024 21:00:00 GMT", body)
        for day, body in enumerate(bodies, 1)
    ]
    return write_table(directory, "quote_responses", responses)


def create_archive(spark, tmp_path, bodies):
    quotes.archive_quotes(spark, write_responses(tmp_path, bodies), f"{tmp_path}/a")
    return f"{tmp_path}/a"


def corrupt_archive_file(spark, archive_path, day, transform):
    """Corrupt a day's file and update its checksum, simulating storage without checksums."""
    [file] = Path(archive_path).glob(f"batch_no=*/*/trade_date=2024-01-0{day}/*.json")
    fs, path = filesystem._resolve_path(spark, str(file))
    corrupted_text = transform(file.read_text())
    stream = fs.create(path, True)
    stream.write(corrupted_text.encode())
    stream.close()


def test_loads_all_bars_from_25_mb_body(spark, tmp_path):
    records = [
        {"Code": str(n), "ClosingPrice": "1", "Note": "x" * 170} for n in range(20_000)
    ]
    body = json.dumps([*records, {"Code": "last", "Note": "y" * 21_000_000}])
    assert len(body) > 25_000_000
    archive_path = create_archive(spark, tmp_path, [body])
    assert (
        quotes.load_quotes(spark, archive_path, f"{tmp_path}/store").count() == 20_001
    )
    snapshot_df = quotes.retrieve_snapshot(spark, archive_path, "A", date(2024, 1, 1))
    assert collect_rows(snapshot_df.select("body")) == [(body,)]
    verified_df = quotes.verify_archive(spark, archive_path).select(
        "n_records", "n_bytes", "outcome"
    )
    assert collect_rows(verified_df) == [(20_001, len(body), "intact")]


def test_corrupt_line_fails_load_and_is_reported_by_verify(spark, tmp_path):
    archive_path = create_archive(spark, tmp_path, ['[{"Code":"0050"}]'] * 3)
    corrupt_archive_file(spark, archive_path, 2, lambda line: line[:-9])
    corrupt_archive_file(
        spark, archive_path, 3, lambda line: line.replace("0050", "0051")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        quotes.load_quotes(spark, archive_path, f"{tmp_path}/store")
    assert not Path(tmp_path, "store").exists()
    outcomes_df = quotes.verify_archive(spark, archive_path).select(
        "response_id", "outcome"
    )
    assert_same_rows(outcomes_df, [(1, "intact"), (2, "lost"), (3, "altered")])


def test_interrupted_run_is_reported_as_unlogged_until_resumed(spark, tmp_path):
    with stopping_after(1):
        create_archive(spark, tmp_path, ["[]"])
    assert quotes.verify_archive(spark, f"{tmp_path}/a").first().outcome == "unlogged"
    archive_path = create_archive(spark, tmp_path, ["[]"])
    assert collect_rows(
        quotes.verify_archive(spark, archive_path).select("outcome")
    ) == [("intact",)]


@pytest.fixture
def damaged(spark, tmp_path):
    """A two-batch archive. In the first batch, day 2 is truncated, 3 is altered and 4 is empty."""
    create_archive(spark, tmp_path, BODIES[:4])
    archive_path = create_archive(spark, tmp_path, BODIES)
    corrupt_archive_file(spark, archive_path, 2, lambda line: line[:-9])
    corrupt_archive_file(
        spark, archive_path, 3, lambda line: line.replace("0053", "9999")
    )
    corrupt_archive_file(spark, archive_path, 4, lambda line: "")
    return archive_path


def collect_outcomes(report_df):
    return [row.outcome for row in report_df.orderBy("response_id").collect()]


def read_archived_bodies(spark, archive_path):
    return sorted(row.body for row in Table.open(spark, archive_path).read().collect())


def test_repair_restores_all_bodies_and_rewrites_only_corrupt_batch(
    spark, damaged, tmp_path
):
    responses_path = write_responses(tmp_path / "again", BODIES)
    report_df = quotes.repair_archive(spark, responses_path, damaged)
    assert collect_outcomes(report_df) == [
        "intact",
        "restored",
        "restored",
        "restored",
        "intact",
    ]
    assert read_archived_bodies(spark, damaged) == BODIES
    assert quotes.load_quotes(spark, damaged, f"{tmp_path}/store").count() == 5

    assert (
        collect_outcomes(quotes.repair_archive(spark, responses_path, damaged))
        == ["intact"] * 5
    )
    assert Table.open(spark, damaged).batch_numbers() == [2, 3, 4]
    corrupt_archive_file(spark, damaged, 5, lambda line: line[:-9])
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_archived_bodies(spark, damaged)


def test_unrecoverable_snapshot_blocks_reads_until_loss_is_accepted(
    spark, damaged, tmp_path
):
    responses_path = write_responses(
        tmp_path / "again", [body.replace("0052", "9999") for body in BODIES]
    )
    report_df = quotes.repair_archive(spark, responses_path, damaged)
    assert collect_outcomes(report_df) == [
        "intact",
        "lost",
        "restored",
        "restored",
        "intact",
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_archived_bodies(spark, damaged)

    quotes.repair_archive(spark, responses_path, damaged, losses="accept")
    assert read_archived_bodies(spark, damaged) == [BODIES[0], *BODIES[2:]]
    assert collect_outcomes(quotes.verify_archive(spark, damaged)) == [
        "intact",
        "lost",
        *["intact"] * 3,
    ]


def test_interrupted_repair_completes_on_rerun(spark, damaged, tmp_path):
    responses_path = write_responses(tmp_path / "again", BODIES)
    with stopping_after(1):
        quotes.repair_archive(spark, responses_path, damaged)
    assert (
        collect_outcomes(quotes.repair_archive(spark, responses_path, damaged))
        == ["intact"] * 5
    )
    assert read_archived_bodies(spark, damaged) == BODIES
