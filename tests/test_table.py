"""Tests for table appends, upserts and replacements, including interrupted writes."""

from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tickerloom import filesystem
from tickerloom.sinks.table import Table


@pytest.fixture(params=[(), ("key",)], ids=["flat", "partitioned"])
def table(request, spark, tmp_path):
    schema = "key string, version bigint"
    return Table(
        spark, f"{tmp_path}/a table", schema, key=["key"], partition_by=request.param
    )


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        keys, versions = zip(*pairs)
        return spark.createDataFrame(pa.table({"key": keys, "version": versions}))

    return make_df


def list_table_files(table):
    return {path for path in Path(table.location).rglob("*") if path.is_file()}


def test_unwritten_table_reads_empty_but_cannot_be_opened(spark, table):
    assert not table.exists()
    assert table.read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table.open(spark, table.location)


def test_upsert_replaces_all_rows_for_matching_keys_only(table, rows):
    table.append(rows(("a", 1), ("a", 1), ("b", 1)))
    table.upsert(rows(("a", 2), ("c", 2)))
    table.append(rows(("b", 1)))
    table.upsert(rows(("c", 3), ("c", 4)))
    table.upsert(rows(("a", 9)).limit(0))
    for instance in (table, Table.open(table.spark, table.location)):
        assert_same_rows(
            instance.read(), [("a", 2), ("b", 1), ("b", 1), ("c", 3), ("c", 4)]
        )


def test_append_returns_only_new_rows(table, rows):
    assert_same_rows(table.append(rows(("a", 1))), [("a", 1)])
    assert table.append(rows(("a", 2)).limit(0)).collect() == []


def test_auto_compaction_merges_batches(table, rows):
    table.compact_after = 2
    for version in range(3):
        table.upsert(rows(("a", version), (str(version), 0)))
    assert len(table.batch_numbers()) == 2
    assert any("batch_mode=merged_upsert" in path for path in table.read().inputFiles())
    assert_same_rows(table.read(), [("a", 2), ("0", 0), ("1", 0), ("2", 0)])


def test_upsert_ignores_older_versions(table, rows):
    table.upsert(rows(("a", 5), ("b", 5)), newer_by=["version"])
    table.upsert(rows(("a", 4), ("b", 6), ("c", 1)), newer_by=["version"])
    assert_same_rows(table.read(), [("a", 5), ("b", 6), ("c", 1)])


def test_replace_and_compact_preserve_existing_files(table, rows):
    table.append(rows(("a", 1), ("b", 1)))
    snapshot_df = table.read()
    original_files = list_table_files(table)
    table.upsert(rows(("a", 2)))
    table.compact()
    assert_same_rows(table.read(), [("a", 2), ("b", 1)])
    table.replace(rows(("z", 1)))
    assert_same_rows(table.read(), [("z", 1)])
    assert_same_rows(snapshot_df, [("a", 1), ("b", 1)])
    assert original_files <= list_table_files(table)


def test_file_listing_skips_batches_before_last_replace(table, rows):
    for write in (table.append, table.append, table.replace):
        write(rows(("a", 1)))
    with mock.patch.object(filesystem, "glob", wraps=filesystem.glob) as glob_spy:
        table.append(rows(("b", 1)))
        assert_same_rows(table.read(), [("a", 1), ("b", 1)])
    listed_dirs = {
        call.args[1].removeprefix(table.location).split("/")[1]
        for call in glob_spy.mock_calls
    }
    assert listed_dirs == {"_restarts", "batch_no=3", "batch_no=4"}


def test_failed_write_is_not_visible_to_readers(table, rows):
    table.append(rows(("a", 1)))
    with pytest.raises(Exception, match="disk gone"):
        table.replace(
            rows(("a", 2)).withColumn(
                "version", F.raise_error("disk gone").cast("long")
            )
        )
    assert_same_rows(table.read(), [("a", 1)])
    table.append(rows(("b", 1)))
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])


def test_batch_without_success_marker_is_ignored(table, rows):
    table.append(rows(("a", 1)))
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    rows(("a", 2)).write.options(**no_marker_options).parquet(
        f"{table.location}/batch_no=2/batch_mode=upsert"
    )
    table.append(rows(("b", 1)))
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])


def test_table_can_be_initialized_from_existing_files(spark, table, rows, tmp_path):
    existing_path = f"{tmp_path}/existing"
    rows(("a", 1), ("b", 1)).write.parquet(existing_path)
    table.start_from(existing_path)
    table.upsert(rows(("a", 2)))
    assert_same_rows(table.read(), [("a", 2), ("b", 1)])
    assert_same_rows(spark.read.parquet(existing_path), [("a", 1), ("b", 1)])
    with pytest.raises(FileExistsError):
        table.start_from(existing_path)
