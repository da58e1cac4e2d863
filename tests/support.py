"""Helpers for writing input tables and comparing results."""

import math
import os
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickerloom.schemas import TABLE_SCHEMAS
from tickerloom.sinks.table import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
}


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def create_arrow_table(table_name, rows):
    """Build an Arrow table from tuples, using the standard schema for `table_name`."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark, table_name, rows):
    """Build a DataFrame from tuples, using the standard schema for `table_name`."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_table(data_dir, table_name, rows):
    """Write tuples to `data_dir` as the standard table `table_name` and return its Parquet path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows), f"{data_dir}/{table_name}.parquet"
    )
    return f"{data_dir}/{table_name}.parquet"


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df):
    """Collect a DataFrame as a list of tuples with timezone-aware timestamps."""
    return _to_tuples(df.toArrow())


def run_sql(data_dir, sql):
    """Run a DuckDB query against the standard tables in `data_dir` and return its result."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        table = pa.table(connection.sql(sql))
    return QueryResult(table.column_names, _to_tuples(table))


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows in any order, within a float tolerance."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    float_indices = {
        i
        for row in actual + expected
        for i, v in enumerate(row)
        if isinstance(v, float)
    }

    def sort_key(row):
        column_order = sorted(range(len(row)), key=lambda i: i in float_indices)
        return [(row[i] is not None, row[i]) for i in column_order]

    def values_match(a, b):
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_after(n_writes):
    """Inject a crash after `n_writes` completed table writes and assert that the job fails."""
    original_write = Table._write
    completed_writes = []

    def write_then_crash(table, *args):
        batch = original_write(table, *args)
        completed_writes.append(table.location)
        if len(completed_writes) >= n_writes:
            raise SimulatedCrash("stopped on purpose")
        return batch

    with mock.patch.object(Table, "_write", write_then_crash):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def land_file(data_dir, table_name, rows, part_number):
    """Write tuples as a numbered part file of a table and return the table directory.

    Part 0 gets a modification time one year later than the other parts, so they simulate
    a backfill that preserves its original file timestamps.
    """
    path = Path(data_dir, f"{table_name}.parquet", f"part-{part_number}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)
    os.utime(path, (1_700_000_000 + (part_number or 366 * 86_400),) * 2)
    return str(path.parent)
