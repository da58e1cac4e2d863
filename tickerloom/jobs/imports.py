"""Import an existing database of prices or broker records into a store."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.joins import skew_lookup_join, prefilter_by_keys
from tickerloom.sinks.quarantine import quarantine_invalid_rows
from tickerloom.sinks.stores import STORE_FACTORIES
from tickerloom.sinks.table import Table
from tickerloom.sources.sql_dumps import (
    DUMP_LAYOUTS,
    explode_dump_entries,
    filter_dump_records,
    read_inserts,
)
from tickerloom.workspace import materialize, staged


def import_dump(
    spark: SparkSession, kind: Literal["prices", "brokers"], dump: str, store: str
) -> DataFrame:
    """Import a SQL text dump with one table per symbol, without needing a running database.

    Records are loaded as is, including duplicates, and malformed lines are quarantined. For an
    existing store, only keys (bars or broker days) with more rows in the dump than in the store
    are written. Reruns are therefore idempotent, and importing corrected lines backfills their
    days. Returns the full store.
    """
    table = STORE_FACTORIES[kind](spark, store)
    with staged(
        explode_dump_entries(read_inserts(spark, dump, DUMP_LAYOUTS[kind]))
    ) as entries_df:
        quarantine_invalid_rows(entries_df, store, "line_id", "dump_line")
        if table.exists():
            _merge_missing_records(table, filter_dump_records(entries_df))
        else:
            table.append(filter_dump_records(entries_df), bulk=True)
    return table.read()


def _merge_missing_records(table: Table, records_df: DataFrame) -> None:
    key_cols = list(table.key)
    dump_counts_df = materialize(
        records_df.groupBy(*key_cols).agg(F.expr("count(*) as n_dumped"))
    )
    stored_df = prefilter_by_keys(
        dump_counts_df, table.read(symbols_of=dump_counts_df), key_cols
    )
    counts_df = dump_counts_df.join(
        stored_df.groupBy(*key_cols).agg(F.expr("count(*) as n_stored")),
        key_cols,
        "left",
    )
    incomplete_df = materialize(counts_df.filter("n_dumped > zeroifnull(n_stored)"))
    for write_fn, condition in (
        (table.append, "n_stored is null"),
        (table.upsert, "n_stored > 0"),
    ):
        keys_df = incomplete_df.filter(condition).select(*key_cols)
        if not keys_df.isEmpty():
            write_fn(
                skew_lookup_join(records_df, keys_df, key_cols, "left_semi"), bulk=True
            )
