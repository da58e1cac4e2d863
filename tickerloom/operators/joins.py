"""Join helpers for skewed keys and for joining a small batch to a large table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tickerloom.functions.dates import date_sql
from tickerloom.operators.bloom import BloomFilter
from tickerloom.operators.skew import find_hot_keys
from tickerloom.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tickerloom.workspace import materialize

# Maximum number of salt buckets per key, used when there are too many hot keys to list.
_LANES = 1024


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a DataFrame's estimated size is within the broadcast limit.

    This scans `rows`, so it should be cached or materialized.
    """
    row_bytes = F.lit(8 * len(rows.columns)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            # Each element of a nested value takes 8 bytes, and at least two characters as a string.
            row_bytes += 4 * F.zeroifnull(
                F.octet_length(F.col(field.name).cast("string"))
            )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES.of(
        rows.sparkSession
    )


def skew_lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join potentially skewed `facts` to a `lookup` table with one row per key.

    `how` is 'inner' or one of the left joins. The lookup table is materialized, and broadcast if
    it fits. Otherwise hot keys use a broadcast join against just their lookup rows, and the other
    keys use a shuffle join. If there are too many hot keys for that, all facts are salted and each
    lookup row is replicated to the salt buckets that its key uses.
    """
    keys, lookup = list(keys), materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    hot_keys = find_hot_keys(facts, keys)
    if hot_keys is None:
        return facts.join(lookup, keys, how)
    if not hot_keys.is_complete:
        salted_facts = facts.withColumn("_lane", _lane(facts, F.lit(_LANES)))
        salted_lookup = (
            salted_facts.select(*keys, "_lane").distinct().join(lookup, keys)
        )
        return salted_facts.join(salted_lookup, [*keys, "_lane"], how).drop("_lane")
    regular_facts, hot_facts = hot_keys.separate(facts)
    hot_lookup = F.broadcast(lookup.filter(hot_keys.test))
    return regular_facts.join(lookup, keys, how).unionByName(
        hot_facts.join(hot_lookup, keys, how)
    )


def skew_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have skewed keys. Both inputs are read twice.

    Each skewed key is salted on both sides to form a grid of tiles, each sized for one task.
    """
    keys, tile_rows = list(keys), math.isqrt(MAX_GROUP_ROWS.of(left.sparkSession))
    salt_axes = {"_across": "_is_left", "_down": "not _is_left"}
    grid_sizes = materialize(
        left.selectExpr(*keys, "true as _is_left")
        .union(right.selectExpr(*keys, "false"))
        .groupBy(*keys)
        .agg(
            *[
                F.expr(f"ceil(count_if({predicate}) / {tile_rows}) as {axis}")
                for axis, predicate in salt_axes.items()
            ]
        )
        .filter("_across * _down > 1")
    )
    if grid_sizes.isEmpty():
        return left.join(right, keys)

    def salt_and_replicate(
        rows: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        return (
            skew_lookup_join(rows, grid_sizes, keys, "left")
            .fillna(1, [salt_axis, replica_axis])
            .withColumn(salt_axis, _lane(rows, F.col(salt_axis)))
            .withColumn(
                replica_axis, F.expr(f"explode(sequence(0, {replica_axis} - 1))")
            )
        )

    return (
        salt_and_replicate(left, *salt_axes)
        .join(salt_and_replicate(right, *reversed(salt_axes)), [*keys, *salt_axes])
        .drop(*salt_axes)
    )


def _lane(rows: DataFrame, n_lanes: Column) -> Column:
    return F.pmod(F.xxhash64(*rows.columns), n_lanes)


def prune_to_batch_dates(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Filter `store` to the trade dates in `batch`, so that the scan can prune other dates.

    The collected list of dates is bounded by the number of calendar days.
    """
    dates = batch.agg(F.collect_set("trade_date")).first()[0]
    return store.filter(f"trade_date in ({', '.join(map(date_sql, dates or [None]))})")


def prefilter_by_keys(
    batch: DataFrame, store: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large `store` to a superset of the rows whose key occurs in `batch`.

    `batch` should be cached or materialized. A join that preserves the batch's unmatched rows
    cannot broadcast the batch, so it would otherwise shuffle the whole store on each daily load.
    For a small batch, a broadcast semi join on key hashes filters the store during the scan. If the
    hashes are too large to broadcast, a Bloom filter within the same size limit handles up to
    thirty times as many keys. Beyond that, `store` is returned unfiltered.
    """
    key_hash = F.xxhash64(*keys)
    batch_hashes = batch.select(key_hash.alias("_hash"))
    if fits_broadcast(batch_hashes):
        return store.join(
            F.broadcast(batch_hashes), key_hash == F.col("_hash"), "left_semi"
        )
    n_keys = batch_hashes.agg(F.approx_count_distinct("_hash")).first()[0]
    bloom_filter = BloomFilter.sized(n_keys, MAX_BROADCAST_BYTES.of(store.sparkSession))
    return (
        store
        if bloom_filter is None
        else bloom_filter.likely_among(store, key_hash, batch_hashes)
    )


def anti_join_stored(
    batch: DataFrame, store: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a cached or materialized `batch` whose key is absent from `store`."""
    existing_keys = prefilter_by_keys(batch, store.select(*keys), keys)
    return batch.join(existing_keys, list(keys), "left_anti").select(*batch.columns)
