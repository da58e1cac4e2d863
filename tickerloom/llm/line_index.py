"""An index of a corpus's distinct lines, with each line's document frequency and owner document.

A line's key is the line with surrounding whitespace trimmed and ASCII letters lowercased. Only the
key's 128-bit hash is shuffled. The distinct hashes are partitioned into shards of bounded size, and
within each shard a minimal perfect hash maps them to positions in two compact arrays:

    fingerprints   32 bits of each hash, used to reject lines that were never indexed
    counts         each line's document frequency, in the smallest dtype that fits the shard

The owner (smallest document id) is stored only for lines that occur in multiple documents, so the
index takes about six bytes per line in total.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.batches import (
    split_batches_by_bytes,
    concat_ranges,
    find_run_bounds,
)
from tickerloom.llm.columns import doc_id, text_bytes
from tickerloom.llm.perfect_hash import PerfectHash
from tickerloom.llm.scratch import save

SLICE_BYTES = 2 << 20

_HOLDER_SCHEMA = pa.schema(
    {"high": pa.int64(), "low": pa.int64(), "holder": pa.int64()}
)
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "n_bytes": pa.int64(),
        "level_sizes": pa.list_(pa.int64()),
        "count_type": pa.string(),
        **dict.fromkeys(["bits", "fingerprints", "counts", "owners"], pa.binary()),
    }
)
_FINGERPRINT = np.dtype("<u4")
_OWNER = np.dtype("<i8")


class HashedLines(NamedTuple):
    """All `lines` of a batch of texts, plus `hashes`, `row` and `line_no` for the hashed lines."""

    lines: pa.ListArray
    hashes: np.ndarray
    row: np.ndarray
    line_no: np.ndarray


def split_lines(texts: pa.Array, min_length: int) -> HashedLines:
    """Split UTF-8 `texts` on line feeds and hash the keys of at least `min_length` code points."""
    lines = pc.split_pattern(texts.cast(pa.binary()), b"\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten().view(pa.string())))
    is_long = pc.utf8_length(keys).to_numpy() >= min_length
    digests = map(
        xxhash.xxh3_128_digest, keys.filter(is_long).view(pa.binary()).to_pylist()
    )
    n_lines = pc.list_value_length(lines).to_numpy()
    return HashedLines(
        lines,
        np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2),
        pc.list_parent_indices(lines).to_numpy()[is_long],
        concat_ranges(np.zeros_like(n_lines), n_lines)[is_long],
    )


def holder_priority() -> Column:
    """Return the sort key that selects a line's owner: the document id, with nulls last."""
    return F.coalesce(doc_id(), F.lit(np.iinfo(_OWNER).max)).alias("holder")


def extract_hashes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack the `high` and `low` columns into an (n, 2) array of 128-bit hashes."""
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()])


class Shard:
    """The lookup arrays of one shard, deserialized from a row of the index."""

    def __init__(self, row: Mapping) -> None:
        self._hash = PerfectHash(row["level_sizes"], row["bits"])
        self._fingerprints = np.frombuffer(row["fingerprints"], _FINGERPRINT)
        self._counts = np.frombuffer(row["counts"], row["count_type"])
        self._owners = np.frombuffer(row["owners"], _OWNER)
        self._owned = np.flatnonzero(self._counts > 1)

    def is_copy(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag lines that occur in at least `min_documents` and are owned by another document."""
        indices = self._hash.numbers(hashes.view(np.uint64))
        is_indexed = (indices >= 0) & (
            self._fingerprints[indices] == _fingerprints(hashes)
        )
        is_duplicate = is_indexed & (self._counts[indices] >= min_documents)
        owners = self._owners[np.searchsorted(self._owned, indices[is_duplicate])]
        is_duplicate[is_duplicate] = owners != doc_ids[is_duplicate]
        return is_duplicate


@dataclass(frozen=True)
class LineIndex:
    """A table of `shards`, with hashes partitioned by their high 64 bits modulo `n_shards`."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_length: int


def build_index(
    docs: DataFrame, min_length: int = 10, shard_keys: int = 1 << 18
) -> LineIndex:
    """Index the line keys of at least `min_length` code points in the `text` column of `docs`.

    Each row counts once per key, even if the key repeats within it. Counts are aggregated map-side
    before the shuffle, so a line shared by most documents does not cause skew.
    """

    def extract_line_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
            hashed_lines = split_lines(batch["text"], min_length)
            entries = np.column_stack([hashed_lines.hashes, hashed_lines.row])
            entries = entries[np.lexsort(entries.T)]
            high, low, row = entries[find_run_bounds(*entries.T)[:-1]].T
            yield pa.record_batch(
                [high, low, batch["holder"].take(row)], _HOLDER_SCHEMA
            )

    doc_keys = docs.select(holder_priority(), text_bytes()).mapInArrow(
        extract_line_keys, from_arrow_schema(_HOLDER_SCHEMA)
    )
    keys = doc_keys.groupBy("high", "low").agg(
        F.expr("count(*) as n"), F.expr("min(holder) as owner")
    )
    keys = save(keys, "line-keys")
    n_shards = max(1, math.ceil(keys.count() / shard_keys))
    keys_by_shard = keys.withColumn("shard", F.pmod("high", F.lit(n_shards))).groupBy(
        "shard"
    )
    shards = save(
        keys_by_shard.applyInArrow(_build_shard, from_arrow_schema(_SHARD_SCHEMA)),
        "line-index",
    )
    return LineIndex(
        shards, n_shards, shards.agg(F.sum("n_bytes")).first()[0] or 0, min_length
    )


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return hashes[:, 1].astype(_FINGERPRINT)


def _build_shard(keys: pa.Table) -> pa.Table:
    hashes = extract_hashes(keys).view(np.uint64)
    perfect_hash = PerfectHash.of(hashes)
    keys = keys.take(np.argsort(perfect_hash.numbers(hashes)))
    counts = keys["n"].to_numpy()
    count_type = np.min_scalar_type(counts.max())
    arrays = {
        "bits": perfect_hash.bits,
        "fingerprints": _fingerprints(extract_hashes(keys)).tobytes(),
        "counts": counts.astype(count_type).tobytes(),
        "owners": keys["owner"].to_numpy()[counts > 1].astype(_OWNER).tobytes(),
    }
    metadata = {
        "shard": keys["shard"][0].as_py(),
        "n_bytes": sum(map(len, arrays.values())),
        "level_sizes": perfect_hash.level_sizes,
        "count_type": count_type.str,
    }
    return pa.Table.from_pylist([metadata | arrays], _SHARD_SCHEMA)
