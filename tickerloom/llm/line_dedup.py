"""Remove lines that are duplicated across documents, such as menus, footers and licences.

Lines are looked up in the arrays of a `line_index`; individual line text is never joined or
shuffled. An index within `spark.tickerloom.maxBroadcastBytes` is broadcast and probed map-side. For
a larger index, line hashes are shuffled to the index shards, which return the line numbers to drop
from each document. Both strategies produce the same rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.batches import split_batches_by_bytes
from tickerloom.llm.columns import doc_id, sha256, text_bytes
from tickerloom.llm.line_index import (
    SLICE_BYTES,
    LineIndex,
    Shard,
    build_index,
    extract_hashes,
    holder_priority,
    split_lines,
)
from tickerloom.llm.scratch import save
from tickerloom.settings import MAX_BROADCAST_BYTES

_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_lines": pa.int64(),
        "n_dropped": pa.int64(),
        "text": pa.binary(),
    }
)
_PROBE_SCHEMA = "holder long, digest binary, line_no int, high long, low long"
_DUPLICATE_LINE_SCHEMA = "holder long, digest binary, line_no int"


def remove_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = 2,
    task_probes: int = 1 << 19,
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped` and the deduplicated `text` for each row.

    A line whose key appears in at least `min_documents` rows is removed everywhere except in the
    document with the smallest id, which keeps all its occurrences. Lines shorter than the index's
    minimum length are always kept, and kept lines are unchanged. If `index` is omitted, it is built
    from `docs`. With an index built from another corpus, the false positive rate for unseen lines
    is at most one in four billion.

    A null or empty text counts as one empty line. Rows with the same id keep the same keys, so
    duplicate input rows produce duplicate output rows. Null ids sort last. Each text is read in
    full and must fit in task memory, using a few times its size plus about 100 bytes per line.

    `task_probes` limits the lines each task looks up in a shard. It does not affect the result.
    """
    if min_documents < 2:
        raise ValueError("a line is repeated only if at least two documents hold it")
    index = index or build_index(docs)
    texts = docs.select(doc_id(), holder_priority(), text_bytes())
    if index.n_bytes <= MAX_BROADCAST_BYTES.of(docs.sparkSession):
        cleaned = _probe_map_side(texts, index, min_documents)
    else:
        cleaned = _drop_flagged_lines(
            texts, _probe_with_shuffle(texts, index, min_documents, task_probes)
        )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _probe_map_side(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards
    min_length = index.min_length

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = {row["shard"]: Shard(row) for row in broadcast_shards.value}
        for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
            lines, hashes, row_idx, line_no = split_lines(batch["text"], min_length)
            priorities = batch["holder"].to_numpy()[row_idx]
            shard_ids = hashes[:, 0] % n_shards
            is_duplicate = np.zeros(len(hashes), bool)
            for shard_id, shard in shards.items():
                in_shard = shard_ids == shard_id
                is_duplicate[in_shard] = shard.is_copy(
                    hashes[in_shard], priorities[in_shard], min_documents
                )
            yield _remove_lines(
                batch["doc_id"], lines, row_idx[is_duplicate], line_no[is_duplicate]
            )

    return texts.mapInArrow(clean_batches, from_arrow_schema(_CLEANED_SCHEMA))


def _probe_with_shuffle(
    texts: DataFrame, index: LineIndex, min_documents: int, task_probes: int
) -> DataFrame:
    """Return the `dropped` line numbers for each document that has duplicate lines.

    To handle skew, such as from a very common line, the probes of a hot shard are salted and the
    shard is replicated for each salt value (`lane`).
    """
    min_length = index.min_length

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
            _, hashes, row_idx, line_no = split_lines(batch["text"], min_length)
            doc_columns = {
                name: batch[name].take(row_idx) for name in ("holder", "digest")
            }
            line_columns = {
                "line_no": line_no.astype(np.int32),
                "high": hashes[:, 0],
                "low": hashes[:, 1],
            }
            yield pa.record_batch(doc_columns | line_columns)

    def find_duplicate_lines(probes: pa.Table, shard_rows: pa.Table) -> pa.Table:
        is_duplicate = np.zeros(len(probes), bool)
        for shard in map(Shard, shard_rows.to_pylist()):
            is_duplicate = shard.is_copy(
                extract_hashes(probes), probes["holder"].to_numpy(), min_documents
            )
        return probes.select(["holder", "digest", "line_no"]).filter(is_duplicate)

    probes = texts.select("holder", _text_digest(), "text").mapInArrow(
        generate_probes, _PROBE_SCHEMA
    )
    probes = save(
        probes.withColumn("shard", F.pmod("high", F.lit(index.n_shards))), "line-probes"
    )
    salt_counts = probes.groupBy("shard").agg(
        F.expr(f"ceil(count(*) / {task_probes}) as lanes")
    )
    salt_counts = save(salt_counts, "shard-loads")
    probe_salt = F.expr("pmod(xxhash64(holder, digest, line_no), lanes)")
    all_salts = F.expr("explode(sequence(0L, lanes - 1))")
    grouped_probes, grouped_shards = (
        df.join(salt_counts, "shard")
        .withColumn("lane", salt)
        .drop("lanes")
        .groupBy("shard", "lane")
        for df, salt in ((probes, probe_salt), (index.shards, all_salts))
    )
    duplicates = grouped_probes.cogroup(grouped_shards).applyInArrow(
        find_duplicate_lines, _DUPLICATE_LINE_SCHEMA
    )
    dropped_lines = duplicates.groupBy("holder", "digest").agg(
        F.collect_set("line_no").alias("dropped")
    )
    return save(dropped_lines, "dropped-lines")


def _drop_flagged_lines(texts: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
            lines = pc.split_pattern(batch["text"].cast(pa.binary()), b"\n")
            row_idx = pc.list_parent_indices(batch["dropped"])
            line_no = batch["dropped"].flatten()
            yield _remove_lines(
                batch["doc_id"], lines, row_idx.to_numpy(), line_no.to_numpy()
            )

    flagged = texts.select("*", _text_digest()).join(
        dropped_lines, ["holder", "digest"], "left"
    )
    return flagged.mapInArrow(clean_batches, from_arrow_schema(_CLEANED_SCHEMA))


def _text_digest() -> Column:
    """Return a text hash that distinguishes rows with the same id but different texts."""
    return F.substring(sha256(F.col("text")), 1, 16).alias("digest")


def _remove_lines(
    doc_ids: pa.Array, lines: pa.ListArray, row_idx: np.ndarray, line_no: np.ndarray
) -> pa.RecordBatch:
    """Drop the line at each (`row_idx`, `line_no`) and join the remaining lines back into texts."""
    offsets = lines.offsets.to_numpy()
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[offsets[row_idx] + line_no] = False
    kept_offsets = np.concatenate([[0], np.cumsum(keep_mask)])[offsets]
    kept_lines = pa.ListArray.from_arrays(
        kept_offsets, lines.flatten().filter(keep_mask)
    )
    counts = np.diff(offsets), np.diff(offsets - kept_offsets)
    return pa.record_batch(
        [doc_ids, *counts, pc.binary_join(kept_lines, b"\n")], _CLEANED_SCHEMA
    )
