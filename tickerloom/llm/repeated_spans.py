"""Remove long substrings that occur more than once in the corpus, using a partitioned suffix array.

Suffixes are sorted with the column-wise construction in `collection_bwt`. A window is repeated if
its suffix shares a prefix of at least one full window with an adjacent suffix. The construction
takes one step per symbol of its longest string, and a corpus-wide index would not fit on a single
machine. Texts are therefore first split into short excerpts, keyed by anchors that co-locate
identical windows:

1. Count anchors across the corpus. An excerpt with a unique anchor cannot contain a repeat.
2. Deduplicate identical excerpts, keeping their occurrence counts.
3. Split hot anchors (too many distinct excerpts) by re-extracting excerpts with longer anchors.
4. Stream the sorted shuffle output in each task and index it in blocks of complete anchor groups.

Anchor hashes are only used for partitioning, so a collision adds a little work but cannot cause a
false match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.anchors import WORD_BYTES, extract_excerpts, sliding_uint64_words
from tickerloom.llm.batches import (
    split_batches_by_bytes,
    unflatten_bytes,
    flatten_bytes,
    concat_ranges,
    find_run_bounds,
    rebatch_by_group,
)
from tickerloom.llm.collection_bwt import build_index
from tickerloom.llm.columns import doc_id, sha256, text_bytes
from tickerloom.llm.scratch import save

_COUNT_BATCH_BYTES = 8 << 20
_EXCERPT_BATCH_BYTES = 1 << 20
_EXCERPTS_PER_BATCH = 4096
_EXCERPTS_PER_BLOCK = 384
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RepeatConfig:
    """Minimum repeat length in bytes (`window`) and distinct-excerpt limit per anchor (`crowd`)."""

    window: int = 200
    crowd: int = 1024

    def __post_init__(self) -> None:
        if self.window < WORD_BYTES:
            raise ValueError(f"a window has at least {WORD_BYTES} bytes")

    def anchor_sizes(self) -> list[int]:
        """Return sizes from the default up to a full window, where an anchor's excerpts all match."""
        sizes = (self.window // 3, self.window - self.window // 8, self.window)
        return sorted({max(size, WORD_BYTES) for size in sizes})


def remove_repeated_spans(
    docs: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, the `spans` removed from `text` and the bytes `kept`.

    A byte of the UTF-8 text is removed if it falls in a window that also occurs at another
    position, in the same row or a different one. Overlapping occurrences count, all occurrences are
    removed, and matches never cross document boundaries. Spans are maximal, sorted and
    end-exclusive. They may split a multi-byte character, so `kept` is binary.

    Null text is treated as empty, duplicate rows count as repeats of each other, and ids may be
    null. Texts are never truncated, so each must fit in task memory along with one hash per byte.
    """
    texts = docs.select(doc_id(), text_bytes()).withColumns(
        {
            "route": F.xxhash64("doc_id", "text"),
            "row": sha256(
                F.concat(F.expr("binary(concat_ws('', doc_id, ':'))"), "text")
            ),
        }
    )
    first_size, *longer_sizes = config.anchor_sizes()
    repeated_anchors = save(
        _find_repeated_anchors(texts, config.window, first_size), "anchors"
    )
    sources = texts.join(repeated_anchors, "route").selectExpr(
        "row", "0L as start", "text", "anchors"
    )
    excerpts = save(_extract_excerpts(sources, config.window, first_size), "excerpts")

    ranges = _find_repeated_ranges(excerpts, config, longer_sizes)
    ranges_by_row = ranges.groupBy("row").agg(
        F.expr("sort_array(collect_set(piece)) as pieces")
    )
    removed_spans = save(
        ranges_by_row.select("row", _merge_spans("pieces").alias("spans")), "spans"
    )
    return (
        texts.join(removed_spans, "row", "left")
        .withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE)))
        .select(
            "doc_id",
            F.expr("bigint(length(text)) as n_bytes"),
            "spans",
            _remaining_bytes().alias("kept"),
        )
    )


def _find_repeated_anchors(
    texts: DataFrame, window: int, anchor_size: int
) -> DataFrame:
    """Return each text's `anchors` that repeat in the corpus, keyed by its `route` hash."""

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _COUNT_BATCH_BYTES):
            excerpts = extract_excerpts(
                *flatten_bytes(batch["text"]), window, anchor_size
            )
            excerpts = excerpts.take(np.argsort(excerpts.anchor, kind="stable"))
            bounds = find_run_bounds(excerpts.anchor)
            repeats_in_batch = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
            is_first = np.zeros(len(repeats_in_batch), bool)
            is_first[bounds[:-1]] = True
            columns = [
                excerpts.anchor,
                batch["route"].take(excerpts.text),
                repeats_in_batch,
                is_first,
            ]
            anchor_batch = pa.record_batch(
                columns, ["anchor", "route", "nearby", "is_first"]
            )
            yield anchor_batch.take(
                find_run_bounds(excerpts.anchor, excerpts.text)[:-1]
            )

    # An anchor that repeats within a batch is already known to be a repeat. Only its first row per
    # batch needs to be co-located with other batches; the rest are salted to avoid hot-key skew.
    anchor_window_spec = Window.partitionBy(
        F.expr("if(is_first, anchor, xxhash64(anchor, route))")
    )
    return (
        texts.select("route", "text")
        .mapInArrow(
            list_anchors, "anchor long, route long, nearby boolean, is_first boolean"
        )
        .withColumn("n_met", F.count("*").over(anchor_window_spec))
        .where("nearby or n_met > 1")
        .groupBy("route")
        .agg(F.collect_set("anchor").alias("anchors"))
    )


def _extract_excerpts(sources: DataFrame, window: int, anchor_size: int) -> DataFrame:
    """Extract excerpts from each `text` at offset `start` of `row`, filtered by `anchors` if given."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _EXCERPT_BATCH_BYTES):
            data, bounds = flatten_bytes(batch["text"])
            batch_excerpts = extract_excerpts(data, bounds, window, anchor_size)
            if "anchors" in batch.column_names:
                is_selected = pc.is_in(
                    batch_excerpts.anchor, batch["anchors"].flatten()
                )
                batch_excerpts = batch_excerpts.take(np.flatnonzero(is_selected))
            offsets = batch["start"].to_numpy() - bounds[:-1]
            for chunk in batch_excerpts.joined(window).slices(_EXCERPTS_PER_BATCH):
                lengths = chunk.n_windows + window - 1
                texts = unflatten_bytes(
                    data[concat_ranges(chunk.start, lengths)],
                    np.append(0, lengths.cumsum()),
                )
                location = (
                    batch["row"].take(chunk.text),
                    offsets[chunk.text] + chunk.start,
                )
                columns = [*location, texts.cast(pa.binary()), chunk.anchor]
                yield pa.record_batch(columns, ["row", "start", "text", "anchor"])

    excerpts = sources.mapInArrow(
        extract_batches, "row binary, start long, text binary, anchor long"
    )
    return excerpts.withColumn("excerpt", F.substring(sha256(F.col("text")), 1, 16))


def _find_repeated_ranges(
    excerpts: DataFrame, config: RepeatConfig, longer_sizes: list[int]
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover the repeated windows of each `row`."""
    distinct_excerpts = excerpts.groupBy("anchor", "excerpt", "text").agg(
        F.expr("count(*) as copies")
    )
    hot_anchor_ranges = None
    if longer_sizes:
        excerpt_counts = excerpts.groupBy("anchor").agg(
            F.expr("count(distinct excerpt) as n")
        )
        hot_anchors = save(
            excerpt_counts.where(F.col("n") > config.crowd), "crowded-anchors"
        )
        if not hot_anchors.isEmpty():
            distinct_excerpts = distinct_excerpts.join(
                hot_anchors, "anchor", "left_anti"
            )
            sources = excerpts.join(hot_anchors, "anchor", "left_semi").select(
                "row", "start", "text"
            )
            split_excerpts = save(
                _extract_excerpts(sources, config.window, longer_sizes[0]), "excerpts"
            )
            hot_anchor_ranges = _find_repeated_ranges(
                split_excerpts, config, longer_sizes[1:]
            )

    runs = save(_find_repeated_windows(distinct_excerpts, config.window), "runs")
    ranges = excerpts.join(runs, "excerpt").selectExpr(
        "row",
        f"struct(start + first as start, start + last + {config.window} as end) as piece",
    )
    return ranges if hot_anchor_ranges is None else ranges.union(hot_anchor_ranges)


def _find_repeated_windows(distinct_excerpts: DataFrame, window: int) -> DataFrame:
    """Return the `first` and `last` window offset of each run of repeated windows per `excerpt`."""

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, ["anchor"]):
            block_bounds = bounds[find_run_bounds(bounds[:-1] // _EXCERPTS_PER_BLOCK)]
            for start, stop in zip(block_bounds, block_bounds[1:]):
                yield _find_repeats_in_block(batch.slice(start, stop - start), window)

    # Indexing is expensive per byte, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(
        distinct_excerpts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_excerpts = distinct_excerpts.repartition(
        n_partitions, "anchor"
    ).sortWithinPartitions("anchor")
    return sorted_excerpts.mapInArrow(
        search_blocks, "excerpt binary, first long, last long"
    )


def _find_repeats_in_block(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Index a block of excerpts and find their repeated windows from the LCP array.

    Each symbol packs up to eight bytes, which reduces the number of columns by the same factor. An
    excerpt yields one string per byte offset within a symbol, so every window is aligned to symbol
    boundaries in exactly one string.
    """
    data, bounds = flatten_bytes(block["text"])
    byte_to_row = np.repeat(np.arange(len(block)), np.diff(bounds))
    symbol_size = max(size for size in range(1, WORD_BYTES + 1) if window % size == 0)
    starts = concat_ranges(
        bounds[:-1], np.minimum(symbol_size, np.diff(bounds) - window + 1)
    )
    lengths = (bounds[byte_to_row[starts] + 1] - starts) // symbol_size
    positions = starts.repeat(lengths) + symbol_size * concat_ranges(
        np.zeros_like(lengths), lengths
    )
    symbols, _ = pd.factorize(
        sliding_uint64_words(data)[positions] & np.uint64(256**symbol_size - 1)
    )
    index = build_index(symbols, np.append(0, np.cumsum(lengths)))

    # Suffixes that start with the same window form an LCP interval. Summing the copies in that
    # interval gives the window's occurrence count.
    suffixes = positions[index.suffixes]
    intervals = np.cumsum(index.lcp < window // symbol_size)
    occurrences = np.bincount(
        intervals, block["copies"].to_numpy()[byte_to_row[suffixes]]
    )
    repeated = suffixes[occurrences[intervals] > 1]
    repeated = np.sort(repeated[repeated + window <= bounds[byte_to_row[repeated] + 1]])

    runs = find_run_bounds(repeated - np.arange(len(repeated)))
    first = repeated[runs[:-1]]
    last = repeated[runs[1:] - 1]
    run_rows = byte_to_row[first]
    columns = [
        block["excerpt"].take(run_rows),
        first - bounds[run_rows],
        last - bounds[run_rows],
    ]
    return pa.record_batch(columns, ["excerpt", "first", "last"])


def _merge_spans(ranges_col: str) -> Column:
    """Merge sorted ranges into maximal spans. They cover distinct windows, so ends are sorted too."""
    firsts = f"filter({ranges_col}, (piece, i) -> i = 0 or piece.start > get({ranges_col}, i - 1).end)"
    lasts = f"filter({ranges_col}, (piece, i) -> (piece.end >= get({ranges_col}, i + 1).start) is not true)"
    return F.expr(
        f"zip_with({firsts}, {lasts}, (a, b) -> struct(a.start as start, b.end as end))"
    )


def _remaining_bytes() -> Column:
    """Concatenate the bytes outside the spans. The outer lambda ensures `text` is read only once."""
    gaps = """zip_with(
        concat(array(0L), spans.end),
        concat(spans.start, array(length(data))),
        (first, stop) -> string(substring(data, first + 1, stop - first)))"""
    return F.expr(f"binary(transform(array(text), data -> array_join({gaps}, ''))[0])")
