"""Count tokens using a cache keyed by content digest and tokenizer digest."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import split_batches_by_bytes
from tickerloom.llm.columns import doc_id, sha256, text_or_empty
from tickerloom.llm.scratch import save
from tickerloom.llm.tokenizing import SLICE_BYTES, Encoder, TokenizerFile
from tickerloom.settings import MAX_LIVE_BATCHES
from tickerloom.sinks.table import Table

_CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_path: str,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 size `n_bytes` and token count `n_tokens`.

    The full `text` is hashed and counted after replacing null with an empty string and applying
    `normalize`. The default `normalize` is a no-op, since even whitespace can change a token count.
    Each distinct text missing from the table at `cache_path` for this tokenizer version is encoded
    once, and the new counts are appended in a single atomic write.

    Ids are passed through, so they may be null or duplicated. Texts are never truncated, so each
    must fit in task memory along with its token ids.
    """
    spark = docs.sparkSession
    version = tokenizer.version()
    cache_table = Table(
        spark, cache_path, _CACHE_SCHEMA, compact_after=MAX_LIVE_BATCHES.of(spark)
    )

    def read_cached_counts() -> DataFrame:
        return (
            cache_table.read().filter(F.col("tokenizer") == version).drop("tokenizer")
        )

    contents = docs.select(
        doc_id(),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        normalize(text_or_empty()).alias("content"),
    ).withColumn("digest", sha256(F.col("content")))
    doc_digests = save(contents.drop("content"), "content-digests")
    cache_misses = save(
        doc_digests.select("digest")
        .distinct()
        .join(read_cached_counts(), "digest", "left_anti"),
        "misses",
    )
    if not cache_misses.isEmpty():
        # Partial aggregation deduplicates before the shuffle, and the join reuses that shuffle. A
        # small set of misses is applied at the scan instead, so a warm cache shuffles little text.
        distinct_contents = contents.groupBy("digest").agg(
            F.first("content").alias("content")
        )
        new_counts = _count_content_tokens(
            distinct_contents.join(cache_misses, "digest", "left_semi"),
            Encoder(tokenizer),
        )
        cache_table.append(
            new_counts.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
        )
    return doc_digests.join(read_cached_counts(), "digest").drop("digest")


def _count_content_tokens(contents: DataFrame, encoder: Encoder) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "content", SLICE_BYTES):
            _, bounds = encoder.encode(batch["content"])
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": np.diff(bounds)}
            )

    return contents.mapInArrow(count_batch_tokens, "digest binary, n_tokens bigint")
