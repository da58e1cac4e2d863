"""Corpus queries that run the operators with production parameters on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm import (
    embedding_dedup,
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    repeated_spans,
    secret_scan,
    token_counts,
    toxicity,
)
from tickerloom.llm.columns import word_count
from tickerloom.llm.scratch import save
from tickerloom.llm.tokenizing import TokenizerFile
from tickerloom.sources.tables import repartition_for_parsing, table_path
from tickerloom.workspace import new_scratch_dir

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)

_MIN_BYTES_PER_TASK = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table.

    These tables have large rows and each Arrow batch is held in memory several times, so this also
    sets a small Arrow batch size on the session unless one is already configured.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few row groups to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    return repartition_for_parsing(
        docs, table_path(data_dir, "documents"), "doc_id", _MIN_BYTES_PER_TASK
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace, and the document to keep."""
    index_dir = new_scratch_dir(spark, "copy-index")
    return exact_dedup.find_exact_duplicates(
        spark, table_path(data_dir, "documents"), index_dir
    ).drop("locator")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a fresh cache, and flag those over `TOKEN_LIMIT`."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.load(COUNTING_TOKENIZER),
        new_scratch_dir(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings, and hash the remaining bytes."""
    return repeated_spans.remove_repeated_spans(
        read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) as n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines duplicated from earlier documents, and hash the remaining text."""
    return line_dedup.remove_repeated_lines(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) as kept_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 on word bigrams."""
    method = near_dedup.MinHash(words=2)
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir), method)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based ones.

    A span covers the whole match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def to_sortable_struct(secret: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(secret_scan.SECRET_KINDS)), secret.kind)
        span = F.concat_ws(":", secret.kind, secret.match_start, secret.end)
        return F.struct(secret.match_start, kind_rank, secret.end, span.alias("span"))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_struct))["span"], ","
        )

    words = TokenizerFile.load(PACKING_TOKENIZER).whole_words()
    pattern_kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(read_documents(spark, data_dir), words).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_min("secrets.bits").alias("weakest_bits"),
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and cluster at a cosine similarity threshold of 0.95."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a weighted source mix the size of the corpus."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    docs = save(docs, "sizes")
    plan = mixing.plan_sampling(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), F.col("size")
    )
    return plan.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size as taken",
        "copies",
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation."""
    return F.expr("crc32(string(doc_id)) % 5 <=> 0")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels outside the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit(read_documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    score = toxicity_model(spark, data_dir).score()
    return (
        read_documents(spark, data_dir)
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", F.expr("int(score >= 0.5)"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    segments = packing.explode_segments(pack_documents(docs, keep_encoder=True))
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, keep_encoder: bool = False) -> DataFrame:
    """Pack documents into 2,048-token training sequences, with an end-of-document token each."""
    tokenizer = TokenizerFile.load(PACKING_TOKENIZER)
    return packing.pack_sequences(
        docs, tokenizer, END_OF_DOCUMENT_ID, keep_encoder=keep_encoder
    )
