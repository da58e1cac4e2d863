"""Exact deduplication as a stateful stream over a growing directory of Parquet files.

Texts are duplicates if they are identical after removing whitespace; null is treated as empty. The
canonical row of a group is the one with the most code points, with ties broken by smallest id
(nulls last), then by file and position. Fully identical rows are handled like any other duplicate.

    <index>/ledger      one narrow row per ingested document: digest, id, length and locator
    <index>/keepers     the keyed state for each digest: a row count and the canonical row
    <index>/confirmed   rows verified byte for byte against the other rows with the same digest

State is stored in RocksDB and has no watermark, so it never expires. It contains no text. When a
digest repeats, the texts are fetched by locator and compared in full, so a hash collision never
merges two different texts. Subsequent calls verify only the new matches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.columns import WHITESPACE, doc_id, sha256, text_or_empty
from tickerloom.llm.scratch import write_scratch, save, session_settings
from tickerloom.operators.joins import prefilter_by_keys
from tickerloom.sinks.table import Table
from tickerloom.sources.tables import stream_files
from tickerloom.streaming import runner
from tickerloom.workspace import new_scratch_dir

_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_LOCATOR = "struct<file: string, position: bigint>"
_LEDGER = f"doc_id bigint, length int, locator {_LOCATOR}, sha256 binary, digest binary"
_KEEPERS = (
    "digest binary, group_size bigint, "
    f"keeper struct<shortness: int, unnamed: boolean, doc_id: bigint, locator: {_LOCATOR}>"
)


def find_exact_duplicates(
    spark: SparkSession,
    source: str,
    index: str,
    files_per_batch: int | None = None,
    digest_bytes: int = 16,
) -> DataFrame:
    """Ingest new files from `source` into `index` and flag duplicates among all documents so far.

    Returns one row per input row: `doc_id`, `keep_id` (the canonical row's id), `group_size`,
    `kept`, `text_sha256` (the hash of the text without whitespace) and the row's `locator`. State
    is keyed by the first `digest_bytes` of that hash; this setting must not change for an existing
    index. Ingested files must not be moved or deleted. An interrupted run resumes from its
    checkpoint. Texts are hashed and compared in full, so task memory must fit several copies of
    the longest one.
    """
    trigger = runner.TriggerConfig(files_per_batch)
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    documents = spark.read.schema(schema).parquet(source)
    ledger_path = f"{index}/ledger"
    canonical_table = runner.stream_table(
        spark, f"{index}/keepers", _KEEPERS, key=["digest"]
    )

    entries = stream_files(spark, source, "parquet", schema, files_per_batch).select(
        doc_id(),
        F.length(text_or_empty()).alias("length"),
        _row_locator(),
        sha256(_normalized_content()).alias("sha256"),
    )
    entries = entries.withColumn("digest", F.substring("sha256", 1, digest_bytes))
    runner.run(
        entries.writeStream.format("parquet").option("path", f"{ledger_path}/rows"),
        ledger_path,
        trigger,
    )
    with session_settings(spark, _STATE_ON_DISK):
        ledger_stream = stream_files(
            spark, f"{ledger_path}/rows", "parquet", _LEDGER, files_per_batch
        )
        runner.for_each_batch(
            _select_canonical_rows(ledger_stream, "digest"),
            canonical_table.upsert,
            canonical_table.location,
            trigger,
        )

    all_entries = spark.read.schema(_LEDGER).parquet(f"{ledger_path}/rows")
    annotated = all_entries.join(save(canonical_table.read(), "keepers"), "digest")
    confirmed_table = runner.stream_table(
        spark, f"{index}/confirmed", f"locator {_LOCATOR}"
    )
    return _confirm(save(annotated, "judged"), documents, confirmed_table).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        _is_canonical_row().alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "locator",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, first staging it to disk because the stream needs a file source."""
    spark = docs.sparkSession
    # Pack the other columns into a struct so that none can shadow the file metadata column.
    other_columns = docs.drop("text").columns
    packed = docs.select(
        "doc_id",
        "text",
        F.struct(*map(_quote_identifier, other_columns)).alias("others"),
    )
    source = write_scratch(packed, "documents")
    duplicates = find_exact_duplicates(
        spark, source, new_scratch_dir(spark, "copy-index")
    ).filter("not kept")
    return (
        spark.read.parquet(source)
        .select("text", "others", _row_locator())
        .join(duplicates, "locator", "left_anti")
        .select("text", "others.*")
        .select(*map(_quote_identifier, docs.columns))
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _normalized_content() -> Column:
    return F.regexp_replace(text_or_empty(), f"[{WHITESPACE}]", "").alias("content")


def _row_locator() -> Column:
    # Normalize the URI: streaming and batch scans format paths without a host differently.
    file = F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/"))
    position = F.col("_metadata.row_index")
    return F.struct(file.alias("file"), position.alias("position")).alias("locator")


def _is_canonical_row() -> Column:
    return F.col("locator") == F.col("keeper.locator")


def _select_canonical_rows(entries: DataFrame, key: str) -> DataFrame:
    """Return each group's size and canonical row, using partial aggregation before the shuffle."""
    rank = F.expr(
        "struct(-length as shortness, doc_id is null as unnamed, doc_id, locator)"
    )
    return entries.groupBy(key).agg(
        F.count("*").alias("group_size"), F.min(rank).alias("keeper")
    )


def _confirm(
    annotated: DataFrame, documents: DataFrame, confirmed_table: Table
) -> DataFrame:
    """Compare the texts that share a digest, and regroup any hash collisions by content.

    Only one previously confirmed row per digest is fetched, as a representative of the rest.
    """
    new_matches = to_compare = annotated.filter("group_size > 1")
    if confirmed_table.exists():
        confirmed_matches = to_compare.join(
            confirmed_table.read(), "locator", "left_semi"
        )
        new_matches = save(
            to_compare.join(confirmed_table.read(), "locator", "left_anti"), "new-hits"
        )
        representatives = confirmed_matches.groupBy("digest").agg(
            F.min("locator").alias("locator")
        )
        to_compare = representatives.join(
            new_matches.select("digest").distinct(), "digest"
        )
        to_compare = save(
            to_compare.union(new_matches.select(*to_compare.columns)), "wanted-hits"
        )

    digest_stats = (
        _fetch(to_compare, documents)
        .groupBy("digest")
        .agg(F.expr("count(*) as n"), F.expr("min(content) <> max(content) as differs"))
    )
    digest_stats = save(digest_stats, "compared")
    n_fetched, has_collisions = digest_stats.selectExpr(
        "zeroifnull(sum(n))", "any(differs)"
    ).first()
    if n_fetched != to_compare.count():
        raise FileNotFoundError(
            "the index refers to documents that are no longer in the source"
        )
    if not has_collisions:
        confirmed_table.append(new_matches.select("locator"))
        return annotated

    collided_digests = digest_stats.filter("differs").select("digest")
    confirmed_table.append(
        new_matches.join(collided_digests, "digest", "left_anti").select("locator")
    )
    collided_rows = save(
        annotated.join(collided_digests, "digest").drop("group_size", "keeper"),
        "collisions",
    )
    collided_rows = save(_fetch(collided_rows, documents), "collided-texts")
    regrouped = collided_rows.join(
        save(_select_canonical_rows(collided_rows, "content"), "regrouped").hint(
            "merge"
        ),
        "content",
    )
    return annotated.join(collided_digests, "digest", "left_anti").unionByName(
        regrouped.drop("content")
    )


def _fetch(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each entry to its `content` by locator, filtering out other documents at the scan."""
    prefiltered = prefilter_by_keys(
        entries, documents.select("text", _row_locator()), ["locator"]
    )
    return prefiltered.select("locator", _normalized_content()).join(entries, "locator")
