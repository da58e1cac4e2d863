"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, exact duplicates and near-duplicates, in that order, then resamples the rest
to the target source weights and packs them. Each stage writes Parquet for the next one to read, so
losing an executor recomputes at most part of one stage. Edge-case rows are handled as documented by
each stage's underlying operator. Every stage except the last preserves its input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from tickerloom.llm.columns import word_count
from tickerloom.llm.scratch import run_stages


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on `sf_dir`'s labels. Keep null and empty texts."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, including null and blank texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, using a similarity threshold of 0.8 on five-word shingles.

    Keeps the smallest id in each cluster, and all rows that contain no words.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its id. Documents with no words appear once.

    All documents from a source share one sampling rate, which avoids length bias.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.apply_sampling_plan(
        mixing.plan_sampling(docs, weights, word_count(), per_token=True)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the segments with their ids.

    Each copy of a document is packed independently.
    """
    return packing.explode_segments(queries.pack_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, freeing scratch space after each."""
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(queries.read_documents(spark, sf_dir), stages)
