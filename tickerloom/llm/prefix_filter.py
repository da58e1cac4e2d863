"""Prefix filtering for Jaccard similarity joins (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008).

Sort every shingle set by ascending document frequency. Two sets with Jaccard similarity t overlap
in at least t of the larger set and 2t / (1 + t) of the smaller one, and all of that overlap lies at
or after their first common shingle. That shingle is therefore in the probing prefix of both sets
and in the shorter indexing prefix of at least one. Template shingles are frequent and sort last, so
pages that share only a template are filtered out.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.batches import split_batches_by_bytes
from tickerloom.llm.scratch import save
from tickerloom.llm.shingles import shingle_hashes

_SLICE_BYTES = 1 << 20


def extract_prefix_shingles(
    nodes: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each prefix `shingle` of each `node`'s `text`; `leads` marks the indexing prefix.

    Any two nodes that meet the threshold share a returned shingle with `leads` set in at least one.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _SLICE_BYTES):
            shingle_sets = [
                shingle_hashes(text.as_py(), shingle_size).view(np.int64)
                for text in batch["text"]
            ]
            sizes = np.array(list(map(len, shingle_sets)))
            node_cols = {
                "node": batch["node"].to_numpy().repeat(sizes),
                "size": sizes.repeat(sizes),
            }
            yield pa.record_batch(node_cols | {"shingle": np.concatenate(shingle_sets)})

    node_shingles = nodes.select("node", "text").mapInArrow(
        explode_shingles, "node long, size long, shingle long"
    )
    shared_shingles = save(
        node_shingles.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    numerator = threshold.numerator
    denominator = threshold.denominator

    def can_meet_threshold(other_size_col: str) -> Column:
        return F.expr(
            f"from_here_on * {denominator + numerator} >= (size + {other_size_col}) * {numerator}"
        )

    prefixes = (
        node_shingles.join(shared_shingles, "shingle")
        .withColumn("from_here_on", F.row_number().over(by_frequency_desc).cast("long"))
        .filter(f"from_here_on * {denominator} >= size * {numerator}")
    )
    prefixes = save(
        prefixes.withColumn("leads", can_meet_threshold("size")), "prefixes"
    )
    indexed_shingles = (
        prefixes.filter("leads")
        .groupBy("shingle")
        .agg(F.expr("min(size) as smallest_leader"))
    )
    filtered_prefixes = prefixes.join(save(indexed_shingles, "led"), "shingle").filter(
        can_meet_threshold("smallest_leader")
    )
    return filtered_prefixes.select("node", "shingle", "leads")
