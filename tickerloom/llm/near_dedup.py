"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Identical texts are deduplicated into one node. Nodes whose signatures match in a band share a
bucket, and any two nodes in a bucket are either compared on their full shingle sets or already
connected through other verified edges. Candidate pairs are never materialized. They are compared in
tiles of bounded size, and each tile emits only a spanning forest of its verified edges:

1. Each node joins the candidate group (`family`) of the smallest node it shares a bucket with. A
   group is partitioned into tiles, with a few anchor nodes replicated to every tile to connect
   them. This connects a cluster of near-duplicates of any size in linear time.
2. A bucket is unresolved if its nodes are not all connected and were not all in one tile. Its nodes
   outside the largest connected component are then compared with all others, in a grid of tiles.
3. A grid with multiple rows is quadratic in the bucket size, as happens for pages that share a
   template. Such a bucket is split by `prefix_filter`, which loses no edges, whenever the grids of
   its sub-buckets are cheaper. Buckets with identical members are compared only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.columns import doc_id, sha256, text_bytes
from tickerloom.llm.components import find_local_components, assign_components
from tickerloom.llm.prefix_filter import extract_prefix_shingles
from tickerloom.llm.scratch import save
from tickerloom.llm.shingles import (
    CirculantMinHash,
    compute_pairwise_overlaps,
    shingle_hashes,
)

_SIGNED = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_bytes": pa.int64(),
        "n_shingles": pa.int64(),
        "signature": pa.binary(),
    }
)
# Approximate number of anchor nodes replicated to all of a group's tiles, besides its smallest id.
_TIES = 8
_IS_CROWDED = "n_rows > 1"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings for matching documents on shingles of `words` words.

    Documents match if their Jaccard similarity is at least `threshold`. Enough bands of `band_rows`
    coordinates are used that a pair exactly at the threshold shares no bucket with probability at
    most `miss_rate`. Each side of a tile holds about `tile_bytes` of text or `tile_rows` documents,
    whichever is less; these two settings never affect the result.
    """

    words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6
    tile_bytes: int = 1 << 20
    tile_rows: int = 500
    seed: int = 0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def bands(self) -> int:
        """The number of bands required to achieve `miss_rate`."""
        band_miss_rate = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, parsed from its decimal representation."""
        return Fraction(str(self.threshold))

    def lanes(self, weight: Column) -> Column:
        """Return the number of tile-sized partitions needed for nodes of this total weight."""
        return F.ceil(weight / self.tile_bytes)

    def weight(self) -> Column:
        """Return a node's size in bytes, clamped to the per-tile row and byte limits."""
        min_weight = math.ceil(self.tile_bytes / self.tile_rows)
        return F.least(F.greatest("n_bytes", F.lit(min_weight)), F.lit(self.tile_bytes))


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    `component_id` is the smallest id in the connected component, and the document with that id is
    kept. Rows with a null id, null text or no words match nothing. Rows with the same id are
    treated as one document with the edges of all their texts. Texts are compared in full regardless
    of length, using about 100 bytes per word in the tasks that process them.
    """
    texts = docs.select(doc_id(), sha256(text_bytes()).alias("digest"), text_bytes())
    signatures = save(_compute_signatures(texts, method), "signatures")
    eligible_docs = signatures.where("n_shingles > 0 and doc_id is not null")
    distinct_texts = eligible_docs.groupBy(
        "digest", "n_bytes", "n_shingles", "signature"
    ).agg(F.expr("min(doc_id) as first_id"))
    nodes = distinct_texts.withColumn("node", F.monotonically_increasing_id())
    nodes = save(nodes.withColumn("weight", method.weight()), "nodes")

    bucket_members = save(_find_colliding_buckets(nodes, method), "buckets")
    candidate_groups = bucket_members.groupBy("node").agg(
        F.expr("min(first_node) as family")
    )
    candidates = save(
        candidate_groups.join(nodes.drop("signature"), "node"), "candidates"
    )
    candidate_texts = (
        texts.groupBy("digest")
        .agg(F.first("text").alias("text"))
        .join(candidates, "digest")
    )
    candidates = save(candidate_texts.drop("digest"), "candidate-texts")

    group_edges = save(
        _confirm(_build_candidate_group_tiles(candidates, method), method),
        "family-links",
    )
    bucket_tiles = save(
        _build_unresolved_bucket_tiles(bucket_members, group_edges, candidates, method),
        "grid",
    )
    bucket_edges = _confirm(bucket_tiles.join(candidates, "node"), method)

    exact_match_edges = eligible_docs.join(nodes, "digest").select("doc_id", "first_id")
    edges = (
        group_edges.union(bucket_edges)
        .select("first_id", "label")
        .union(exact_match_edges)
    )
    return assign_components(signatures.select("doc_id", "n_shingles"), edges, "doc_id")


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Remove near-duplicates from `docs`, keeping the smallest id in each component."""
    duplicate_ids = (
        find_near_duplicates(docs, method).where("not kept").select("doc_id")
    )
    duplicate_ids = save(duplicate_ids, "near-copies")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signatures(texts: DataFrame, method: MinHash) -> DataFrame:
    """Compute MinHash signatures, keeping each coordinate's low byte, which preserves matches."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(method.bands * method.band_rows, method.seed)
        for batch in batches:
            shingle_counts, signatures = [], []
            for text in batch["text"]:
                hashes = shingle_hashes(text.as_py(), method.words)
                shingle_counts.append(len(hashes))
                minima = hasher.minima(hashes) if len(hashes) else hashes
                signatures.append(minima.astype(np.uint8).tobytes())
            metadata_cols = (
                batch["doc_id"],
                batch["digest"],
                pc.binary_length(batch["text"]),
            )
            yield pa.record_batch([*metadata_cols, shingle_counts, signatures], _SIGNED)

    return texts.mapInArrow(hash_batches, from_arrow_schema(_SIGNED))


def _find_colliding_buckets(nodes: DataFrame, method: MinHash) -> DataFrame:
    """Return each `node` of each multi-node LSH `bucket`, with that bucket's `first_node`."""
    band_rows = method.band_rows
    node_buckets = nodes.withColumn(
        "band", F.explode(F.lit(list(range(method.bands))))
    ).selectExpr(
        f"xxhash64(band, substring(signature, 1 + band * {band_rows}, {band_rows})) as bucket",
        "node",
    )
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.expr("min(node) as first_node"), F.expr("count(*) as n")
    )
    return node_buckets.join(
        save(bucket_stats.where("n > 1").drop("n"), "shared-buckets"), "bucket"
    )


def _build_candidate_group_tiles(candidates: DataFrame, method: MinHash) -> DataFrame:
    group_stats = candidates.groupBy("family").agg(
        F.expr("count(*) as n"),
        F.expr("min(first_id) as eldest"),
        method.lanes(F.sum("weight")).alias("lanes"),
    )
    is_anchor = F.expr(f"first_id = eldest or pmod(xxhash64(first_id, n), n) < {_TIES}")
    salts = F.when(is_anchor, _all_salts("lanes")).otherwise(
        F.array(_node_salt("lanes"))
    )
    return candidates.join(save(group_stats, "families"), "family").select(
        "node",
        "first_id",
        "weight",
        "text",
        F.explode(F.transform(salts, lambda salt: F.xxhash64("family", salt))).alias(
            "tile"
        ),
        is_anchor.alias("leads"),
        F.lit(True).alias("in_rows"),
        F.lit(True).alias("in_columns"),
    )


def _build_unresolved_bucket_tiles(
    bucket_members: DataFrame,
    verified_edges: DataFrame,
    candidates: DataFrame,
    method: MinHash,
) -> DataFrame:
    """Build the tiles for each unresolved bucket, or for its sub-buckets if those are cheaper."""
    labels = verified_edges.groupBy("node", "weight").agg(
        F.expr("min(label) as label"), F.expr("min(tile) as tile")
    )
    unsplit_members = bucket_members.selectExpr(
        "node", "bucket", "bucket as whole", "true as leads"
    )
    labelled_members = save(unsplit_members.join(labels, "node"), "labelled-buckets")
    grids = save(_plan_unresolved_grids(labelled_members, method), "open-buckets")
    if not grids.where(_IS_CROWDED).isEmpty():
        labelled_members, grids = _split_oversized_buckets(
            labelled_members, grids, candidates, method
        )
    distinct_grids = grids.dropDuplicates(["members"]).drop("whole", "members", "cost")
    return _assign_grid_tiles(labelled_members, save(distinct_grids, "grids"))


def _split_oversized_buckets(
    labelled_members: DataFrame,
    grids: DataFrame,
    candidates: DataFrame,
    method: MinHash,
) -> tuple[DataFrame, DataFrame]:
    """Split buckets by prefix shingle where that is cheaper; return the updated members and grids.

    Nodes of oversized buckets also collide in many small buckets, so those are considered too.
    """
    hot_nodes = (
        labelled_members.join(grids.where(_IS_CROWDED), "bucket", "left_semi")
        .select("node")
        .distinct()
    )
    hot_nodes = save(hot_nodes, "crowd")
    ineligible_buckets = (
        labelled_members.join(hot_nodes, "node", "left_anti")
        .select("bucket")
        .distinct()
    )
    eligible_buckets = save(
        grids.join(ineligible_buckets, "bucket", "left_anti").select("whole", "cost"),
        "tried-buckets",
    )

    prefixes = extract_prefix_shingles(
        candidates.join(hot_nodes, "node"), method.words, method.exact_threshold
    )
    sub_buckets = (
        labelled_members.join(eligible_buckets, "whole", "left_semi")
        .drop("leads")
        .join(prefixes, "node")
    )
    sub_buckets = sub_buckets.withColumn("bucket", F.xxhash64("whole", "shingle")).drop(
        "shingle"
    )
    sub_buckets = save(sub_buckets, "bucket-parts")
    sub_grids = save(_plan_unresolved_grids(sub_buckets, method), "open-parts")

    split_costs = sub_grids.groupBy("whole").agg(F.expr("sum(cost) as cost_of_parts"))
    split_buckets = eligible_buckets.join(split_costs, "whole", "left").where(
        "zeroifnull(cost_of_parts) < cost"
    )
    split_buckets = save(split_buckets.select("whole"), "cut-buckets")
    unsplit_grids = grids.join(split_buckets, "whole", "left_anti")
    return labelled_members.unionByName(sub_buckets), unsplit_grids.unionByName(
        sub_grids.join(split_buckets, "whole")
    )


def _plan_unresolved_grids(labelled_members: DataFrame, method: MinHash) -> DataFrame:
    """Compute the shape and `cost` of each unresolved bucket's grid.

    The grid's columns hold all of the bucket's nodes. Any undiscovered edge has an endpoint outside
    the largest connected component and an endpoint with `leads` set, so the rows hold whichever of
    those two node sets has the lower total weight.
    """
    components = labelled_members.groupBy("whole", "bucket", "label").agg(
        F.expr("sum(weight) as weight"),
        F.expr("sum(if(leads, weight, 0)) as leading"),
        F.expr("min(tile) as low"),
        F.expr("max(tile) as high"),
        F.expr("min(node) as node"),
        F.expr("bit_xor(xxhash64(node, leads)) as members"),
    )
    non_largest_weight = F.sum("weight") - F.max("weight")
    leader_weight = F.sum("leading")
    row_weight = F.least(non_largest_weight, leader_weight)
    column_weight = F.sum("weight")
    n_rows = method.lanes(row_weight)
    n_columns = method.lanes(column_weight)
    return (
        components.groupBy("whole", "bucket")
        .agg(
            F.expr("max(struct(weight, label)).label as largest"),
            (leader_weight < non_largest_weight).alias("by_leaders"),
            n_rows.alias("n_rows"),
            n_columns.alias("n_columns"),
            (1.0 * row_weight * n_columns + 1.0 * column_weight * n_rows).alias("cost"),
            F.expr("struct(min(node), bit_xor(members)) as members"),
            F.expr("min(low) <> max(high) as was_split"),
        )
        .where("n_rows > 0 and was_split")
        .dropDuplicates(["whole", "members"])
    )


def _assign_grid_tiles(labelled_members: DataFrame, grids: DataFrame) -> DataFrame:
    row = F.when(
        F.expr("if(by_leaders, leads, label <> largest)"), _node_salt("n_rows")
    )
    column = _node_salt("n_columns")
    row_tiles = F.transform(
        _all_salts("n_columns"), lambda salt: F.xxhash64("bucket", row, salt)
    )
    column_tiles = F.transform(
        _all_salts("n_rows"), lambda salt: F.xxhash64("bucket", salt, column)
    )
    return (
        labelled_members.join(grids, "bucket")
        .select(
            "node",
            F.when(row.isNotNull(), row_tiles).otherwise(F.array()).alias("along_row"),
            column_tiles.alias("along_column"),
        )
        .withColumn("tile", F.explode(F.array_union("along_row", "along_column")))
        .selectExpr(
            "node",
            "tile",
            "false as leads",
            "array_contains(along_row, tile) as in_rows",
            "array_contains(along_column, tile) as in_columns",
        )
    )


def _node_salt(n_salts_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), n_salts_col)


def _all_salts(n_salts_col: str) -> Column:
    return F.expr(f"sequence(0L, {n_salts_col} - 1)")


def _confirm(tiles: DataFrame, method: MinHash) -> DataFrame:
    """Compare each tile's rows and columns by exact Jaccard, and `label` nodes by component.

    Nodes connected within a tile get the same label: the id of one of them, preferring a node with
    `leads` set.
    """
    threshold = method.exact_threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending"), ("first_id", "ascending")])
        rows, columns = (
            np.flatnonzero(tile[side]) for side in ("in_rows", "in_columns")
        )
        intersections, unions = compute_pairwise_overlaps(
            tile["text"].to_pylist(), method.words, rows, columns
        )
        row_matches, column_matches = np.nonzero(
            intersections * threshold.denominator >= unions * threshold.numerator
        )
        labels = tile["first_id"].take(
            find_local_components(len(tile), rows[row_matches], columns[column_matches])
        )
        return tile.select(["tile", "node", "first_id", "weight"]).append_column(
            "label", labels
        )

    return (
        tiles.select(
            "tile",
            "node",
            "first_id",
            "weight",
            "leads",
            "in_rows",
            "in_columns",
            "text",
        )
        .groupBy("tile")
        .applyInArrow(
            verify_tile, "tile long, node long, first_id long, weight long, label long"
        )
    )
