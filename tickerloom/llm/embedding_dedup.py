"""Near-duplicate embedding detection with cross-polytope LSH and exact candidate verification.

Identical vectors are collapsed into one node, and buckets store only ids. In each hash table, a
node owns one bucket (its primary bucket) and probes a few more. A pair is a candidate when the
lower-ranked node probes a bucket that the higher-ranked node owns. Each candidate is verified in
one of two ways and counted once:

    Small buckets (few owners) emit an id pair for each probing node and owner. These pairs are
    deduplicated across tables before the vectors are joined in.

    Hot buckets are verified in tiles of bounded size, which emit each node's link count and a
    spanning forest instead of the pairs themselves. A pair is counted there only if it collides in
    no small bucket, and then only in the first table where it collides.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import rebatch_by_group
from tickerloom.llm.components import find_local_components, assign_components
from tickerloom.llm.cross_polytope import CrossPolytopeLSH
from tickerloom.llm.scratch import save

# Each table has 2 ** 8 times as many buckets as vectors, so random collisions are rare at any scale.
_SPARE_BITS = 8
_VECTOR_BATCH_SIZE = 1024
# A node's probe rows are several times larger than its vector, so join in passes to limit disk use.
_SWEEPS = 2
_RANK_EXPR = "struct(first_id, xxhash64(embedding) as tie) as rank"
_VERIFIED_SCHEMA = "node long, first_id long, links long, label long"
_VALID_VECTOR_FILTER = (
    "vec_id is not null and exists(embedding, x -> x <> 0) "
    "and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-3,
    probes: int = 6,
    tile_rows: int = 256,
    few_owners: int = 8,
) -> DataFrame:
    """Return `vec_id`, `n_links` to other rows, `component_id` and a `kept` flag for each row.

    Two rows are linked if the cosine similarity of their `embedding`, in double precision, is at
    least `threshold`. A pair exactly at the threshold is missed with probability about `miss_rate`,
    and more similar pairs far less often. `component_id` is the smallest id in the connected
    component, and that vector is kept. `tile_rows` and `few_owners` only affect how the work is
    partitioned, not the result.

    Rows with a null id are never linked, nor are vectors that are null, empty, all zeros or contain
    a null or non-finite element. Vectors of different lengths are never linked to each other.
    Duplicate rows are linked to each other, and rows with the same id share a component.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    rows = vectors.selectExpr("bigint(vec_id) as vec_id", "embedding")
    distinct_vectors = (
        rows.filter(_VALID_VECTOR_FILTER)
        .groupBy("embedding")
        .agg(F.expr("min(vec_id) as first_id"), F.expr("count(*) as copies"))
    )
    nodes = save(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    n_nodes, dimension = nodes.selectExpr(
        "count(*)", "zeroifnull(max(size(embedding)))"
    ).first()
    bits = n_nodes.bit_length() + _SPARE_BITS
    hasher = CrossPolytopeLSH.tuned(dimension, bits, probes, threshold, miss_rate)

    hashed = save(_hash_nodes(nodes, hasher), "hashed")
    candidates = _find_candidates(hashed, hasher, few_owners)
    tiles = _build_tiles(
        candidates.filter("owner is null"), nodes, hashed, hasher, tile_rows
    )
    verify = partial(_verify_tiles, hasher=hasher, threshold=threshold)
    tile_links = save(tiles.mapInArrow(verify, _VERIFIED_SCHEMA), "tile-links")
    verified = tile_links.union(
        save(_verify_pairs(candidates, nodes, hasher, threshold), "pair-links")
    )

    degrees = verified.groupBy("node").agg(F.expr("sum(links) as links"))
    link_counts = (
        _attach_nodes(rows, nodes)
        .join(degrees, "node", "left")
        .selectExpr(
            "vec_id",
            "first_id",
            "zeroifnull(copies - 1) + zeroifnull(links) as n_links",
        )
    )
    link_counts = save(link_counts, "counted")
    edges = verified.select("first_id", "label").union(
        link_counts.select("vec_id", "first_id")
    )
    return assign_components(link_counts.drop("first_id"), edges, "vec_id")


def _attach_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each row's id to its node, if any. Nodes without duplicates are used directly as rows."""
    masked_rows = rows.withColumn(
        "embedding", F.expr("if(vec_id is null, null, embedding)")
    )
    return (
        masked_rows.join(nodes.filter("copies > 1"), "embedding", "left")
        .filter(f"node is not null or ({_VALID_VECTOR_FILTER}) is not true")
        .unionByName(nodes.filter("copies = 1").withColumn("vec_id", F.col("first_id")))
        .drop("embedding")
    )


def _to_padded_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Return the vectors as zero-padded rows, each scaled by a power of two to avoid overflow."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(embeddings), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = embeddings.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _hash_nodes(nodes: DataFrame, hasher: CrossPolytopeLSH) -> DataFrame:
    @F.arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        starts = range(0, len(embeddings), _VECTOR_BATCH_SIZE)
        chunks = (embeddings.slice(start, _VECTOR_BATCH_SIZE) for start in starts)
        codes = np.concatenate(
            [
                hasher.buckets(_to_padded_matrix(chunk, hasher.dimension))
                for chunk in chunks
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * codes[0].size, codes.ravel()
        )

    return nodes.select(
        "node", "first_id", compute_buckets("embedding").alias("buckets")
    )


def _find_candidates(
    hashed: DataFrame, hasher: CrossPolytopeLSH, few_owners: int
) -> DataFrame:
    """Pair each `node` with each later `owner` of a bucket it probes, or with the `bucket` if hot."""
    probes = hashed.selectExpr(
        "node", "first_id", "posexplode(buckets) as (visit, bucket)"
    )
    probes = probes.withColumn(
        "sweep", F.expr(f"(visit div {hasher.probes}) % {_SWEEPS}")
    )
    owners = probes.filter(f"visit % {hasher.probes} = 0").selectExpr(
        "bucket", "sweep", "node as owner", "first_id as owner_id"
    )
    hot_buckets = (
        owners.groupBy("bucket", "sweep").count().filter(f"count > {few_owners}")
    )
    hot_buckets = save(hot_buckets.drop("count"), "crowded-buckets")
    small_buckets = owners.join(hot_buckets, "bucket", "left_anti")
    bucket_index = save(
        small_buckets.unionByName(hot_buckets, allowMissingColumns=True),
        "owned-buckets",
    )

    def find_sweep_candidates(sweep: int) -> DataFrame:
        in_sweep = F.col("sweep") == sweep
        candidates = (
            probes.filter(in_sweep)
            .join(bucket_index.filter(in_sweep).hint("merge"), "bucket")
            .filter("owner is null or (first_id <= owner_id and node <> owner)")
            .selectExpr("node", "owner", "if(owner is null, bucket, null) as bucket")
        )
        return save(candidates, "meetings")

    return reduce(DataFrame.union, map(find_sweep_candidates, range(_SWEEPS)))


def _verify_pairs(
    candidates: DataFrame, nodes: DataFrame, hasher: CrossPolytopeLSH, threshold: float
) -> DataFrame:
    """Verify small-bucket pairs, returning a row per link endpoint in the `_verify_tiles` schema."""

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        left, right = (
            _to_padded_matrix(side, hasher.dimension) for side in (left, right)
        )
        norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        return pa.array((left * right).sum(axis=1) / norms >= threshold)

    pairs = candidates.filter("owner is not null").select("node", "owner").distinct()
    endpoints = nodes.selectExpr(
        "node", f"struct({_RANK_EXPR}, first_id, copies, embedding)"
    )
    stack_args = (
        "node, one.first_id, other.copies, one.first_id, "
        "owner, other.first_id, one.copies, one.first_id"
    )
    return (
        save(pairs, "candidate-pairs")
        .join(endpoints.toDF("node", "one"), "node")
        .join(endpoints.toDF("owner", "other"), "owner")
        .filter("one.rank < other.rank and size(one.embedding) = size(other.embedding)")
        .filter(is_similar("one.embedding", "other.embedding"))
        .selectExpr(f"stack(2, {stack_args}) as (node, first_id, links, label)")
    )


def _build_tiles(
    probes: DataFrame,
    nodes: DataFrame,
    hashed: DataFrame,
    hasher: CrossPolytopeLSH,
    tile_rows: int,
) -> DataFrame:
    """Salt each hot bucket's `probes` into sub-buckets (lanes) and build a tile per lane pair."""
    lane_counts = probes.groupBy("bucket").agg(
        F.expr(f"ceil(count(*) / {tile_rows}) as lanes")
    )
    buckets_by_node = (
        probes.join(save(lane_counts, "lanes"), "bucket")
        .groupBy("node")
        .agg(F.expr("collect_list(struct(bucket, lanes)) as tour"))
    )
    primary_buckets = f"filter(buckets, (code, visit) -> visit % {hasher.probes} = 0)"
    is_hot = F.expr(
        f"transform({primary_buckets}, own -> array_contains(tour.bucket, own))"
    )
    return (
        buckets_by_node.join(nodes, "node")
        .join(hashed.drop("first_id"), "node")
        .withColumn("crowded", is_hot)
        .selectExpr("*", "inline(tour)")
        .withColumn("lane", F.expr("pmod(xxhash64(node), lanes)"))
        .withColumn("facing", F.expr("explode(sequence(0L, lanes - 1))"))
        .selectExpr(
            "xxhash64(bucket, size(embedding), sort_array(array(lane, facing))) as tile",
            "tinyint(sign(lane - facing)) as side",
            "array_position(buckets, bucket) - 1 as visit",
            *(
                _RANK_EXPR,
                "node",
                "first_id",
                "copies",
                "embedding",
                "buckets",
                "crowded",
            ),
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "rank")
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], hasher: CrossPolytopeLSH, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node's count of linked rows (`links`) and component `label` per tile."""
    for batch, bounds in rebatch_by_group(batches, ["tile"]):
        vectors = _to_padded_matrix(batch["embedding"], hasher.dimension)
        buckets = (
            batch["buckets"].flatten().to_numpy().reshape(len(batch), hasher.tables, -1)
        )
        is_hot = (
            batch["crowded"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        sides, probe_indices, copies = (
            batch[name].to_numpy() for name in ("side", "visit", "copies")
        )
        link_counts = np.zeros(len(batch), np.int64)
        labels = np.arange(len(batch))
        for tile in map(slice, bounds[:-1], bounds[1:]):
            tile_columns = (
                column[tile]
                for column in (vectors, buckets, is_hot, sides, probe_indices)
            )
            left, right = _find_tile_links(*tile_columns, threshold)
            if len(left):
                np.add.at(link_counts[tile], left, copies[tile][right])
                np.add.at(link_counts[tile], right, copies[tile][left])
                labels[tile] = tile.start + find_local_components(
                    tile.stop - tile.start, left, right
                )
        id_columns = {name: batch[name] for name in ("node", "first_id")}
        result = pa.record_batch(
            id_columns | {"links": link_counts, "label": batch["first_id"].take(labels)}
        )
        yield result.filter(link_counts > 0)


def _find_tile_links(
    vectors: np.ndarray,
    buckets: np.ndarray,
    is_hot: np.ndarray,
    sides: np.ndarray,
    probe_indices: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the linked pairs in this tile, excluding those counted elsewhere."""
    tables, probes = np.divmod(probe_indices, buckets.shape[2])
    owners = np.flatnonzero(probes == 0)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    cosines = vectors @ vectors[owners].T / np.outer(norms, norms[owners])
    left, right = np.nonzero(cosines >= threshold)
    right = owners[right]
    belongs_to_tile = (left < right) & (sides[left] == -sides[right])
    left = left[belongs_to_tile]
    right = right[belongs_to_tile]
    takes_precedence = ~is_hot | (np.arange(is_hot.shape[1]) < tables[0])
    for table in np.flatnonzero(takes_precedence[owners].any(axis=0)):
        if not len(left):
            break
        collides = (buckets[left, table] == buckets[right, table, :1]).any(axis=1)
        is_new = ~(collides & takes_precedence[right, table])
        left, right = left[is_new], right[is_new]
    return left, right
