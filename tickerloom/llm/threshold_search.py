"""Exact maximum inner product search using the threshold algorithm (Fagin, Lotem and Naor,
"Optimal Aggregation Algorithms for Middleware", 2001).

Candidates are hash-partitioned into shards of bounded size, each with one sorted list per
dimension. A query scans each list in descending order where its component is positive and ascending
order where it is negative, computing the full score of every row it sees. No unseen row can score
above the threshold, which is the query's inner product with the last entries read. The search of a
score window therefore stops once the threshold is below the window's lower bound, or strictly below
its kth best score, which also rules out ties.

Early termination depends on the data. With few dimensions, or a few dominant ones, a query scans
only a small part of a shard. With many equally weighted dimensions, it scores nearly every row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.scratch import write_scratch
from tickerloom.llm.vectors import to_matrix
from tickerloom.operators.picks import top_n_per_key

_HIT_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "window", "id", "score"], pa.int64())
)
# The threshold is first checked at this list depth, then each time the depth doubles.
_INITIAL_DEPTH = 8


class Hits(NamedTuple):
    """Row indices within a shard and their scores, highest score first."""

    rows: np.ndarray
    scores: np.ndarray


class SortedLists:
    """An index over an integer matrix, with one list of rows per dimension, sorted by value."""

    def __init__(self, vectors: np.ndarray, tags: np.ndarray) -> None:
        self._vectors, self._tags = vectors, tags
        self._lists = np.argsort(np.ascontiguousarray(vectors.T), axis=1).astype(
            np.int32
        )
        self.n_scored = 0

    def search(
        self, query: np.ndarray, excluded_tag: int, windows: np.ndarray, k: int
    ) -> list[Hits]:
        """Return the top `k` rows in each (min, max) score window, skipping `excluded_tag`.

        Ties are broken by the lower row index.
        """
        top_hits = [Hits(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
        # A window's minimum qualifying score starts at its lower bound, then tracks its kth score.
        min_scores = windows[:, 0].copy()
        max_scores = windows[:, 1]
        active_windows = np.arange(len(windows))
        for new_rows, threshold in self._sorted_access(query):
            new_rows = new_rows[self._tags[new_rows] != excluded_tag]
            scores = np.einsum("rd,d->r", self._vectors[new_rows], query)
            self.n_scored += len(new_rows)
            for window in active_windows:
                in_range = (scores >= min_scores[window]) & (
                    scores <= max_scores[window]
                )
                if in_range.any():
                    top_hits[window] = _merge_top_k(
                        top_hits[window], Hits(new_rows[in_range], scores[in_range]), k
                    )
                    if len(top_hits[window].rows) == k:
                        min_scores[window] = top_hits[window].scores[-1]
            active_windows = active_windows[threshold >= min_scores[active_windows]]
            if not len(active_windows):
                break
        return top_hits

    def _sorted_access(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Scan the lists in chunks, yielding the newly seen rows and the threshold after each."""
        n_rows = len(self._vectors)
        start = 0
        stop = _INITIAL_DEPTH
        positive_dims = np.flatnonzero(query > 0)
        negative_dims = np.flatnonzero(query < 0)
        nonzero_dims = np.concatenate([positive_dims, negative_dims])
        if not len(nonzero_dims):
            yield np.arange(n_rows), 0
            return
        is_seen = np.zeros(n_rows, bool)
        while not is_seen.all():
            descending_chunk = self._lists[:, ::-1][positive_dims, start:stop]
            chunk = np.concatenate(
                [descending_chunk, self._lists[negative_dims, start:stop]]
            )
            was_seen = is_seen.copy()
            is_seen[chunk] = True
            threshold = self._vectors[chunk[:, -1], nonzero_dims] @ query[nonzero_dims]
            yield np.flatnonzero(is_seen > was_seen), int(threshold)
            start, stop = stop, 2 * stop


def _merge_top_k(current_hits: Hits, new_hits: Hits, k: int) -> Hits:
    rows, scores = map(np.concatenate, zip(current_hits, new_hits))
    order = np.lexsort([rows, -scores])[:k]
    return Hits(rows[order], scores[order])


@dataclass(frozen=True)
class ThresholdSearch:
    """Top-k search over `n_rows` vectors of up to `width` entries, with magnitudes up to `peak`.

    Each task holds one shard of about `shard_entries` values and one block of about `block_queries`
    queries. Blocks run sequentially and persist only their top hits, so disk usage stays
    proportional to the candidate set. Neither size affects the result.
    """

    n_rows: int
    width: int
    peak: int
    shard_entries: int = 1 << 22
    block_queries: int = 8192

    def __post_init__(self) -> None:
        if self._score_bound >= 2**63:
            raise OverflowError(
                f"inner products of entries up to {self.peak} need over 64 bits"
            )

    @property
    def _score_bound(self) -> int:
        return self.width * self.peak**2

    def best(self, candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Return `id`, `score` and `place` for the top `k` candidates per `query_id` and `window`.

        Both inputs need a unique `id`, a `vector`, a `scope` and a `tag`, and are scanned once per
        block. A query is compared with candidates that have the same scope and a different tag. Its
        `windows` are (min, max) score pairs, indexed from 0. Ties are broken by the smaller id.
        """
        spark = candidates.sparkSession
        min_shards = math.ceil(self.n_rows * self.width / self.shard_entries)
        n_shards = max(min_shards, spark.sparkContext.defaultParallelism)
        n_blocks = max(1, math.ceil(queries.count() / self.block_queries))
        width = self.width
        dtype = np.int32 if self._score_bound < 2**31 else np.int64

        def search_tile(tile_candidates: pa.Table, tile_queries: pa.Table) -> pa.Table:
            # Do not capture `self`: its class references table-writing code that cannot be pickled.
            return _search_tile(tile_candidates, tile_queries, k, width, dtype)

        def group_by_shard(df: DataFrame, shard_expr: str) -> GroupedData:
            # Force one task per shard, or Spark would underestimate the work and coalesce them.
            sharded_df = df.toDF(*df.columns).withColumn("shard", F.expr(shard_expr))
            return sharded_df.repartitionById(n_shards, "shard").groupBy("shard")

        def search_block(block: int) -> DataFrame:
            query_block = queries.where(f"pmod(xxhash64(id), {n_blocks}) = {block}")
            tiles = group_by_shard(
                candidates, f"int(pmod(xxhash64(id), {n_shards}))"
            ).cogroup(
                group_by_shard(query_block, f"explode(sequence(0, {n_shards - 1}))")
            )
            hits = tiles.applyInArrow(search_tile, from_arrow_schema(_HIT_SCHEMA))
            return top_n_per_key(
                hits, ["query_id", "window"], [F.desc("score"), "id"], k
            )

        return spark.read.parquet(
            *(write_scratch(search_block(n), "hits") for n in range(n_blocks))
        )


def _search_tile(
    candidates: pa.Table, queries: pa.Table, k: int, width: int, dtype: type
) -> pa.Table:
    candidates = candidates.sort_by([("scope", "ascending"), ("id", "ascending")])
    vectors = to_matrix(candidates["vector"], width).astype(dtype)
    scopes, tags, ids = (candidates[name].to_numpy() for name in ("scope", "tag", "id"))
    index_by_scope = {}
    hits = [np.empty((0, len(_HIT_SCHEMA)), np.int64)]
    query_vectors = to_matrix(queries["vector"], width).astype(dtype)
    for query, vector in zip(queries.drop_columns("vector").to_pylist(), query_vectors):
        scope = query["scope"]
        scope_slice = slice(
            scopes.searchsorted(scope), scopes.searchsorted(scope, "right")
        )
        if scope not in index_by_scope:
            index_by_scope[scope] = SortedLists(vectors[scope_slice], tags[scope_slice])
        windows = np.array(query["windows"], np.int64).reshape(-1, 2)
        for window, window_hits in enumerate(
            index_by_scope[scope].search(vector, query["tag"], windows, k)
        ):
            columns = (
                query["id"],
                window,
                ids[scope_slice][window_hits.rows],
                window_hits.scores,
            )
            hits.append(np.column_stack(np.broadcast_arrays(*columns)))
    return pa.table(list(np.concatenate(hits).T), schema=_HIT_SCHEMA)
