"""Connected components, computed on an edge DataFrame or locally within one tile."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.scratch import save


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `root` (smallest reachable id) of every non-root `node`.

    `edges` has two id columns; edges with a null endpoint are ignored. In each iteration, every node
    hooks onto its smallest neighbour if that has a lower id, and edges are relabelled with the roots
    of the resulting trees. A tree that does not merge in one iteration merges in the next, so the
    iteration count is logarithmic. Adjacency lists are never collected, so high-degree nodes need
    no extra memory.
    """
    edges = _save_unresolved_links(edges.toDF("one", "other"))
    roots = edges.toDF("node", "root").limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(F.expr("one as node")).agg(F.expr("min(other) as root"))
        roots = _compress_paths(save(roots.unionByName(parents), "hooks"))
        edges = _save_unresolved_links(
            _replace_with_root(_replace_with_root(edges, roots, "one"), roots, "other")
        )
    return roots


def assign_components(df: DataFrame, edges: DataFrame, id_col: str) -> DataFrame:
    """Add the `component_id` of `id_col`, and a `kept` flag marking each component's root."""
    roots = connected_components(edges).toDF(id_col, "component_id")
    return (
        df.join(roots, id_col, "left")
        .withColumn("component_id", F.coalesce("component_id", id_col))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def _save_unresolved_links(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("one <> other").selectExpr(
        "greatest(one, other) as one", "least(one, other) as other"
    )
    return save(ordered, "links")


def _replace_with_root(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    joined = df.join(roots.toDF(column, "above"), column, "left")
    return joined.withColumn(column, F.coalesce("above", column)).select(*df.columns)


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node directly at its root by pointer jumping; each join halves the tree depth."""
    while True:
        updated = _replace_with_root(
            forest.withColumn("before", F.col("root")), forest, "root"
        )
        updated = save(
            updated.selectExpr("node", "root", "root <> before as moved"), "roots"
        )
        forest = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return forest


def find_local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index reachable from each node via the undirected `src`-`dst` edges."""
    roots = np.arange(n_nodes)
    while (unresolved := src != dst).any():
        src, dst = src[unresolved], dst[unresolved]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots
