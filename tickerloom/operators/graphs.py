"""Iterative graph algorithms, checkpointed to limit recomputation after an executor failure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import skew_lookup_join
from tickerloom.settings import MAX_GROUP_ROWS
from tickerloom.workspace import cached, materialize

# Virtual node that holds the teleport score, the part of PageRank that is equal for all nodes.
_TELEPORT_NODE = "<even part>"
_CHECKPOINT_INTERVAL = 5


def find_roots(parents: DataFrame) -> DataFrame:
    """Replace each `node`'s `parent` in a forest with its root. A root is its own parent.

    Uses pointer jumping, so a chain of n edges converges in log n iterations.
    """
    while True:
        updated_parents = materialize(
            parents.join(parents.toDF("parent", "grandparent"), "parent").selectExpr(
                "node", "grandparent as parent", "parent <> grandparent as moved"
            )
        )
        parents = updated_parents.drop("moved")
        if updated_parents.filter("moved").isEmpty():
            return parents


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute a weighted PageRank `score` for each `node` that is an edge's `source` or `target`.

    An edge with `weight` 0 only adds its nodes to the graph. Dangling nodes (no outgoing weight)
    distribute their score uniformly. Edges are partitioned once; only scores are shuffled.
    """
    spark = edges.sparkSession
    bucket_size = MAX_GROUP_ROWS.of(spark)
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr("stack(2, source, weight, target, 0D) as (source, weight)")
        .groupBy("source")
        .agg(
            F.expr("sum(weight) as outgoing"),
            F.expr(f"ceil(count(*) / {bucket_size}) as n_lanes"),
        )
    )
    n_nodes = max(nodes.count(), 1)
    teleport_node = spark.range(1, numPartitions=1).selectExpr(
        f"'{_TELEPORT_NODE}' as source", f"ceil({n_nodes} / {bucket_size}) as n_lanes"
    )
    # Spark does not coalesce cached partitions, so use fewer partitions for a small graph.
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(max_partitions, 1 + 8 * edges.count() // bucket_size)
    join_keys = ["source", "lane"]
    transitions = materialize(
        _build_transitions(edges, nodes, teleport_node, n_nodes, damping)
    )

    scores = teleport_node.withColumn("score", F.lit(1 / n_nodes))
    with cached(
        transitions.repartition(n_partitions, *join_keys).sortWithinPartitions(
            *join_keys
        )
    ) as transitions:
        for iteration in range(1, iterations + 1):
            salted_scores = scores.selectExpr(
                "source", "explode(sequence(0, n_lanes - 1)) as lane", "score"
            )
            scores = (
                transitions.join(salted_scores.hint("merge"), join_keys)
                .groupBy(F.expr("target as source"))
                .agg(
                    F.expr("max(target_lanes) as n_lanes"),
                    F.expr("sum(score * share) as score"),
                )
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    teleport_score = (
        scores.filter(F.col("source") == _TELEPORT_NODE).select("score").scalar()
    )
    return scores.filter(F.col("source") != _TELEPORT_NODE).select(
        F.expr("source as node"), (F.col("score") + teleport_score).alias("score")
    )


def _build_transitions(
    edges: DataFrame,
    nodes: DataFrame,
    teleport_node: DataFrame,
    n_nodes: int,
    damping: float,
) -> DataFrame:
    """Build the transition matrix: the `share` of a source's score each target gets per iteration.

    A node's score is the sum of its incoming contributions plus the teleport score. The teleport
    score is held by a virtual node, which collects whatever is not propagated along edges and
    sends along the combined edges of all nodes. Each iteration is then a single join, with no
    global aggregate to wait for.

    Each source's edges are salted into `n_lanes` buckets to spread high-degree nodes across tasks.
    """
    weighted_edges = skew_lookup_join(
        edges.filter("weight > 0"), nodes, ["source"], "inner"
    )
    node_transitions = weighted_edges.selectExpr(
        "source", "n_lanes", "target", f"{damping}D * weight / outgoing as share"
    ).unionByName(
        nodes.selectExpr(
            "source",
            "n_lanes",
            f"'{_TELEPORT_NODE}' as target",
            f"if(outgoing > 0, 1 - {damping}D, 1) / {n_nodes} as share",
        )
    )
    all_targets = (
        nodes.drop("outgoing").union(teleport_node).toDF("target", "target_lanes")
    )
    teleport_transitions = (
        node_transitions.unionByName(all_targets, allowMissingColumns=True)
        .groupBy("target")
        .agg(
            F.expr("coalesce(sum(share), 0) as share"),
            F.expr("max(target_lanes) as target_lanes"),
        )
        .withColumns(
            {
                "source": F.lit(_TELEPORT_NODE),
                "n_lanes": teleport_node.select("n_lanes").scalar(),
            }
        )
    )
    return node_transitions.unionByName(
        teleport_transitions, allowMissingColumns=True
    ).selectExpr(
        "source",
        "pmod(xxhash64(target), n_lanes) as lane",
        "target",
        "target_lanes",
        "share",
    )
