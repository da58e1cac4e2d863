"""Hard negative mining for embedding models: find rows with other labels that score near a positive.

A negative that scores almost as high as the positive is probably mislabelled, and one far below it
provides no training signal. Negatives are therefore selected from a score window relative to each
positive. Both positives and negatives are found by exact search, using `threshold_search`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.scratch import save
from tickerloom.llm.threshold_search import ThresholdSearch
from tickerloom.llm.vectors import to_fixed_point, is_finite

_UNBOUNDED_SCORE_WINDOW = f"array(array({1 - 2**63}L, {2**63 - 1}L)) as windows"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of `positives` per anchor and `negatives` per positive.

    A negative must score between `least_percent` and `most_percent` of its positive, inclusive. A
    score is the inner product of two vectors with elements floored to multiples of 1 / `scale`.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must each be at least 1")

    def window(self, score: Column) -> Column:
        """Return the minimum and maximum integer score of a negative, given a positive's `score`."""

        def floor_percent(percent: int) -> Column:
            hundredths = score.cast("decimal(19,0)") * percent
            return ((hundredths - F.pmod(hundredths, F.lit(100))) / 100).cast("long")

        return F.array(
            -floor_percent(-self.least_percent), floor_percent(self.most_percent)
        )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    **search_options: int,
) -> DataFrame:
    """Return training triplets for the rows of `vectors` that satisfy `is_anchor`.

    An anchor's positives are the other rows with the same `label` whose `embedding` scores highest
    against its own. Each positive is paired with the top-scoring rows of other labels within its
    score window, with `rank` starting at 1. Ties are broken by smallest `vec_id`. The output columns
    are `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`. A
    positive with no negatives produces no rows, and one that scores below 0 has an empty window.

    Rows with a null id, label or vector, or a null or non-finite element, are ignored. Rows are
    deduplicated by id, keeping the smallest by label and vector. Shorter vectors are zero-padded.
    Raises `OverflowError` if elements are large enough for a score to exceed 64 bits; lower the
    scale in that case. `search_options` (`shard_entries` and `block_queries`) are passed to
    `ThresholdSearch`.
    """
    row = F.struct(
        F.expr("bigint(label) as label"),
        to_fixed_point(mining.scale).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    valid_vectors = vectors.filter(
        is_finite() & F.expr("vec_id is not null and label is not null")
    )
    rows = valid_vectors.groupBy(F.expr("bigint(vec_id) as id")).agg(
        F.min(row).alias("row")
    )
    rows = save(rows.select("id", "row.*"), "whole-vectors")
    n_rows, dimension, min_value, max_value = rows.selectExpr(
        "count(*)",
        "max(size(vector))",
        "min(array_min(vector))",
        "max(array_max(vector))",
    ).first()
    search = ThresholdSearch(
        n_rows, dimension or 0, max(-(min_value or 0), max_value or 0), **search_options
    )

    anchors = rows.filter("is_anchor")
    same_label_exprs = "id", "vector", "label as scope", "id as tag"
    positives = search.best(
        rows.selectExpr(*same_label_exprs),
        anchors.selectExpr(*same_label_exprs, _UNBOUNDED_SCORE_WINDOW),
        mining.positives,
    )
    positives_by_anchor = (
        positives.withColumn("edges", mining.window(F.col("score")))
        .filter("edges[0] <= edges[1]")
        .groupBy("query_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, id, score, edges))) as positives"
            )
        )
    )
    anchors_with_positives = save(
        anchors.join(positives_by_anchor.toDF("id", "positives"), "id"), "positives"
    )

    cross_label_exprs = "id", "vector", "0L as scope", "label as tag"
    negatives = search.best(
        rows.selectExpr(*cross_label_exprs),
        anchors_with_positives.selectExpr(
            *cross_label_exprs, "positives.edges as windows"
        ),
        mining.negatives,
    )
    return negatives.join(
        anchors_with_positives.selectExpr("id as query_id", "positives"), "query_id"
    ).selectExpr(
        "query_id as anchor_id",
        "positives[window].id as positive_id",
        "place as rank",
        "id as negative_id",
        "positives[window].score as positive_score",
        "score as negative_score",
    )
