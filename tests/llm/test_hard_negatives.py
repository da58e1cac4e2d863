import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, create_df
from tickerloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tickerloom.llm.threshold_search import SortedLists

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, anchors):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    for anchor in anchors:
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[anchor], quantized[vec_id]))
            for vec_id in quantized
        }
        ranked = sorted(
            set(quantized) - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked if labels[vec_id] == labels[anchor]
        ][:5]:
            negatives = [
                vec_id
                for vec_id in ranked
                if labels[vec_id] != labels[anchor]
                and 30 * scores[positive]
                <= 100 * scores[vec_id]
                <= 90 * scores[positive]
            ]
            for rank, vec_id in enumerate(negatives[:10], 1):
                yield anchor, positive, rank, vec_id, scores[positive], scores[vec_id]


@settings(max_examples=300, deadline=None)
@given(
    seed=st.integers(0, 1000),
    query=arrays(np.int32, 3, elements=st.integers(-3, 3)),
    windows=arrays(np.int64, (3, 2), elements=st.integers(-20, 20)),
    k=st.integers(1, 12),
)
def test_search_is_exact_with_many_ties(seed, query, windows, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-2, 3, (seed % 300, 3), np.int32)
    tags = rng.integers(3, size=seed % 300)
    scores = vectors @ query
    ranked = [row for row in np.argsort(-scores, kind="stable") if tags[row] != 1]
    for (low, high), result in zip(
        windows, SortedLists(vectors, tags).search(query, 1, windows, k)
    ):
        assert (
            list(result.rows)
            == [row for row in ranked if low <= scores[row] <= high][:k]
        )
        assert list(result.scores) == list(scores[result.rows])


def test_threshold_terminates_search_early():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (50_000, 2))
    index = SortedLists(vectors, np.zeros(len(vectors)))
    query = np.array([3, -2])
    top_k, out_of_range = index.search(
        query, 1, np.array([[0, 4900], [6000, 7000]]), 10
    )
    scores = vectors @ query
    assert list(top_k.scores) == sorted(scores[scores <= 4900], reverse=True)[:10]
    assert not len(out_of_range.rows)
    assert index.n_scored < len(vectors) / 20


def test_matches_hand_computed_example(spark):
    # Each row's score against the anchor is its first component. Positives score 100, 15 and -4.
    candidates = {
        1: (100, 0),
        2: (15, 0),
        3: (-4, 0),
        4: (91, 1),
        5: (90, 1),
        7: (30, 2),
        6: (30, 1),
    }
    candidates |= {
        8: (29, 1),
        9: (13, 1),
        10: (14, 1),
        11: (5, 1),
        12: (4, 1),
        13: (-2, 1),
    }
    rows = [
        (0, [1.5, 0.0], 0),
        *((n, [x + 0.5, 9.0], label) for n, (x, label) in candidates.items()),
    ]
    result_df = mine_hard_negatives(
        create_df(spark, rows, VECTOR_SCHEMA),
        F.expr("vec_id = 0"),
        MiningConfig(scale=1),
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 5, 100, 90),
        (0, 1, 2, 6, 100, 30),
        (0, 1, 3, 7, 100, 30),
        (0, 2, 1, 9, 15, 13),
        (0, 2, 2, 11, 15, 5),
    ]


def test_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    path = f"{sample_dir}/embeddings.parquet"
    rows = [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
    result_df = mine_hard_negatives(spark.read.parquet(path), F.expr("vec_id % 20 = 0"))
    assert to_multiset(result_df) == to_multiset(
        brute_force(rows, [row[0] for row in rows if row[0] % 20 == 0])
    )


@pytest.mark.parametrize("size", [1, 1000], ids=["32-bit scores", "64-bit scores"])
def test_handles_edge_cases_and_duplicates_across_shards_and_blocks(spark, size):
    rng = np.random.default_rng(2)
    vectors = (size * rng.standard_normal((200, 6))).tolist()
    vectors += [vectors[1]] * 100 + [
        [0.0] * 6,
        [],
        vectors[2][:3],
        [*vectors[3], 1.0],
    ] * 5
    rows = [
        (n - 20, vector, int(rng.integers(-1, 2))) for n, vector in enumerate(vectors)
    ]
    rows.append((999, vectors[4], 77))
    invalid_rows = [(1002, None, 0), (1005, [1.0, None], 0), (1008, [math.nan], 1)]
    invalid_rows += [
        (1011, [-math.inf], 1),
        (1014, vectors[0], None),
        (None, vectors[0], 0),
    ]
    duplicate_rows = [*rows[:30], (rows[0][0], vectors[5], 5)]
    result_df = mine_hard_negatives(
        create_df(spark, rows + invalid_rows + duplicate_rows, VECTOR_SCHEMA),
        F.expr("vec_id % 3 = 0"),
        shard_entries=150,
        block_queries=60,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force(rows, [row[0] for row in rows if row[0] % 3 == 0])
    )


def test_raises_on_score_overflow(spark):
    with pytest.raises(OverflowError):
        mine_hard_negatives(
            create_df(spark, [(1, [-1e30], 0)], VECTOR_SCHEMA), F.lit(True)
        )


def test_handles_empty_input(spark):
    assert (
        mine_hard_negatives(create_df(spark, [], VECTOR_SCHEMA), F.lit(True)).collect()
        == []
    )
