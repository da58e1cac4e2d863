import math

import numpy as np
import pytest

from tests.llm.corpus import to_multiset, find_component_roots, create_df
from tickerloom.llm.cross_polytope import hadamard
from tickerloom.llm.embedding_dedup import find_near_duplicate_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (i, int(row.sum()) - 1, roots[i], roots[i] == i)
        for i, row in enumerate(adjacency)
    ]


def test_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard(np.eye(16)) * 4, signs)


@pytest.mark.parametrize(
    ("tile_rows", "few_owners"), [(256, 8), (16, 8), (16, 0), (256, 500)]
)
def test_counts_links_once_in_dense_clusters(spark, tile_rows, few_owners):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((200, 48)))
    cluster = rotate_to_cosine(rng, np.repeat(base_vectors[:1], 150, axis=0), 0.975)
    duplicates = [cluster[:5], 3 * cluster[:5], base_vectors[[7] * 40]]
    vectors = rng.permutation(np.vstack([base_vectors, cluster, *duplicates]))
    df = create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = find_near_duplicate_vectors(
        df, miss_rate=1e-8, tile_rows=tile_rows, few_owners=few_owners
    )
    assert to_multiset(result_df) == to_multiset(brute_force(vectors))


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(rng, base[:1000], 0.9501),
            rotate_to_cosine(rng, base[1000:], 0.9499),
        ]
    )
    result_df = find_near_duplicate_vectors(
        create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    )
    link_counts = dict(result_df.select("vec_id", "n_links").collect())
    assert sum(link_counts[i] for i in range(1000)) >= 995
    assert sum(link_counts[i] for i in range(1000, 2000)) == 0


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e300, 2e300]),
        (3, [1e-300, 2e-300]),
        (4, [1.0, 2.0, 0.0]),
        (5, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), 4, 5, None)
    ]
    duplicates = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)]
    assert to_multiset(
        find_near_duplicate_vectors(create_df(spark, rows, VECTOR_SCHEMA))
    ) == to_multiset(singletons + duplicates)


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA)).collect() == []
    )
