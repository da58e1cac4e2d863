import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    apply_random_edits,
    random_text,
    find_component_roots,
    create_df,
)
from tickerloom.llm import near_dedup
from tickerloom.llm.components import connected_components, find_local_components
from tickerloom.llm.near_dedup import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from tickerloom.llm.prefix_filter import extract_prefix_shingles
from tickerloom.llm.shingles import CirculantMinHash, shingle_hashes


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force(rows, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if None not in (id_a, id_b) and a
        if 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    roots = find_component_roots([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def make_corpus(width):
    """Build document clusters with similarities above and below the threshold, and shuffled IDs."""
    rng = random.Random(width)
    original, loose_cluster_base, passage, long_text = (
        random_text(rng, n) for n in (200, 200, 150, 50_000)
    )
    edit_chain = [random_text(rng, 200)]
    for _ in range(20):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 16 // width))
    numbered_words = [f"w{i}" for i in range(9 + width)]
    texts = [
        *(
            apply_random_edits(rng, original, rng.randrange(30 // width))
            for _ in range(90)
        ),
        *(
            apply_random_edits(rng, loose_cluster_base, 13 // width + 1)
            for _ in range(40)
        ),
        *(f"{passage} {random_text(rng, rng.randrange(15, 60))}" for _ in range(40)),
        *(random_text(rng, 30) for _ in range(30)),
        *edit_chain,
        " ".join(numbered_words),
        " ".join(numbered_words[:-2]),
        *(long_text, apply_random_edits(rng, long_text, 500), long_text[:100_000]),
        *("Same  WORDS", "same\nwords", "École", "école", "one", None, ""),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (-1, "twice over"),
        (-1, "twice over"),
        (None, original),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "method", [MinHash(), MinHash(words=2), MinHash(words=2, tile_rows=12)], ids=repr
)
def test_components_match_brute_force(spark, method):
    rows = make_corpus(method.words)
    assert to_multiset(
        find_near_duplicates(create_df(spark, rows), method)
    ) == to_multiset(brute_force(rows, method.words))


def test_shared_template_does_not_trigger_all_pairs_comparison(spark):
    rng = random.Random(1)
    template = random_text(rng, 75)
    suffixes = [" ".join(f"own{page}x{n}" for n in range(15)) for page in range(600)]
    suffixes += [
        apply_random_edits(rng, suffix, rng.randrange(3, 9))
        for suffix in suffixes[:100]
    ]
    rows = list(enumerate(f"{template} {suffix}" for suffix in suffixes))
    with mock.patch.object(
        near_dedup, "_confirm", wraps=near_dedup._confirm
    ) as confirm_spy:
        actual = to_multiset(
            find_near_duplicates(create_df(spark, rows), MinHash(words=2, tile_rows=20))
        )
    assert actual == to_multiset(brute_force(rows, 2))
    assert 30 < sum(not is_kept for *_, is_kept in actual) < 100
    # Full all-pairs grids would replicate each document to more than 300 tiles.
    assert confirm_spy.call_args.args[0].count() < 3 * len(rows)


def test_similar_sets_share_prefix_shingle_marked_leading_in_at_least_one(spark):
    rng = random.Random(2)
    word_sets = [set(rng.sample(range(14), rng.randint(1, 14))) for _ in range(200)]
    nodes = [
        (node, " ".join(map(str, words)).encode())
        for node, words in enumerate(word_sets)
    ]
    nodes = spark.createDataFrame(nodes, "node long, text binary")
    prefixes = [{} for _ in word_sets]
    for node, shingle, is_leading in extract_prefix_shingles(
        nodes, 1, MinHash().exact_threshold
    ).collect():
        prefixes[node][shingle] = is_leading
    for (a, prefix_a), (b, prefix_b) in combinations(zip(word_sets, prefixes), 2):
        if 5 * len(a & b) >= 4 * len(a | b):
            assert any(
                prefix_a[shingle] or prefix_b[shingle]
                for shingle in prefix_a.keys() & prefix_b.keys()
            )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = random_text(random.Random(1), 100)
    docs_df = create_df(
        spark, [(2, text), (1, text + " more"), (3, "other"), *EDGE_CASE_ROWS]
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        docs_df.filter("not doc_id <=> 2")
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_df(spark, [])).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity():
    words = [b"w%d" % i for i in range(1000)]
    hasher = CirculantMinHash(4096, seed=1)
    hashes_a, hashes_b = (
        shingle_hashes(b" ".join(subset), 1) for subset in (words[:800], words[200:])
    )
    assert (hasher.minima(hashes_a) == hasher.minima(hashes_b)).mean() == pytest.approx(
        0.6, abs=0.03
    )


def test_connected_components_handle_paths_stars_and_self_loops(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((400, leaf) for leaf in range(200, 400)),
        (401, 401),
    ]
    expected = find_component_roots(range(402), edges)
    assert list(find_local_components(402, *np.array(edges).T)) == list(
        expected.values()
    )
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 5)], "a long, b long")
    )
    assert to_multiset(components_df) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )
