import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, random_text, create_df
from tickerloom.llm.line_dedup import remove_repeated_lines
from tickerloom.llm.line_index import build_index
from tickerloom.llm.perfect_hash import PerfectHash
from tickerloom.llm.scratch import session_settings
from tickerloom.settings import MAX_BROADCAST_BYTES


@pytest.fixture(params=["beside the texts", "at the shards"])
def either_way(request, spark):
    overrides = (
        {MAX_BROADCAST_BYTES.name: "-1"} if request.param == "at the shards" else {}
    )
    with session_settings(spark, overrides):
        yield


def key_of(line):
    return "".join(
        c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r")
    )


def brute_force(rows, min_documents=2):
    doc_ids_by_key = defaultdict(list)
    for doc_id, text in rows:
        for key in set(map(key_of, (text or "").split("\n"))):
            doc_ids_by_key[key].append(float("inf") if doc_id is None else doc_id)

    def should_keep(doc_id, key):
        is_first = min(doc_ids_by_key[key]) == (
            float("inf") if doc_id is None else doc_id
        )
        return len(key) < 10 or len(doc_ids_by_key[key]) < min_documents or is_first

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, key_of(line))]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 100_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.column_stack([np.arange(n_keys) % 3, np.arange(n_keys) // 3]).astype(
        np.uint64
    )
    perfect_hash = PerfectHash.of(keys)
    slots = PerfectHash(perfect_hash.level_sizes, perfect_hash.bits).numbers(keys)
    assert sorted(slots) == list(range(n_keys))
    assert 8 * len(perfect_hash.bits) <= 3.4 * n_keys + 400
    assert PerfectHash.of(keys[::-1]).bits == perfect_hash.bits


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 2), np.uint64))


@pytest.mark.usefixtures("either_way")
def test_matches_hand_computed_example(spark):
    rows = [
        (2, " ALL rights kept\r\nnine 界界界界\nÉcrit par nous\nten 界界界界界界\n"),
        (
            1,
            "All rights kept\nall rights kept\nnine 界界界界\nécrit par nous\nten 界界界界界界",
        ),
        (3, "\x0ball rights kept\x0c"),
        (
            4,
            "only in this one\nonly in this one\n\xa0all rights kept\n\x1call rights kept",
        ),
    ]
    assert sorted(remove_repeated_lines(create_df(spark, rows)).collect()) == [
        (1, 5, 0, rows[1][1]),
        (2, 5, 2, "nine 界界界界\nÉcrit par nous\n"),
        (3, 1, 1, ""),
        (4, 4, 0, rows[3][1]),
    ]


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("min_documents", [2, 300])
def test_matches_brute_force_with_many_shards_edge_cases_and_hot_key(
    spark, min_documents
):
    rng = random.Random(1)
    line_pool = [random_text(rng, rng.randint(1, 4)) for _ in range(2000)]
    rows = [
        (
            n - 50,
            "\n".join(
                [*rng.choices(line_pool, k=rng.randrange(6)), "A footer on every page"]
            ),
        )
        for n in range(400)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        rows[7],
        (rows[8][0], rows[9][1]),
        (None, rows[3][1]),
    ]
    rows += [
        (None, "a row without an id"),
        (500, "\n".join(line_pool * 20)),
        (501, "x" * 3_000_000),
    ]
    docs_df = create_df(spark, rows)
    index = build_index(docs_df, shard_keys=100)
    assert index.n_shards > 10
    result_df = remove_repeated_lines(docs_df, index, min_documents, task_probes=1000)
    assert to_multiset(result_df) == to_multiset(brute_force(rows, min_documents))


@pytest.mark.usefixtures("either_way")
def test_fingerprints_reject_unindexed_lines(spark):
    indexed_text = "\n".join(f"a line that was seen, {n}" for n in range(300))
    unindexed_text = "\n".join(f"a line that is new, {n}" for n in range(3000))
    index = build_index(
        create_df(spark, [(1, indexed_text), (2, indexed_text)]), shard_keys=1
    )
    result_df = remove_repeated_lines(
        create_df(spark, [(3, f"{indexed_text}\n{unindexed_text}")]), index
    )
    assert result_df.collect() == [(3, 3300, 300, unindexed_text)]


def test_small_index_is_compact_and_avoids_join_and_shuffle(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id as doc_id", "repeat(md5(string(id)), 5) as text"
    )
    index = build_index(docs_df)
    assert index.n_bytes < 5.5 * 20_000
    plan = (
        remove_repeated_lines(docs_df, index)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.usefixtures("either_way")
def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_lines(create_df(spark, [])).collect() == []
    assert remove_repeated_lines(create_df(spark, [(1, None)])).collect() == [
        (1, 1, 0, "")
    ]
