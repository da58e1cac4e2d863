import glob
import hashlib
import random
import re
from collections import defaultdict
from unittest import mock

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    random_text,
    create_df,
)
from tickerloom.llm import exact_dedup
from tickerloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    for content, group in groups.items():
        group.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0] or 0))
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(group):
            yield doc_id, group[0][0], len(group), rank == 0, digest


def make_corpus():
    rng = random.Random(1)
    long_text = random_text(rng, 200_000)
    return [
        *((doc_id, random_text(rng, 3)) for doc_id in range(100, 500)),
        *((doc_id, "the same" + " " * (doc_id % 3)) for doc_id in range(500, 800)),
        (1, "a b"),
        (2, "a\tb"),
        (3, "ab"),
        (4, "a\xa0b"),
        (5, "A b"),
        (6, "twice"),
        (6, "twice"),
        (None, "twice"),
        (7, long_text),
        (8, long_text + "\n"),
        (9, long_text + "x"),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("digest_bytes", [16, 1], ids=["usual", "colliding digests"])
def test_duplicate_groups_in_partitioned_table_match_brute_force(
    spark, tmp_path, digest_bytes
):
    rows = make_corpus()
    source_path = str(tmp_path / "source")
    create_df(spark, rows).selectExpr("*", "doc_id % 2 as lang").write.parquet(
        source_path, None, "lang"
    )
    result_df = find_exact_duplicates(
        spark, source_path, str(tmp_path / "index"), digest_bytes=digest_bytes
    )
    assert to_multiset(result_df.drop("locator")) == to_multiset(brute_force(rows))


def test_checkpointed_state_persists_across_restarts(spark, tmp_path):
    source_path = str(tmp_path / "source")
    index_path = str(tmp_path / "index")
    all_rows, fetch_counts = [], []
    for rows in (
        [(5, "a b"), (6, "c")],
        [(7, "a  b"), (4, "c"), (8, "d")],
        [(9, "c")],
        [],
    ):
        all_rows += rows
        if rows:
            spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
                source_path, mode="append"
            )
        with mock.patch.object(
            exact_dedup, "_fetch", wraps=exact_dedup._fetch
        ) as fetch_spy:
            result_df = find_exact_duplicates(
                spark, source_path, index_path, files_per_batch=1
            )
        fetch_counts.append(fetch_spy.call_args.args[0].count())
        assert to_multiset(result_df.drop("locator")) == to_multiset(
            brute_force(all_rows)
        )
    # The third run fetches two rows: the new digest match and one confirmed row to compare it with.
    assert fetch_counts == [0, 4, 2, 0]
    assert glob.glob(f"{index_path}/keepers/checkpoint/state/0/*/*.changelog")


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs_df = create_df(
        spark, [(2, "a b"), (1, "ab"), (3, "c"), (3, "c"), (4, None), (5, "")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df) == to_multiset(
        docs_df.filter("doc_id in (2, 3, 4)").distinct()
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(create_df(spark, [])).collect() == []
