import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    apply_random_edits,
    random_text,
    create_df,
)
from tickerloom.llm.anchors import extract_excerpts
from tickerloom.llm.batches import flatten_bytes
from tickerloom.llm.collection_bwt import build_index
from tickerloom.llm.repeated_spans import RepeatConfig, remove_repeated_spans


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"x" * window
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_removed_spans(spark, rows, config):
    result_rows = remove_repeated_spans(create_df(spark, rows), config).collect()
    return [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in result_rows
    ]


def byte_string_lists(alphabet, **size_limits):
    return st.lists(
        st.lists(st.sampled_from(alphabet), **size_limits).map(bytes),
        min_size=1,
        max_size=8,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(byte_string_lists(b"\x00ab\xff", min_size=1, max_size=20))
@example([bytes(range(256)) * 2, bytes(range(256)) + b"\x00"])
def test_index_matches_naive_suffix_sort(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    expected = sorted(
        (text[i:], start + i, text[i - 1] if i else -1)
        for text, start in zip(texts, offsets)
        for i in range(len(text))
    )
    suffixes, starts, preceding_bytes = zip(*expected)
    index = build_index(data, offsets)
    assert tuple(index.suffixes) == starts
    assert tuple(index.bwt) == preceding_bytes
    adjacent_pairs = zip((b"", *suffixes), suffixes)
    assert list(index.lcp) == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(byte_string_lists(b"aaab", max_size=60), st.integers(8, 14))
def test_excerpts_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_size
):
    data, offsets = flatten_bytes(pa.array(texts))
    anchor_by_window, window_starts = {}, []
    for _, start, n_windows, anchor in zip(
        *extract_excerpts(data, offsets, 14, anchor_size).joined(5)
    ):
        for pos in range(start, start + n_windows):
            window_starts.append(pos)
            assert (
                anchor_by_window.setdefault(bytes(data[pos : pos + 14]), anchor)
                == anchor
            )
    assert window_starts == [
        pos for low, high in zip(offsets, offsets[1:]) for pos in range(low, high - 13)
    ]


def test_matches_hand_computed_example(spark):
    rows = [
        (1, "<0123456789>"),
        (2, "[0123456789]01234"),
        (3, "56789"),
        (4, "aaaaaaaaaaab"),
    ]
    assert sorted(collect_removed_spans(spark, rows, RepeatConfig(window=10))) == [
        (1, 12, ((1, 11),), b"<>"),
        (2, 17, ((1, 11),), b"[]01234"),
        (3, 5, (), b"56789"),
        (4, 12, ((0, 11),), b"b"),
    ]


@pytest.mark.parametrize("crowd", [1024, 3], ids=["usual", "crowded anchors"])
def test_removal_matches_brute_force(spark, crowd):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    original = random_text(rng, 400)
    duplicate_text = random_text(rng, 50)
    full_window, short_window = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (200, 199)
    )
    rows = [
        *(
            (n, random_text(rng, rng.randrange(40)) + passage + random_text(rng, 30))
            for n in range(100, 160)
        ),
        *((n, apply_random_edits(rng, original, 6)) for n in range(200, 210)),
        (1, f"1{full_window}1"),
        (2, f"2{full_window}2"),
        (3, f"3{short_window}3"),
        (4, f"4{short_window}4"),
        (5, full_window[:100]),
        (6, full_window[100:]),
        (7, "=" * 200),
        (8, "-" * 201),
        (9, "é界" * 3000),
        (10, random_text(rng, 30_000) + passage + random_text(rng, 10_000)),
        (11, duplicate_text),
        (11, duplicate_text),
        (11, random_text(rng, 50)),
        (None, passage),
        *EDGE_CASE_ROWS,
    ]
    assert to_multiset(
        collect_removed_spans(spark, rows, RepeatConfig(crowd=crowd))
    ) == to_multiset(brute_force(rows, 200))


def test_handles_empty_input(spark):
    assert collect_removed_spans(spark, [], RepeatConfig()) == []
