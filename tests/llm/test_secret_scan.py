"""Tests for secret scanning. All credentials in this file are fake test data."""

import math
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, random_text, create_df
from tickerloom.llm.guess_cost import GuessModel, character_bits
from tickerloom.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_text

MODEL = GuessModel("the required correct horse battery staple".split())
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_matches(text, group=2):
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
    spans = [
        *((m.start(group), 0, m.end(), 6) for m in assignments if len(m[2]) >= 6),
        *((m.start(), 1, m.end(), 20) for m in re.finditer("AKIA[A-Z0-9]+", text)),
        *((m.start(), 2, m.end(), 24) for m in re.finditer("[0-9a-f]+", text)),
    ]
    return tuple(
        (PATTERN_KINDS[k], start, end)
        for start, k, end, min_len in sorted(spans)
        if end - start >= min_len
    )


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("P@ssw0rd", ["word"]),
        ("Summer2024!", ["word", "date", "brute_force"]),
        ("horse24.12.1999", ["word", "date"]),
        ("xk7xk7xk7xk7", ["repeat"]),
        ("zxcvbnm", ["keyboard_walk"]),
        ("1qaz2wsx", ["keyboard_walk", "keyboard_walk"]),
        ("stapleabcdef", ["word", "sequence"]),
        ("r8Kq0zVm", ["brute_force"]),
        ("", []),
    ],
)
def test_segmentation(value, kinds):
    assert [segment.kind for segment in MODEL.segment(value)] == kinds


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["the", "Pass", "word", "1999", "asd", "aa", *"f0!é"]),
        max_size=7,
    )
)
def test_segmentation_minimizes_guess_cost(fragments):
    value = "".join(fragments)
    patterns = list(MODEL.patterns(value))

    @cache
    def min_cost(start):
        ends = range(start + 1, len(value) + 1)
        brute_force_costs = (
            2 + sum(map(character_bits, value[start:end])) + min_cost(end)
            for end in ends
        )
        pattern_costs = (
            segment.bits + min_cost(segment.end)
            for segment in patterns
            if segment.start == start
        )
        return min([*brute_force_costs, *pattern_costs], default=0)

    assert (
        "".join(value[segment.start : segment.end] for segment in MODEL.segment(value))
        == value
    )
    assert math.isclose(MODEL.bits(value), min_cost(0))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("my password is r8Kq#0zVm!2x.", [("strong", "r8Kq#0zVm!2x")]),
        ("pwd: 'qwerty123'", [("weak", "qwerty123")]),
        ("db://me:hunter2@host", [("weak", "hunter2")]),
        ("login --password letmein now", [("weak", "letmein")]),
        (
            "password=abcdef$Zq81#Lw",
            [("assign", "abcdef"), ("strong", "abcdef$Zq81#Lw")],
        ),
        ("the password is required.", []),
        ("token: <your token> secret = ${SECRET} pwd=******** passphrase = read()", []),
    ],
)
def test_classifies_values_in_credential_contexts(text, expected):
    assert [
        (s.kind, text[s.start : s.end]) for s in scan_text(text, MODEL, 40)
    ] == expected


def test_pattern_detection_matches_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"\"' =:\n😀",
        "TOKEN",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "AKIA",
        "abc",
    ]
    fragments += ["secret=", "0123456789ab", "ABCDEFGH"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=20))) for doc_id in range(3000)]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (-1, random_text(rng, 100_000) + " token=" + "qwq1" * 5_000),
    ]
    actual = [
        (
            doc_id,
            tuple(secret[:3] for secret in secrets if secret.kind in PATTERN_KINDS),
        )
        for doc_id, secrets in find_secrets(create_df(spark, rows)).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, find_pattern_matches(text or "")) for doc_id, text in rows
    )


def test_handles_empty_input(spark):
    assert find_secrets(create_df(spark, [])).collect() == []


def test_segmentation_covers_long_value_without_gaps():
    value = random.Random(1).randbytes(50_000).hex() + "password"
    segments = GuessModel().segment(value)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert segments[-1][:3] == ("word", 100_000, 100_008)
