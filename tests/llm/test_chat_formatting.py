"""Tests for chat normalization and formatting. All conversations are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import find_python_operators, create_df
from tickerloom.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Turn,
    normalize_turns,
    aggregate_turns,
    merge_record_parts,
)
from tickerloom.llm.chat_template import (
    audit_formatted_chats,
    format_chats,
    extract_loss_text,
    parse_turns,
)

RECORD_SCHEMA = "conv_id long, record string"
PART_SCHEMA = "conv_id long, part long, record string"
CHAT_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]


def convert_records(spark, records, layouts=LAYOUTS):
    rows = [
        (n, json.dumps(r) if isinstance(r, dict) else r) for n, r in enumerate(records)
    ]
    return (
        normalize_turns(create_df(spark, rows, RECORD_SCHEMA), layouts)
        .orderBy("conv_id")
        .collect()
    )


def test_all_layouts_normalize_to_same_turns(spark):
    records = {
        "turns": {
            "turns": [{"role": role, "text": text} for role, text in SAMPLE_TURNS]
        },
        "messages": {
            "messages": [{"content": text, "role": role} for role, text in SAMPLE_TURNS]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "thread": {
            "thread": {
                "posts": [{"author": {"role": r}, "body": t} for r, t in SAMPLE_TURNS]
            }
        },
        "completion": {
            "prompt": "Hi",
            "completion": "Hello",
            "meta": {"tags": [{"a": 1}]},
        },
        "response": {"response": "Hello", "prompt": "Hi", "system": None},
        "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
        "question": {"question": "Hi", "answer": "Hello"},
        "prompt only": {"prompt": "Hi"},
        "instruction only": {"instruction": "Hi"},
        "completion only": {"completion": "Hello"},
    }
    actual = convert_records(spark, records.values())
    assert (
        [row.layout for row in actual]
        == list(records)
        == [layout.name for layout in LAYOUTS]
    )
    assert [row.turns for row in actual] == [SAMPLE_TURNS] * 8 + [
        SAMPLE_TURNS[:1]
    ] * 2 + [SAMPLE_TURNS[1:]]
    assert actual[1].paths == ["messages", "messages[].content", "messages[].role"]
    assert (
        actual[1].fingerprint
        == hashlib.sha256("\n".join(actual[1].paths).encode()).hexdigest()
    )


def test_handles_optional_fields_nulls_and_unknown_records(spark):
    all_fields = {
        "system": "Be brief",
        "instruction": "Add",
        "input": "1 2",
        "output": 3,
    }
    missing_fields = {"messages": [{"role": "user"}, {"content": "x", "role": None}]}
    actual = convert_records(
        spark,
        [all_fields, missing_fields, {"ask": {"text": "Hi"}}, None, "{cut", "[1]"],
    )
    assert actual[0].turns == [
        ("system", "Be brief"),
        ("user", "Add\n\n1 2"),
        ("assistant", "3"),
    ]
    assert actual[1].turns == [("user", ""), ("", "x")]
    assert actual[2].paths == ["ask", "ask.text"]
    assert [(row.layout, row.turns) for row in actual[2:]] == [(None, None)] * 4


def test_long_turn_is_not_truncated(spark):
    record_expr = "to_json(named_struct('prompt', '', 'completion', repeat('x', int(id)))) as record"
    records_df = spark.range(21_000_000, 21_000_001).selectExpr(
        "id as conv_id", record_expr
    )
    assert normalize_turns(records_df).selectExpr("length(turns[1].text)").head() == (
        21_000_000,
    )


def test_merges_parts_with_different_layouts_in_order(spark):
    parts = [(None, {"prompt": "z", "response": "a"}), (10, {"completion": "Hello"})]
    parts += [(2, {"system": "Be brief", "prompt": "Hi"})]
    rows = [(1, part, json.dumps(record)) for part, record in parts]
    expected_turns = [
        ("system", "Be brief"),
        *SAMPLE_TURNS,
        ("user", "z"),
        ("assistant", "a"),
    ]
    assert merge_record_parts(create_df(spark, rows, PART_SCHEMA)).collect() == [
        (1, expected_turns)
    ]
    with pytest.raises(Exception, match="no layout fits part 3 of conversation 1"):
        merge_record_parts(
            create_df(spark, [*rows, (1, 3, "{cut")], PART_SCHEMA)
        ).collect()


def test_oversized_conversation_is_rejected_as_one_record_but_accepted_in_parts(spark):
    def make_records_df(n_turns, turn_length):
        record_expr = f"to_json(named_struct('completion', repeat(string(id % 10), {turn_length}))) as record"
        return spark.range(n_turns).selectExpr(
            "1L as conv_id", "id as part", record_expr
        )

    loss_text = "".join(str(turn % 10) * 1_000_000 for turn in range(140))
    audit = audit_formatted_chats(
        format_chats(merge_record_parts(make_records_df(140, 1_000_000)))
    ).first()
    assert (audit.n_turns, audit.loss_sha256) == (
        140,
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )
    with pytest.raises(Exception, match="too large to parse"):
        normalize_turns(make_records_df(1, 140_000_000)).select("layout").collect()


def test_accepts_custom_layout_unless_ambiguous(spark):
    custom_layout = Layout("ask", [Turn("user", ["ask.text"])])
    assert (
        convert_records(spark, [{"ask": {"text": "Hi"}}], [*LAYOUTS, custom_layout])[
            0
        ].turns
        == SAMPLE_TURNS[:1]
    )
    with pytest.raises(ValueError, match="same fields"):
        convert_records(
            spark, [], [custom_layout, Layout("other", [Turn("system", ["ask.text"])])]
        )


def test_aggregates_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 10, None, None),
        (1, 2, "b", "x"),
        (1, 2, "a", "y"),
    ]
    rows += [(None, 0, "user", "twice")] * 2
    assert dict(aggregate_turns(create_df(spark, rows, TURN_SCHEMA)).collect()) == {
        1: [("a", "y"), ("b", "x"), ("", ""), ("user", "last")],
        None: [("user", "twice")] * 2,
    }


def test_renders_template_and_loss_mask(spark):
    chats_df = spark.createDataFrame(
        [(1, [("user", "é ###"), ("assistant", "ok")]), (2, None)], CHAT_SCHEMA
    )
    assert format_chats(chats_df).orderBy("conv_id").collect() == [
        (1, "### user:\né \\1</turn>\n### assistant:\nok</turn>\n", [(38, 2)]),
        (2, None, None),
    ]


def test_adversarial_text_round_trips(spark):
    rng = random.Random(1)
    fragments = [*"\\#0123:\n é😀", "### ", "</turn>", "</turn>\n", "</", "turn>"]
    fragments.append("### assistant:\n")

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["assistant", "user", make_fuzz_text()]), make_fuzz_text())
            for _ in range(rng.randrange(6))
        ]
        for _ in range(1000)
    ]
    chats += [[("assistant", "long\\ " * 200_000)], SAMPLE_TURNS * 1000]
    chats_df = spark.createDataFrame(list(enumerate(chats)), CHAT_SCHEMA)
    formatted_df = format_chats(chats_df).orderBy("conv_id")
    text = F.col("formatted")
    spans = F.col("loss_spans")
    assert formatted_df.select(
        parse_turns(text), extract_loss_text(text, spans)
    ).collect() == [
        (turns, "".join(content for role, content in turns if role == "assistant"))
        for turns in chats
    ]


def test_handles_conversation_with_many_turns(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') as role"
    turns_df = spark.range(60_000).selectExpr(
        "1L as conv_id", "id as turn", role_expr, "id || 'é' as text"
    )
    audit = audit_formatted_chats(format_chats(aggregate_turns(turns_df))).first()
    loss_text = "".join(f"{turn}é" for turn in range(1, 60_000, 2))
    assert audit.n_turns == 60_000
    assert audit.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()


def test_handles_empty_input_and_uses_no_python_operators(spark):
    result_df = audit_formatted_chats(
        format_chats(normalize_turns(create_df(spark, [], RECORD_SCHEMA)))
    )
    assert not find_python_operators(result_df)
    assert (
        result_df.collect()
        == aggregate_turns(create_df(spark, [], TURN_SCHEMA)).collect()
        == []
    )
