"""Round-trip tests for formatting and parsing chat records in every layout. All chat turns are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import get_executed_plan
from tests.support import to_multiset, create_df
from tieout.llm.chat_format import ChatTemplate, audit_chats, format_chats
from tieout.llm.chat_layouts import (
    FieldSource,
    ChatLayout,
    normalize_turns,
    count_records_by_layout,
)

RECORD_SCHEMA = (
    "conv_id long, position long, record string, text string, turns int, part int"
)
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]
TEMPLATE = ChatTemplate()


def _create_turn_records_df(spark, rows):
    return create_df(
        spark,
        [(*row[:2], json.dumps({"role": row[2], "text": row[3]})) for row in rows],
        RECORD_SCHEMA,
    )


def _parse_formatted_chats(formatted_df):
    turns = TEMPLATE.read_turns(col("text"))
    return formatted_df.select(
        "conv_id", turns, TEMPLATE.read_loss_texts(col("text"), col("loss_spans"))
    )


def test_detects_layout_from_fingerprint(spark):
    messages = [
        {"content": "Hi", "role": "user", "name": "a"},
        {"role": "assistant", "content": "Hello"},
    ]
    speakers = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]
    cases = [
        ({"text": "Hi", "role": "user", "meta": {"role": 1}}, "turn", SAMPLE_TURNS[:1]),
        ({"role": None, "content": None}, "message", [("", "")]),
        ({"id": 7, "messages": messages}, "messages", SAMPLE_TURNS),
        (
            {"system": "Be brief", "messages": messages},
            "messages",
            [("system", "Be brief"), *SAMPLE_TURNS],
        ),
        ({"conversations": speakers}, "speakers", SAMPLE_TURNS),
        (
            {"instruction": "Hi", "input": "", "output": "Hello"},
            "instruction",
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "Add", "input": "1, 2", "output": 3},
            "instruction",
            [("user", "Add\n\n1, 2"), ("assistant", "3")],
        ),
        (
            {"instruction": "Hi", "response": "Hello"},
            "instruction_response",
            SAMPLE_TURNS,
        ),
        (
            {"system": None, "prompt": "Hi", "completion": "Hello"},
            "prompt_completion",
            SAMPLE_TURNS,
        ),
        ({"prompt": "Hi", "response": "Hello"}, "prompt_response", SAMPLE_TURNS),
        ({"question": "Hi", "answer": "Hello"}, "question_answer", SAMPLE_TURNS),
        ({"messages": [{"who": "user"}]}, None, []),
        ([1], None, []),
    ]
    rows = [
        (conv_id, 0, json.dumps(record)) for conv_id, (record, _, _) in enumerate(cases)
    ]
    normalized_df = normalize_turns(
        create_df(spark, [*rows, (-1, 0, "{broken"), (-2, 0, None)], RECORD_SCHEMA)
    )
    expected = [(conv_id, *case[1:]) for conv_id, case in enumerate(cases)] + [
        (-1, None, []),
        (-2, None, []),
    ]
    assert to_multiset(
        normalized_df.select("conv_id", "layout", "turns").collect()
    ) == to_multiset(expected)


def test_supports_custom_layout(spark):
    record_expr = (
        "named_struct('ask', named_struct('body', 'Hi'), 'reply', 'Hello') AS record"
    )
    records = spark.range(2).selectExpr("id AS conv_id", "0 AS position", record_expr)
    assert to_multiset(
        count_records_by_layout(records).drop("fingerprint")
    ) == to_multiset([(None, ["ask", "ask.body", "reply"], 2)])
    custom_layout = ChatLayout(
        "own", (FieldSource("user", "ask.body"), FieldSource("assistant", "reply"))
    )
    assert to_multiset(
        normalize_turns(records, [custom_layout]).select("turns").collect()
    ) == to_multiset(2 * [(SAMPLE_TURNS,)])


def test_adversarial_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.markers,
        *TEMPLATE.reserved,
        "\\",
        "<",
        "|im_end|>",
        "<\\/s>",
        "$0",
        "\n",
        "é🙂",
        " ",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(1 + conv_id % 6)
        ]
        for conv_id in range(200)
    }
    chats[200] = [("assistant", "é</s>" * 300_000)]
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in chats.items()
        for position, turn in enumerate(turns)
    ]
    formatted_df = format_chats(
        _create_turn_records_df(spark, rng.sample(rows, len(rows)))
    )
    expected = [
        (conv_id, turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in chats.items()
    ]
    assert to_multiset(_parse_formatted_chats(formatted_df).collect()) == to_multiset(
        expected
    )
    for row in formatted_df.collect():
        assert [row.text.count(marker) for marker in TEMPLATE.markers] == 3 * [
            len(chats[row.conv_id])
        ]
        assert not any(token in row.text for token in TEMPLATE.reserved)


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
    ]
    records = _create_turn_records_df(
        spark, [*rows, (None, 0, "assistant", None)]
    ).union(create_df(spark, [(2, 0, "?")], RECORD_SCHEMA))
    formatted_df = format_chats(records, part_records=None)
    turns = [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "z")]
    expected = [(1, turns, []), (None, [("assistant", "")], [""]), (2, [], [])]
    assert to_multiset(_parse_formatted_chats(formatted_df).collect()) == to_multiset(
        expected
    )
    assert to_multiset(formatted_df.select("conv_id", "n_unread")) == to_multiset(
        [(1, 0), (None, 0), (2, 1)]
    )


def test_splits_long_chat_into_parts(spark):
    records = _create_turn_records_df(
        spark, [(1, position, "assistant", str(position)) for position in range(25)]
    )
    parts = format_chats(records, part_records=10).orderBy("part").collect()
    assert [len(part.loss_spans) for part in parts] == [10, 10, 5]
    assert (
        "".join(part.text for part in parts)
        == format_chats(records, part_records=None).first().text
    )


@pytest.mark.parametrize("part_records", [10, None])
def test_plan_has_one_shuffle_and_no_python_udfs(spark, part_records):
    plan = get_executed_plan(
        audit_chats(
            format_chats(
                _create_turn_records_df(spark, [(1, 0, "user", "Hi")]),
                part_records=part_records,
            )
        )
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)
    assert audit_chats(format_chats(_create_turn_records_df(spark, []))).isEmpty()


@pytest.mark.parametrize("closing", ["\n", "##", "<|im_sep|>", "end\\"])
def test_rejects_markers_that_cannot_round_trip(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
