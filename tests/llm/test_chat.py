"""Test conversation validation, formatting and lossless parsing on synthetic turns."""

import random
from dataclasses import replace
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from loanlens.llm.chat import (
    INSTRUCT_TEMPLATE,
    START_STATE,
    ChatTemplate,
    Role,
    format_turns,
    join_turns,
)
from loanlens.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal, evaluate, get_physical_plan

_CONTENT_FRAGMENTS = [
    *INSTRUCT_TEMPLATE.controls,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "$1",
    "\n",
    "é",
]


def _create_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def test_formats_conversation_with_loss_on_assistant_text_only(spark):
    rows = [
        (1, 2, "assistant", "Bye</s>"),
        (1, 0, "system", None),
        (1, 1, "user", "Hi"),
    ]
    examples = join_turns(format_turns(_create_turns_df(spark, rows)))
    (example,) = examples.collect()
    assert example.text == "<s>[SYSTEM][/SYSTEM][INST]Hi[/INST][ANSWER]Bye<\\/s></s>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        "Bye<\\/s>"
    ]
    assert (example.valid_order, example.first_invalid_turn, example.complete) == (
        True,
        None,
        True,
    )
    assert "Python" not in get_physical_plan(examples)


@settings(max_examples=3)
@given(
    st.lists(
        st.lists(st.sampled_from(_CONTENT_FRAGMENTS), max_size=8).map("".join),
        min_size=200,
    )
)
def test_escapes_all_control_strings_reversibly(spark, texts):
    escaped = INSTRUCT_TEMPLATE.escape(col("value"))
    results = evaluate(
        spark, array(escaped, INSTRUCT_TEMPLATE.unescape(escaped)), texts, "string"
    )
    assert [unescaped_text for _, unescaped_text in results] == texts
    assert not any(
        control in escaped_text
        for escaped_text, _ in results
        for control in INSTRUCT_TEMPLATE.controls
    )


def _brute_force(rows) -> list[tuple]:
    def sort_key(row):
        return row[0] or 0, row[1] is None, row[1], row[2] or "", row[3] or ""

    expected = []
    for conv_id, turns in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in turns]
        roles = [
            INSTRUCT_TEMPLATE.roles.get(role, INSTRUCT_TEMPLATE.unknown)
            for role, _ in messages
        ]
        states = [START_STATE, *(role for role, _ in messages)]
        invalid_turns = [
            i for i, role in enumerate(roles) if states[i] not in role.follows
        ]
        expected.append(
            (
                conv_id,
                messages,
                not invalid_turns,
                min(invalid_turns, default=None),
                roles[-1].may_end,
            )
        )
    return expected


@pytest.mark.parametrize("block_turns", [2, 4096])
def test_validates_and_parses_edge_case_conversations_across_block_sizes(
    spark, block_turns
):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 3 + ["system", "tool", None, "[SAYS]narrator"]
    value_pools = (
        [None, *range(1, 40)],
        [None, *range(-3, 9)],
        roles,
        [*EDGE_CASE_TEXTS[:-1], *_CONTENT_FRAGMENTS],
    )
    rows = [tuple(map(rng.choice, value_pools)) for _ in range(150)]
    rows += rows[:10] + [
        (99, i, ("user", "assistant")[i % 2], str(i)) for i in range(300)
    ]
    rows.append((100, 0, "user", EDGE_CASE_TEXTS[-1]))
    examples = join_turns(
        format_turns(_create_turns_df(spark, rows), block_turns=block_turns)
    )
    parsed = INSTRUCT_TEMPLATE.parse(col("text"))
    actual = examples.select(
        "conv_id", parsed, "valid_order", "first_invalid_turn", "complete"
    )
    assert sorted(actual.collect(), key=lambda row: row.conv_id or 0) == _brute_force(
        rows
    )


def test_supports_custom_template(spark):
    question_role = Role("<|q|>", "<|end|>", follows=(START_STATE,))
    answer_role = Role(
        "<|a|>", "<|end|>", ("q",), may_end=True, loss=True, closing_loss=True
    )
    roles = {"q": question_role, "a": answer_role}
    template = ChatTemplate("<|go|>", roles, Role("<|x|>", "<|end|>"), "<|:|>")
    turns = _create_turns_df(spark, [(1, 0, "q", "<|a|>"), (1, 1, "a", "b")])
    examples = join_turns(format_turns(turns, template))
    assert_rows_equal(
        examples.select("text", "segments.loss"),
        [("<|go|><|q|><\\|a|><|end|><|a|>b<|end|>", [False] * 4 + [True] * 2)],
    )


@pytest.mark.parametrize("begin", ["<", "<<s>>", "[INST]", "[INST]x", "<\\s>"])
def test_rejects_ambiguous_template(begin):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, begin=begin)


def test_empty_input_returns_no_examples(spark):
    assert join_turns(format_turns(_create_turns_df(spark, []))).isEmpty()
