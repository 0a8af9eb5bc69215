"""Tests for chat snapshot deduplication and rendering against a pairwise reference. All chats are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from clickledger.llm.chats import format_chats
from tests.llm.corpus import get_executed_plan, make_df, with_conflicting_columns
from tests.tables import collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


@pytest.mark.parametrize("part_turns", [1_024, 2])
def test_drops_duplicate_and_prefix_conversations_for_any_part_size(spark, part_turns):
    rng = random.Random(12)
    message_pool = [("user", "hi"), ("assistant", "hi"), ("assistant", "é😀")]
    chats = [rng.choices(message_pool, k=rng.randint(1, 6)) for _ in range(250)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(chats)
        for turn, message in zip(
            sorted(rng.sample(range(-4, 9), len(messages))), messages
        )
    ]
    rng.shuffle(rows)
    result = format_chats(
        make_df(spark, rows + rows[:50], TURNS_SCHEMA), part_turns=part_turns
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))

    actual = {}
    for row in sorted(result.collect()):
        text, targets, n_parts, *_ = actual.get(row.conv_id, ("", [], 0))
        assert row.part == n_parts and row.text.count("<|im_start|>") <= part_turns
        targets = targets + [row.text[start:end] for start, end in row.trained_spans]
        actual[row.conv_id] = (
            text + row.text,
            targets,
            n_parts + 1,
            row.n_turns,
            row.n_copies,
        )
    expected = {}
    for conv_id, messages in enumerate(chats):
        is_prefix = any(
            len(other) > len(messages) and other[: len(messages)] == messages
            for other in chats
        )
        if chats.index(messages) == conv_id and not is_prefix:
            responses = [
                f"{text}<|im_end|>\n" for role, text in messages if role == "assistant"
            ]
            expected[conv_id] = (
                render_chatml(messages),
                responses,
                len(messages),
                chats.count(messages),
            )
    assert {
        conv_id: (text, targets, *counts)
        for conv_id, (text, targets, _, *counts) in actual.items()
    } == expected


def test_handles_nulls_tied_turns_and_long_texts(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, "user", "last"),
        (1, 7, None, None),
        (None, 0, "user", "nobody's"),
        (4, 0, "user", long_text),
    ]
    rows += [
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (3, 5, "user", "b"),
        (3, 5, "user", "a"),
    ]
    rows += [(5, 0, "ab", "c"), (6, 0, "a", "bc")]
    result = format_chats(
        with_conflicting_columns(
            make_df(spark, rows, TURNS_SCHEMA), "part", "digest", "block", "n_turns"
        )
    )
    null_row, tied_row, *other_rows = collect_sorted_tuples(
        result, "conv_id", "n_copies", "text"
    )
    assert null_row == (1, 1, render_chatml([("unknown", ""), ("user", "last")]))
    assert tied_row in [
        (2, 2, render_chatml(("user", text) for text in order))
        for order in ("ab", "ba")
    ]
    single_turn_chats = {4: ("user", long_text), 5: ("ab", "c"), 6: ("a", "bc")}
    assert other_rows == [
        (conv_id, 1, render_chatml([message]))
        for conv_id, message in single_turn_chats.items()
    ]


def test_empty_table(spark):
    assert format_chats(make_df(spark, [], TURNS_SCHEMA)).collect() == []
