"""Tests for preference formatting against fixed examples and a plain Python reference.

All chat turns are synthetic.
"""

import random
import re
from itertools import takewhile

from handover.llm.preferences import ChatTemplate, format_preferences, collect_messages
from tests.comparison import get_physical_plan
from tests.llm.corpus import with_conflicting_columns

MESSAGES_TYPE = "array<struct<role: string, text: string>>"
PAIRS_SCHEMA = f"id long, chosen {MESSAGES_TYPE}, rejected {MESSAGES_TYPE}"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_messages(messages):
    text, spans = "", []
    for role, content in messages:
        text += f"<|im_start|>{role}\n"
        if role == "assistant":
            spans.append((len(text), len(text) + len(content) + len("<|im_end|>")))
        text += f"{content}<|im_end|>\n"
    return text, spans


def test_formats_pair_with_custom_template(spark):
    prompt = [("user", "Hi"), ("bot", "Yes?"), ("user", "2+2?")]
    pair = (
        1,
        [*prompt, ("bot", "4🙂"), ("user", "Sure?"), ("bot", "Yes")],
        [*prompt, ("bot", "5")],
    )
    template = ChatTemplate("[", "] ", ".", " ", trained_role="bot")
    row = format_preferences(
        spark.createDataFrame([pair], PAIRS_SCHEMA), template
    ).first()
    assert (row.prompt_turns, row.prompt) == (3, "[user] Hi. [bot] Yes?. [user] 2+2?. ")
    assert (row.chosen, row.rejected) == (
        "[bot] 4🙂. [user] Sure?. [bot] Yes. ",
        "[bot] 5. ",
    )
    assert [row.chosen[start:end] for start, end in row.chosen_mask] == ["4🙂.", "Yes."]
    assert row.rejected_mask == [(6, 8)] and row.trainable


def test_random_and_edge_case_pairs_match_python_reference(spark):
    rng = random.Random(9)

    def generate_turns():
        roles = ["user", "assistant", "assistant", None]
        texts = ["a", "é🙂", "", None, "<|im_end|>"]
        return [
            (rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 3))
        ]

    pairs = [
        (None, None),
        ([], None),
        ([None], [("user", "x")]),
        ([("assistant", "x" * 10**6)], []),
    ]
    pairs += [
        (prompt + generate_turns(), prompt + generate_turns())
        for prompt in (generate_turns() for _ in range(300))
    ]
    rows = [(i, *pair) for i, pair in enumerate(pairs)] * 2
    result_df = format_preferences(
        with_conflicting_columns(
            spark.createDataFrame(rows, PAIRS_SCHEMA), "prompt", "role"
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        chosen, rejected = (
            [
                (turn and turn[0] or "unknown", turn and turn[1] or "")
                for turn in messages or []
            ]
            for messages in pairs[row.id]
        )
        prefix_len = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(chosen, rejected)))
        )
        assert (row.prompt_turns, row.prompt) == (
            prefix_len,
            render_messages(chosen[:prefix_len])[0],
        )
        assert (row.chosen, row.chosen_mask) == render_messages(chosen[prefix_len:])
        assert (row.rejected, row.rejected_mask) == render_messages(
            rejected[prefix_len:]
        )
        assert (
            row.trainable == bool(row.chosen_mask and row.rejected_mask)
            and row.role == "mine"
        )


def test_collect_messages_sorts_and_deduplicates_turns(spark):
    turns = [
        (1, 2, "b", "z"),
        (1, 2, "b", "z"),
        (1, 2, "a", None),
        (1, 0, None, "x"),
        (1, None, "c", ""),
    ]
    df = spark.createDataFrame([*turns, (None, 0, "a", "lost")], TURNS_SCHEMA)
    expected = [("c", ""), (None, "x"), ("a", None), ("b", "z")]
    assert collect_messages(with_conflicting_columns(df, "messages")).collect() == [
        (1, expected)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_messages(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
    assert format_preferences(spark.createDataFrame([], PAIRS_SCHEMA)).collect() == []
