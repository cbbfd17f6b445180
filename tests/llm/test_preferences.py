"""Tests for preference pair formatting, using synthetic conversations."""

from __future__ import annotations

from collections import defaultdict
from os.path import commonprefix
from random import Random

from pyspark.sql.functions import lit

from reelhouse.llm.preferences import SIDES, ChatTemplate, format_preferences
from reelhouse.operators.frames import create_literal_df
from tests.llm.corpora import get_python_operators
from tests.support import collect_sorted_rows

MINIMAL_TEMPLATE = ChatTemplate("<", ":", ">", "")


def make_turns_df(spark, rows):
    df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(["prompt", "chosen", "agree", "part"], lit("extra"))
    )


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    Random(1).shuffle(rows)
    return make_turns_df(spark, rows)


def render_conversation(conversation) -> str:
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


def test_prompts_and_masks_match_reference_without_python_operators(spark):
    rng = Random(11)

    def generate_turns():
        roles = ["user", "assistant"]
        texts = ["Hi", "", "é\U0001f600\n"]
        return [
            (rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 4))
        ]

    pairs = [
        (prefix + generate_turns(), prefix + generate_turns())
        for prefix in (generate_turns() for _ in range(300))
    ]
    baseline, _ = get_python_operators(spark)
    formatted_df = format_preferences(
        *(make_conversations_df(spark, side) for side in zip(*pairs)), turns_per_row=3
    )
    parts_by_conv_id = defaultdict(list)
    for part in formatted_df.orderBy("part").collect():
        parts_by_conv_id[part.conv_id].append(part)
    assert get_python_operators(spark, baseline)[1] == []

    for conv_id, pair in enumerate(pairs):
        parts, prompt_turns = parts_by_conv_id[conv_id], commonprefix(pair)
        assert "".join(part.prompt for part in parts) == render_conversation(
            prompt_turns
        )
        assert sum(part.prompt_turns for part in parts) == len(prompt_turns)
        replies_by_side = []
        for side, conversation in zip(SIDES, pair):
            completion = conversation[len(prompt_turns) :]
            assert "".join(part[side] for part in parts) == render_conversation(
                completion
            )
            loss_spans = [
                part[side][a:b] for part in parts for a, b in part[f"{side}_mask"]
            ]
            assert loss_spans == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
            replies_by_side.append(loss_spans)
        expected_status = (
            "identical"
            if pair[0] == pair[1]
            else "ok" if all(replies_by_side) else "no_reply"
        )
        assert all(part.status == expected_status for part in parts)


def test_handles_null_duplicate_and_long_turns(spark):
    long_text = "x" * 1_000_000
    shared_rows = [
        (1, 0, None, None),
        (1, None, "user", "lost"),
        (None, 0, "user", "lost"),
    ]
    chosen_df = make_turns_df(
        spark, [*shared_rows * 2, (1, 5, "assistant", "a"), (1, 5, "assistant", "b")]
    )
    rejected_df = make_turns_df(spark, [*shared_rows, (1, 5, "assistant", long_text)])
    (pair,) = format_preferences(chosen_df, rejected_df, MINIMAL_TEMPLATE).collect()
    assert pair[:7] == (
        1,
        0,
        "ok",
        1,
        "<unknown:>",
        "<assistant:b>",
        f"<assistant:{long_text}>",
    )
    assert (pair.chosen_mask, pair.rejected_mask) == ([(11, 13)], [(11, 1_000_012)])


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            format_preferences(make_turns_df(spark, []), make_turns_df(spark, []))
        )
        == []
    )
