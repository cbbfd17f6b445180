"""Format preference pairs as a shared prompt and two masked completions, without UDFs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelhouse.operators.joins import lookup_join
from reelhouse.storage.scratch import spill

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `turn_start`, role, `role_end`, text, `turn_end` and `separator`."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        role = coalesce(turn["role"], lit(self.unknown_role))
        return concat(lit(self.turn_start), role, lit(self.role_end))

    def render(self, turns: Column) -> Column:
        suffix = lit(self.turn_end + self.separator)
        texts = transform(
            turns, lambda turn: concat(self.header(turn), turn["text"], suffix)
        )
        return array_join(texts, "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the spans in `render(turns)` of each `trained_role` text and its `turn_end`."""

        def merge_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self.header(turn))
            end = start + length(turn["text"]) + len(self.turn_end)
            span = struct(start.alias("start"), end.alias("end"))
            appended = array_append(acc["spans"], span)
            spans = when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
        return aggregate(turns, initial_state, merge_turn)["spans"]


def _align_turns(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Align both sides into one row per `conv_id` and `turn`.

    Matching content goes in `prompt`; differing content goes in `chosen` and `rejected`.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    content = struct(col("role").cast("string").alias("role"), text.alias("text"))
    chosen_turns, rejected_turns = (
        turns.select("conv_id", "turn", content.alias(side)).dropna()
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    sides_match = col("chosen").eqNullSafe(col("rejected"))
    return (
        chosen_turns.unionByName(rejected_turns, allowMissingColumns=True)
        .groupBy("conv_id", "turn")
        .agg(*(F.max(side).alias(side) for side in SIDES))
        .select(
            "conv_id",
            "turn",
            when(sides_match, col("chosen")).alias("prompt"),
            *(when(~sides_match, col(side)).alias(side) for side in SIDES),
            sides_match.alias("agree"),
        )
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 4096,
) -> DataFrame:
    """Build preference pairs from two tables of turns (`conv_id`, 0-based `turn`, `role`, `text`).

    Turns before the sides first diverge are rendered once as `prompt` and counted in
    `prompt_turns`. The remaining turns become the `chosen` and `rejected` completions.
    `chosen_mask` and `rejected_mask` list the half-open code point spans of each completion that
    contribute to the loss. `status` is `identical` if the sides never diverge, `no_reply` if a
    completion has no `trained_role` turn (e.g. when one side is missing), and `ok` otherwise.

    Each conversation produces a row with `part` 0. To bound row size, turns beyond `turns_per_row`
    are split into additional parts, whose three text columns continue those of the previous part.

    Turns with a null `conv_id` or `turn` are dropped. Each side's turns are deduplicated by keeping
    the maximum by role and text. Null text is treated as empty, and a null role is rendered as
    `unknown_role`. Other columns are ignored.
    """
    turns = spill(_align_turns(chosen, rejected))
    turn = col("turn")
    first_diff_turn = F.min(when(~col("agree"), col("turn")))

    def has_reply(side: str) -> Column:
        is_trained_role = (
            coalesce(f"{side}.role", "prompt.role") == template.trained_role
        )
        return F.max(when(is_trained_role, turn)) >= first_diff_turn

    status = (
        when(first_diff_turn.isNull(), "identical")
        .when(has_reply("chosen") & has_reply("rejected"), "ok")
        .otherwise("no_reply")
    )
    conv_summary = turns.groupBy("conv_id").agg(
        first_diff_turn.alias("fork"), status.alias("status")
    )

    def collect_sorted_turns(content: Column) -> Column:
        indexed_content = when(
            content.isNotNull(), struct(turn, content.alias("content"))
        )
        return sort_array(collect_list(indexed_content))["content"]

    is_prompt = col("fork").isNull() | (turn < col("fork"))
    completions = {side: when(~is_prompt, coalesce(side, "prompt")) for side in SIDES}
    part = floor(greatest(turn, lit(0)) / turns_per_row).alias("part")
    return (
        lookup_join(turns, conv_summary, "conv_id")
        .groupBy("conv_id", part, "status")
        .agg(
            collect_sorted_turns(when(is_prompt, col("prompt"))).alias("prompt"),
            *(
                collect_sorted_turns(content).alias(side)
                for side, content in completions.items()
            ),
        )
        .select(
            "conv_id",
            "part",
            "status",
            size("prompt").alias("prompt_turns"),
            *(template.render(col(name)).alias(name) for name in ("prompt", *SIDES)),
            *(template.loss_spans(col(side)).alias(f"{side}_mask") for side in SIDES),
        )
    )
