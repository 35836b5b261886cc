"""Rendering preference pairs (a chosen and a rejected conversation) as one prompt and two completions.

Uses only native column expressions, so no rows are serialized to Python.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from quotelake.llm.spans import SPANS_TYPE
from quotelake.operators.lookup import unique_column_name

SIDES = ("chosen", "rejected")
_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `before_role`, role, `after_role`, text, `end_of_turn`, `separator`; ChatML by default.

    The loss mask covers the text and `end_of_turn` of turns whose role is in `trained_roles`.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)
    missing_role: str = "unknown"


def build_preference_pairs(turns: DataFrame) -> DataFrame:
    """Aggregate rows of `pair_id`, `side`, `turn`, `role` and `text` into one row per pair for `format_preferences`.

    Duplicate rows count once. Turns are ordered by `turn` (nulls first), then role and text. Rows
    with a null `pair_id`, or a `side` other than 'chosen' or 'rejected', are dropped.
    """
    turn = struct("turn", "role", "text")
    side_aggs = [
        sort_array(collect_set(when(col("side") == side, turn))).alias(f"{side}_turns")
        for side in SIDES
    ]
    return (
        turns.filter(isnotnull("pair_id") & col("side").isin(*SIDES))
        .groupBy("pair_id")
        .agg(*side_aggs)
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace `chosen_turns` and `rejected_turns`, arrays of `role` and `text` structs, with training columns.

    - `n_prompt_turns` and `prompt`: the longest common prefix of turns, rendered once.
    - `chosen` and `rejected`: the remaining turns. The prompt plus a completion is the full conversation.
    - `chosen_mask` and `rejected_mask`: the loss mask spans of each completion, in code points.
    - `status`: 'identical' if the conversations are equal, 'untrainable' if either mask is empty, else 'ok'.

    Null conversations and texts are treated as empty, and a null role defaults to the template's `missing_role`.
    Nothing is truncated, each input row gives one output row, and existing columns with these names are replaced.
    """
    chosen, rejected = (col(f"{side}_turns") for side in SIDES)
    pairs = pairs.withColumns(
        {
            f"{side}_turns": _fill_turn_defaults(col(f"{side}_turns"), template)
            for side in SIDES
        }
    )
    turn_matches = array_append(
        zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right)), False
    )
    pairs = pairs.withColumn(
        "n_prompt_turns", (array_position(turn_matches, False) - 1).cast("int")
    )
    n_prompt_turns = col("n_prompt_turns")
    completion_cols = {side: unique_column_name(pairs, side) for side in SIDES}
    pairs = pairs.withColumns(
        {
            completion_cols[side]: F.slice(
                f"{side}_turns", n_prompt_turns + 1, size(f"{side}_turns")
            )
            for side in SIDES
        }
    )
    rendered = pairs.withColumns(
        {
            "prompt": _render_turns(F.slice(chosen, 1, n_prompt_turns), template),
            **{
                side: _render_turns(col(completion_cols[side]), template)
                for side in SIDES
            },
            **{
                f"{side}_mask": _mask(col(completion_cols[side]), template)
                for side in SIDES
            },
        }
    )
    has_empty_mask = least(*(size(f"{side}_mask") for side in SIDES)) == 0
    status = (
        when(chosen == rejected, "identical")
        .when(has_empty_mask, "untrainable")
        .otherwise("ok")
    )
    return rendered.withColumn("status", status).drop(
        "chosen_turns", "rejected_turns", *completion_cols.values()
    )


def _fill_turn_defaults(turns: Column, template: ChatTemplate) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(template.missing_role))
        text = coalesce(turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    return coalesce(transform(turns, fill_nulls), array().cast(_TURNS_TYPE))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render(turn: Column) -> Column:
        suffix = lit(template.end_of_turn + template.separator)
        return concat(
            lit(template.before_role),
            turn["role"],
            lit(template.after_role),
            turn["text"],
            suffix,
        )

    return array_join(transform(turns, render), "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    """Compute loss mask spans from lengths, so template markers inside a text can't shift or inject a span."""

    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = (
            acc["offset"]
            + len(template.before_role + template.after_role)
            + length(turn["role"])
        )
        end = start + length(turn["text"]) + len(template.end_of_turn)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            turn["role"].isin(*template.trained_roles), extended_spans
        ).otherwise(acc["spans"])
        return struct(
            (end + len(template.separator)).alias("offset"), spans.alias("spans")
        )

    initial = struct(
        lit(0).cast("bigint").alias("offset"), array().cast(SPANS_TYPE).alias("spans")
    )
    return aggregate(turns, initial, accumulate_turn)["spans"]
