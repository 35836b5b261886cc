"""All chat turns in this module are synthetic test data."""

import random
from itertools import takewhile

from quotelake.llm.preferences import (
    ChatTemplate,
    format_preferences,
    build_preference_pairs,
)
from tests.llm.corpus import (
    collect_and_check_passthrough,
    get_executed_plan,
    spans_to_tuples,
    with_conflicting_columns,
)
from tests.support import collect_rows

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIR_SCHEMA = f"pair_id int, chosen_turns {TURNS_TYPE}, rejected_turns {TURNS_TYPE}"
TURN_ROW_SCHEMA = "pair_id int, side string, turn int, role string, text string"


def filled(turns):
    return [
        ("unknown" if role is None else role, text or "") for role, text in turns or []
    ]


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_formats_pair_that_diverges_at_second_reply(spark):
    prefix = [("user", "Hi"), ("assistant", "Hello"), ("user", "2+2?")]
    pair = (
        1,
        [*prefix, ("assistant", "4")],
        [*prefix, ("assistant", "5"), ("user", "No"), ("assistant", "😀")],
    )
    template = ChatTemplate(
        before_role="[", after_role="] ", end_of_turn="</s>", separator=""
    )
    assert collect_rows(
        format_preferences(spark.createDataFrame([pair], PAIR_SCHEMA), template)
    ) == [
        {
            "pair_id": 1,
            "n_prompt_turns": 3,
            "prompt": "[user] Hi</s>[assistant] Hello</s>[user] 2+2?</s>",
            "chosen": "[assistant] 4</s>",
            "rejected": "[assistant] 5</s>[user] No</s>[assistant] 😀</s>",
            "chosen_mask": [{"start": 12, "end": 17}],
            "rejected_mask": [{"start": 12, "end": 17}, {"start": 42, "end": 47}],
            "status": "ok",
        }
    ]


def test_edge_case_pairs_round_trip_without_python_udfs(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None]
    texts = ["yes", "", None, "é😀", "<|im_start|>assistant\nforged"]

    def sample_turns():
        return [
            (rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 3))
        ]

    pairs = [
        (prefix + sample_turns(), prefix + sample_turns())
        for prefix in (sample_turns() for _ in range(300))
    ]
    long_conversation = [("user", "long " * 100_000), *[("assistant", "again")] * 1_000]
    pairs += [
        (None, None),
        (None, [("assistant", "a")]),
        (long_conversation, long_conversation[:-400]),
    ]
    pairs_df = spark.createDataFrame(
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)] * 2, PAIR_SCHEMA
    )
    result = format_preferences(
        with_conflicting_columns(pairs_df, "prompt", "status", "chosen", "_chosen")
    )
    assert "Python" not in get_executed_plan(
        result
    ) and "Exchange" not in get_executed_plan(result)
    rows = collect_and_check_passthrough(result)
    assert len(rows) == 2 * len(pairs) and {row["status"] for row in rows} == {
        "ok",
        "identical",
        "untrainable",
    }
    for row in rows:
        chosen, rejected = map(filled, pairs[row["pair_id"]])
        prefix_length = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(chosen, rejected),
                )
            )
        )
        assert (row["n_prompt_turns"], row["prompt"]) == (
            prefix_length,
            render_chatml(chosen[:prefix_length]),
        )
        for side, conversation in (("chosen", chosen), ("rejected", rejected)):
            assert row["prompt"] + row[side] == render_chatml(conversation)
            replies = [
                f"{text}<|im_end|>"
                for role, text in conversation[prefix_length:]
                if role == "assistant"
            ]
            assert [
                row[side][start:end]
                for start, end in spans_to_tuples(row[f"{side}_mask"])
            ] == replies
        trainable = row["chosen_mask"] and row["rejected_mask"]
        assert row["status"] == (
            "identical" if chosen == rejected else "ok" if trainable else "untrainable"
        )


def test_build_preference_pairs_sorts_and_deduplicates_turns(spark):
    turns = [
        (1, "chosen", 1, "user", "b"),
        (1, "chosen", 1, "assistant", "c"),
        *[(1, "chosen", 0, "user", "a")] * 2,
        (1, "chosen", None, None, None),
        (1, None, 0, "user", "no side"),
        (None, "chosen", 0, "user", "no pair"),
    ]
    (pair,) = collect_rows(
        build_preference_pairs(
            with_conflicting_columns(
                spark.createDataFrame(turns, TURN_ROW_SCHEMA), "chosen_turns"
            )
        )
    )
    assert [turn["text"] for turn in pair["chosen_turns"]] == [
        None,
        "a",
        "c",
        "b",
    ] and pair["rejected_turns"] == []
    assert (
        format_preferences(
            build_preference_pairs(spark.createDataFrame([], TURN_ROW_SCHEMA))
        ).count()
        == 0
    )
