"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from ledgerfold.llm.chat import (
    EXAMPLES_PER_BLOCK,
    ChatTemplate,
    expand_replies,
    expand_replies_by_length,
    compute_control_totals,
    trainable_text,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *ChatTemplate().controls,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "|turn|>",
    "$1",
    "\n",
    "😀",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_becomes_example_with_preceding_turns(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Yes</s>"),
        ("user", "And?"),
        ("assistant", "No"),
    ]
    turns = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate([*messages, messages[0]])], TURN_SCHEMA
    )
    first = "<|turn|>user<|text|>Hi</s><|turn|>assistant<|text|>Yes<\\/s></s>"
    second = first + "<|turn|>user<|text|>And?</s><|turn|>assistant<|text|>No</s>"
    examples = expand_replies(turns).select("n_turns", "text", trainable_text())
    assert sorted(examples.collect()) == [(2, first, "Yes</s>"), (4, second, "No")]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "assistant<|text|>"]
    texts = [
        None,
        "",
        "long " * 5000,
        *("".join(rng.choices(FRAGMENTS, k=6)) for _ in range(300)),
    ]
    conv_ids = [None, *range(40), *[99] * 20]
    rows = [
        (rng.choice(conv_ids), rng.choice([None, *range(9)]), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:20]
    turns = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS turns", "2 AS n_turns"
    )
    actual = (
        compute_control_totals(expand_replies(turns, keep_unanswered=True))
        .drop("formatted_chars")
        .collect()
    )

    expected = set()
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (n is None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in conv_turns)
        loss_text = "".join(
            text for _, _, role, text in conv_turns if role == "assistant"
        )
        expected.add(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert len(actual) == len(expected) and set(actual) == expected


def test_only_multi_block_conversations_are_reshuffled(spark):
    sizes = [1, EXAMPLES_PER_BLOCK, EXAMPLES_PER_BLOCK + 1, 3 * EXAMPLES_PER_BLOCK]
    rows = [
        (size, n, "assistant", f"reply {n}")
        for size in sizes
        for n in range(1, size + 1)
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA)
    actual = expand_replies(turns).select(
        "conv_id", "n_turns", "is_last", trainable_text()
    )
    assert sorted(actual.collect()) == [
        (size, n, n == size, text) for size, n, _, text in rows
    ]

    single_block_totals = compute_control_totals(expand_replies_by_length(turns)[0])
    assert (
        single_block_totals._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    assert sorted(row.conv_id for row in single_block_totals.collect()) == sizes[:2]


def test_empty_or_unanswered_input_yields_no_examples(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Anyone?")], TURN_SCHEMA)
    assert expand_replies(turns).isEmpty()
    assert compute_control_totals(
        expand_replies(turns.limit(0), keep_unanswered=True)
    ).isEmpty()


def test_rejects_markers_that_allow_injection_across_boundaries():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="###")
