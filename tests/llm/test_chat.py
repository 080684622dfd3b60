"""Test that conversations round-trip through formatting and parsing. All chat turns are synthetic."""

import random

from pyspark.sql import functions as F

from plugmart.llm.chat import (
    MARKERS,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import assert_rows, executed_plan, create_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def read_back(spark, rows: list[tuple]) -> dict:
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    conversations = format_conversations(
        create_dataframe(spark, TURNS_SCHEMA, rows).withColumn("turns", F.lit("clash"))
    )
    parsed = conversations.select(
        "conv_id", parse_turns(formatted), extract_loss_texts(formatted, spans)
    )
    return {
        conv_id: ([tuple(turn) for turn in turns], loss_texts)
        for conv_id, turns, loss_texts in parsed.collect()
    }


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        ("system", "S"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "é</s>"),
        ("assistant", ""),
        ("tool", "[x]"),
    ]
    rows = [(1, turn, *pair) for turn, pair in enumerate(turns)]
    conversations = format_conversations(
        create_dataframe(spark, TURNS_SCHEMA, reversed(rows))
    )
    expected_text = r"<s>[SYS]S[/SYS][INST]a[MORE]b[/INST][ANSWER]é<\/s>[MORE]</s>[ROLE]tool[SAYS][x][/ROLE]"
    assert_rows(
        conversations,
        [(1, expected_text, 4, [{"start": 44, "end": 50}, {"start": 56, "end": 56}])],
    )
    plan = executed_plan(conversations)
    assert "Python" not in plan and plan.count("- Exchange ") == 1


def test_round_trips_texts_and_roles_containing_markers(spark):
    rng = random.Random(0)
    fragments = [
        *MARKERS,
        *[marker[1:] for marker in MARKERS],
        "<",
        "[",
        "\\",
        "\\\\",
        "$1",
        *filter(None, EDGE_CASE_TEXTS),
    ]
    roles = ["user", "assistant", "assistant", "system", "", "[SAYS]", "a</s>\n"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([1, 2, 3, 21, 22, 64, 3000])
    }
    conversations[9] = [("user", "[" + "\\" * 50_000), ("assistant", "long " * 100_000)]
    rows = [
        (conv_id, turn, *pair)
        for conv_id, turns in conversations.items()
        for turn, pair in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert read_back(spark, rows) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "assistant", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None,) * 4,
    ]
    expected_turns = [("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "z")]
    assert read_back(spark, rows) == {
        1: (expected_turns, ["z"]),
        None: ([("", "")], []),
    }
    assert read_back(spark, []) == {}


def test_turns_per_row_splits_long_conversations(spark):
    turns = create_dataframe(
        spark, TURNS_SCHEMA, [(1, turn, "user", str(turn)) for turn in range(3)]
    )
    parts = format_conversations(turns, turns_per_row=2).select("part", "formatted")
    assert_rows(parts, [(0, "<s>[INST]0[MORE]1[/INST]"), (1, "<s>[INST]2[/INST]")])
