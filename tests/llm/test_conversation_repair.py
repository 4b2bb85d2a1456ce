"""Tests for conversation repair. All conversations are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.support import sha256, create_turns_df
from tests.support import assert_same_rows, records, rows
from tripflow.llm import tables
from tripflow.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
)
from tripflow.llm.conversations import segment_conversations
from tripflow.llm.summaries import summarize_repairs
from tripflow.llm.turn_edits import (
    CLOSING,
    END,
    START,
    EditCosts,
    compose_steps,
    find_shortest_path,
    plan_edits,
    build_steps,
)

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
SHAPES = st.text("suaoxSUAO", max_size=9)


def generate_malformed_turns(
    seed: int, num_conversations: int, max_turns: int
) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    texts = [None, "", " \x0b\n", "Yes.", "Yes.", "Well", "Oh!\r\n", "é? ", "a\nb."]
    return [
        (
            conv_id,
            rng.choice([None, turn - 1, *[turn] * 6, turn + 3]),
            rng.choice(roles),
            text,
        )
        for conv_id in [None, *range(num_conversations)]
        for turn in range(rng.randint(1, max_turns))
        for text in [rng.choice([*texts, *[f"Turn {turn}."] * 9])]
    ]


def expected_summaries(turns: list[tuple]) -> list[dict]:
    repairs = {
        conv_id: plain.repair(chat)
        for conv_id, chat in plain.group_conversations(turns).items()
    }
    return [
        {"conv_id": key, **repair, "repaired_sha256": sha256(repair["lines"])}
        for key, repair in repairs.items()
    ]


@given(
    SHAPES,
    st.sampled_from(
        [
            EditCosts(),
            EditCosts(1, 1, 1, 0),
            EditCosts(5, 2, 1, 3),
            EditCosts(0, 0, 4, 1),
        ]
    ),
)
@settings(deadline=None, max_examples=400)
def test_plan_edits_minimizes_cost_and_breaks_ties_in_ascii_order(shape, costs):
    texts = [
        "" if code == "x" else f"{index}{'' if code.isupper() else '.'}"
        for index, code in enumerate(shape)
    ]
    turns = [
        (index, ROLES[code.lower()], texts[index]) for index, code in enumerate(shape)
    ]
    plan = plan_edits(shape + CLOSING, START, END, costs)
    assert (plan["cost"], plan["audit"]) == plain.best_edits(turns, **costs._asdict())[
        :2
    ]


@given(st.lists(SHAPES.filter(bool), min_size=1, max_size=6))
@settings(deadline=None, max_examples=200)
def test_segmented_audit_matches_unsegmented_audit(shapes):
    shapes[-1] += CLOSING
    path = find_shortest_path(
        [compose_steps(build_steps(shape, EditCosts())) for shape in shapes], START, END
    )
    audits = (
        plan_edits(shape, edge.entry, edge.exit, EditCosts())["audit"]
        for shape, edge in zip(shapes, path)
    )
    assert (
        "".join(audits) == plan_edits("".join(shapes), START, END, EditCosts())["audit"]
    )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief"),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "assistant", "Hello to you."),
        (5, "assistant", "Bye."),
        (6, "assistant", " "),
    ]
    repaired_df = repair_conversations(
        create_turns_df(spark, [(9, *turn) for turn in reversed(turns)])
    )
    (repair,) = records(repaired_df)
    expected = [*turns[:2], turns[3], (None, "user", ""), turns[4]]
    assert [tuple(turn.values()) for turn in repair.pop("turns")] == expected
    assert rows(explode_repaired_turns(repaired_df)) == [
        (9, index, *turn[1:]) for index, turn in enumerate(expected)
    ]
    fault_counts = {"gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3}
    assert repair == {
        "conv_id": 9,
        "segment": 0,
        "n_segments": 1,
        "audit": "KKDKIKD",
        "cost": 9,
        **fault_counts,
    }


@pytest.mark.parametrize("segment_turns", [3, 1024])
def test_repair_matches_reference_regardless_of_segment_size(spark, segment_turns):
    turns = [
        *generate_malformed_turns(1, 60, 14),
        (70, 0, "user", "long " * 200_000),
        (70, 1, "assistant", "Quite."),
    ]
    clashing_columns = [
        "turns",
        "segment",
        "conversation",
        "said",
        "weight",
        "cost",
        "audit",
    ]
    repaired_df = repair_conversations(
        create_turns_df(spark, turns, clashing_columns), segment_turns=segment_turns
    )
    assert_same_rows(summarize_repairs(repaired_df), expected_summaries(turns))


def test_skewed_conversation_is_split_into_bounded_segments(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    skewed_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "7L conv_id", "if(id < 20000, null, id) turn", "'user' role"
    )
    turns_df = skewed_df.withColumn("text", F.lit("Hi.")).union(
        create_turns_df(spark, [(8, 0, "user", "")])
    )
    unsegmented_df, segmented_df = segment_conversations(turns_df, 500)
    assert rows(unsegmented_df.select("conv_id", "n_turns")) == [(8, 1)]
    sizes_df = segmented_df.select(
        "segment", "n_segments", "turns_before", "n_turns", F.size("turns")
    )
    assert_same_rows(
        sizes_df, [(segment, 60, 500 * segment, 30_000, 500) for segment in range(60)]
    )


def test_handles_extreme_turn_numbers_and_empty_input(spark):
    turns = [
        (1, -(2**63), "user", "A."),
        (1, 2**63 - 1, "assistant", "B."),
        (2, 2**63 - 1, "user", ""),
    ]
    repaired_df = repair_conversations(create_turns_df(spark, turns)).select(
        "conv_id", "gaps", "audit", F.size("turns")
    )
    assert_same_rows(repaired_df, [(1, None, "KK", 2), (2, 0, "D", 0)])
    assert (
        rows(summarize_repairs(repair_conversations(create_turns_df(spark, [])))) == []
    )


def test_rejects_zero_insert_cost(spark):
    with pytest.raises(ValueError, match="inserting must cost"):
        repair_conversations(create_turns_df(spark, []), EditCosts(insert=0))
