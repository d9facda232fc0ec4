"""Test conversation repair against exhaustive search. All chat turns are synthetic; many are deliberately invalid."""

from itertools import product
from random import Random

import pytest

from tests.llm.chats import (
    SCHEMA,
    find_best_repair,
    group_by_conversation,
    reference_report,
)
from wakeline.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from wakeline.llm.turn_order import START, EditCosts, RepairPlanner, find_min_cost_paths

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def make_turn_rows(codes: str) -> list[tuple]:
    texts = (
        " " if code == "x" else f"Turn {turn}" + "." * code.islower()
        for turn, code in enumerate(codes)
    )
    return [
        (turn, ROLES[code.lower()], text)
        for turn, (code, text) in enumerate(zip(codes, texts))
    ]


def make_invalid_conversations() -> list[tuple]:
    rng, rows = Random(11), []
    roles = ["user", "assistant"] * 5 + ["system", "tool", "User", "agent", "", None]
    texts = [
        "Yes.",
        "Why? \n",
        "Go!",
        "Cut of",
        "",
        " \t\x0b",
        "\u00a0",
        "Stop.\u00a0",
        None,
    ]
    for conv_id, num_turns in [
        (None, 5),
        (0, 300),
        *((i, rng.randint(1, 9)) for i in range(1, 80)),
    ]:
        for i in range(num_turns):
            turn = rng.choice([i] * 8 + [i + 4, 2, -3, None])
            rows.append(
                (
                    conv_id,
                    turn,
                    rng.choice(roles),
                    rng.choice(texts + [f"Message {i % 90}."] * 14),
                )
            )
    return (
        rows
        + rows[100:110]
        + [(90, 1, "user", "Again.")] * 40
        + [(91, None, "user", "word " * 200_000)]
    )


def test_planner_matches_reference_for_all_short_conversations():
    planner = RepairPlanner(EditCosts())
    for codes in (
        "".join(sequence)
        for length in range(1, 5)
        for sequence in product("suaoxUS", repeat=length)
    ):
        assert (
            planner.plan(codes)[:2] == find_best_repair(make_turn_rows(codes))[1::-1]
        ), codes


def test_concatenated_segment_plans_match_full_plan():
    rng = Random(2)
    planner = RepairPlanner(EditCosts())
    for _ in range(200):
        segments = [
            "".join(rng.choices("uauauasoxUA", k=rng.randint(1, 12)))
            for _ in range(rng.randint(2, 9))
        ]
        path = find_min_cost_paths(
            [planner.summarize(segment) for segment in segments], planner.final, [START]
        )[START]
        boundary_states = [START, *(transition.state for transition in path[:-1]), None]
        edits = "".join(
            planner.plan(*args).edits
            for args in zip(segments, boundary_states, boundary_states[1:])
        )
        assert edits == find_best_repair(make_turn_rows("".join(segments)))[1]


def test_edit_costs_determine_repair_plan():
    assert RepairPlanner(EditCosts()).plan("uaa").edits == "KKIK"
    assert RepairPlanner(EditCosts(delete=1)).plan("uaa").edits == "KDK"


@pytest.mark.parametrize("stretch_rows", [7, 4096])
def test_report_and_repaired_turns_match_reference(spark, stretch_rows):
    rows = make_invalid_conversations()
    conflicting_columns = [
        f"'own' AS {name}"
        for name in ("stretch", "whole", "source", "row", "fault", "cost")
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", *conflicting_columns)
    segments = repair_conversations(turns_df, stretch_rows=stretch_rows)
    conversations = group_by_conversation(rows)

    report = build_repair_report(segments).collect()
    assert len(report) == len(conversations)
    assert {row[0]: row[1:] for row in report} == {
        key: reference_report(turns) for key, turns in conversations.items()
    }
    actual = [
        (row.conv_id, row.position, row.role, row.text)
        for row in get_repaired_turns(segments).collect()
    ]
    expected = [
        (key, position, *turn)
        for key, turns in conversations.items()
        for position, turn in enumerate(find_best_repair(turns)[2])
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_distinguishes_long_texts_with_same_turn_and_prefix_regardless_of_partitioning(
    spark,
):
    rows = [(1, 0, "user", f"{'The same start. ' * 9}End {i % 12}.") for i in range(30)]
    forward_report, reversed_report = (
        build_repair_report(
            repair_conversations(
                spark.createDataFrame(input_rows, SCHEMA).repartition(num_partitions)
            )
        ).collect()
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert forward_report == reversed_report and forward_report[0].duplicate == 18


def test_empty_input_produces_empty_report(spark):
    assert build_repair_report(
        repair_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
