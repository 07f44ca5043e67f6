"""Test conversation repair against exhaustive search. All chat turns are synthetic."""

import random
import re
from dataclasses import asdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from linkrank.llm.conversations.lattice import EditCosts, LatticeSolver
from linkrank.llm.conversations.repair import (
    repair_conversations,
    summarize_repairs,
    apply_edits,
)
from tests.llm import chats
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, collect_sorted

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "agent", "User", "tool", "", None]
CUSTOM_COSTS = EditCosts(rerole=3, delete=4, insert=1, truncated=2)


def make_turns_df(spark, rows, schema=SCHEMA):
    turns = with_conflicting_columns(make_df(spark, rows, schema).repartition(3))
    return turns.withColumns(
        dict.fromkeys(["position", "fault", "edit", "cost"], F.lit("mine"))
    )


def random_rows(seed, conversations, longest):
    rng, rows = random.Random(seed), []
    for conv_id in range(conversations):
        for turn in range(rng.randint(1, longest)):
            endings = [".", ".", "!", "? \n", ""]
            text = rng.choice(
                [f"Said {turn}{rng.choice(endings)}"] * 8 + ["Again.", " \t", None]
            )
            turn_number = rng.choice([turn] * 8 + [None, 3, 2 * turn])
            rows += [(conv_id, turn_number, rng.choice(ROLES), text)] * rng.choice(
                [1] * 9 + [2]
            )
    return rows


def extract_edit_codes(paths):
    return re.sub("[^DIKR]", "", "".join(paths))


@pytest.mark.parametrize("costs", [EditCosts(), CUSTOM_COSTS, EditCosts(0, 0, 1, 0)])
def test_solver_finds_min_cost_edits_for_all_short_role_patterns(costs):
    solver = LatticeSolver(costs)
    for pattern in (
        codes for length in range(1, 5) for codes in product("suaoUAx", repeat=length)
    ):
        texts = [
            "" if c == "x" else f"{n}{'.' * c.islower()}" for n, c in enumerate(pattern)
        ]
        rows = [(0, code.lower(), text) for code, text in zip(pattern, texts)]
        assert (
            extract_edit_codes(solver.trails(pattern))
            == chats.find_min_cost_repair(rows, **asdict(costs))[1]
        )


@pytest.mark.parametrize("costs", [EditCosts(), CUSTOM_COSTS])
def test_segmented_path_matches_unsegmented_path(costs):
    rng = random.Random(0)
    solver = LatticeSolver(costs)
    for _ in range(150):
        segments = [
            "".join(rng.choices("uauasoUAx", k=rng.randint(1, 9))) for _ in range(5)
        ]
        outer = solver.trails(tuple(map(solver.condensed, segments)))
        inner = [
            solver.trails(segment, path[0], path[-1])
            for segment, path in zip(segments, outer)
        ]
        assert sum(inner, []) == solver.trails("".join(segments))


@pytest.mark.parametrize(
    ("costs", "stretch_rows"),
    [(EditCosts(), 256), (EditCosts(), 8), (CUSTOM_COSTS, 14)],
)
def test_reports_match_exhaustive_search(spark, as_if_large, costs, stretch_rows):
    rows = random_rows(stretch_rows, conversations=60, longest=24)
    rows += [(-1, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [(None, 0, "user", "Lost."), (-2, None, None, None)]
    edits = repair_conversations(
        make_turns_df(spark, rows), costs, stretch_rows=stretch_rows
    )
    assert collect_sorted(summarize_repairs(edits)) == chats.build_reports(
        rows, **asdict(costs)
    )


def test_segmenting_skewed_conversation_with_duplicates_preserves_reports(
    spark, as_if_large
):
    rows = random_rows(1, conversations=30, longest=6)
    rows += [
        (0, turn, role, f"{n} {text}")
        for n, turn, role, text in random_rows(2, 300, 12)
    ]
    rows += [(0, None, "user", "Copied.")] * 1500
    segmented, unsegmented = (
        repair_conversations(make_turns_df(spark, rows), stretch_rows=size)
        for size in (64, len(rows))
    )
    assert collect_sorted(summarize_repairs(segmented)) == collect_sorted(
        summarize_repairs(unsegmented)
    )


def test_repair_generates_and_applies_expected_edits(spark):
    messages = [
        ("assistant", "Hello."),
        *[("user", "Hi!")] * 2,
        ("tool", "Yes"),
        ("user", "?"),
    ]
    rows = [("chat", 2 * n, *turn) for n, turn in enumerate(messages)]
    turns = make_turns_df(spark, rows, SCHEMA.replace("long", "string", 1))
    edits = repair_conversations(
        turns, EditCosts(rerole=2, delete=9, insert=2, truncated=3)
    )
    assert [row[3:] for row in collect_sorted(edits)] == [
        (None, None, "", None, "I", "user", 2),
        (0, "assistant", "Hello.", None, "K", "assistant", 0),
        (2, "user", "Hi!", None, "K", "user", 0),
        (4, "user", "Hi!", "duplicate", "D", None, 9),
        (6, "tool", "Yes", "truncated", "R", "assistant", 5),
        (8, "user", "?", None, "K", "user", 0),
        (None, None, "", None, "I", "assistant", 2),
    ]
    assert [row[3:] for row in collect_sorted(apply_edits(edits))] == list(
        zip(chats.ROLES * 3, ["", "Hello.", "Hi!", "Yes", "?", ""])
    )


def test_handles_empty_input_and_extreme_turn_numbers(spark):
    assert (
        collect_sorted(
            summarize_repairs(repair_conversations(make_turns_df(spark, [])))
        )
        == []
    )
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    [report] = summarize_repairs(
        repair_conversations(make_turns_df(spark, rows))
    ).collect()
    assert (report.gaps, report.cost, report.audit) == (None, 0, "KK")
