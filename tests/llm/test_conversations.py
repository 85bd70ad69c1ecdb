"""Test that conversation repair matches a reference search regardless of partitioning. All chat turns are synthetic."""

import math
from collections import defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from caseflow.llm.auction import Arc, run_auction, find_shortest_path, condense_steps
from caseflow.llm.conversations import repair_conversations
from caseflow.llm.turn_lattice import END, NOBODY, UNUSABLE, EditCosts, plan_edits
from caseflow.runtime import local_table, materialize
from tests.llm.chat_by_hand import find_min_cost_repair, reference_repair
from tests.support import as_if_huge, assert_rows_equal, to_sorted_tuples

EDGE_CASE_TURNS = [
    (1, 0, "system", "Be brief."),
    (2, None, None, None),
    (2, None, "", "No role at all!"),
    (3, 5, "user", " \t\r\n\v\f"),
    (3, 5, "user", "A tie, and no end é"),
    (3, 5, "assistant", "The same turn? \n"),
    (3, 9, "assistant", "Twice."),
    (3, 9, "assistant", "Twice."),
    (3, None, "supervisor", "Counts as a system turn."),
    (4, -3, "user", "y" * 3_000_000 + "."),
    (4, 2**62, "User", "\x00 😀 "),
    (None, 0, "user", "Without an id?"),
    (None, 1, "tool", "Yes."),
]


def make_conversations_df(spark, rows):
    df = local_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return materialize(
        df.withColumns(
            dict.fromkeys(["part", "position", "fault", "cost", "rows"], lit("extra"))
        )
    )


def random_turns(rng: Random, conv_id: int | None, length: int) -> list[tuple]:
    def make_turn(index: int) -> tuple:
        role = rng.choice(
            ["system", "user", "assistant", "tool"]
            + [("user", "assistant")[index % 2]] * 6
        )
        text = rng.choice(
            ["", "Again.", "Again.", f"Cut {index}"] + [f"Turn {index}."] * 5
        )
        return conv_id, index + index // 7 - rng.randrange(2), role, text

    return [make_turn(index) for index in range(length)]


def assert_repair_matches_reference(repair, rows):
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    expected = {
        conv_id: reference_repair(turns) for conv_id, turns in conversations.items()
    }
    assert_rows_equal(
        repair.report(),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    turns = [
        (conv_id, i, *turn)
        for conv_id, (_, repaired) in expected.items()
        for i, turn in enumerate(repaired)
    ]
    assert_rows_equal(repair.turns().select("conv_id", "turn", "role", "text"), turns)


@pytest.mark.parametrize("seed", range(30))
def test_auction_prices_are_feasible_and_shortest_path_matches_brute_force(seed):
    rng = Random(seed)
    steps = [
        [
            [
                Arc(head, rng.randrange(3))
                for head in rng.sample(range(3), rng.randint(1, 2))
            ]
            for _ in range(3)
        ]
        for _ in range(11)
    ]
    paths = [[arc] for arc in steps[0][0]]
    for step in steps[1:]:
        paths = [[*path, arc] for path in paths for arc in step[path[-1].head]]
    for goal in range(3):
        prices = run_auction(steps, goal)
        for layer, state in product(range(len(steps)), range(3)):
            assert all(
                prices[layer][state] <= arc.cost + prices[layer + 1][arc.head]
                for arc in steps[layer][state]
            )
        paths_to_goal = [path for path in paths if path[-1].head == goal]
        if not paths_to_goal:
            assert prices[0][0] == math.inf
            continue
        best = min(paths_to_goal, key=lambda path: sum(arc.cost for arc in path))
        assert find_shortest_path(steps, 0, goal) == best and prices[0][0] == sum(
            arc.cost for arc in best
        )
        assert (
            find_shortest_path(
                [condense_steps(steps[:5]), condense_steps(steps[5:])], 0, goal
            )[0].head
            == best[4].head
        )


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(rerole=5, delete=9, insert=1, truncated=2)],
    ids=str,
)
def test_edit_plan_matches_reference_for_all_short_conversations(costs):
    steps = costs.steps()
    for turn_codes in (
        "".join(codes)
        for length in range(5)
        for codes in product("suaxSU" + UNUSABLE, repeat=length)
    ):
        faults = [
            "blank" if code == UNUSABLE else "truncated" if code.isupper() else None
            for code in turn_codes
        ]
        expected = find_min_cost_repair(
            [(code.lower(), "") for code in turn_codes], faults, costs
        )
        assert plan_edits(steps, turn_codes + END, NOBODY, NOBODY)[:2] == expected[:2]


def test_repairs_edge_case_rows(spark):
    repair = repair_conversations(make_conversations_df(spark, EDGE_CASE_TURNS))
    assert_repair_matches_reference(repair, EDGE_CASE_TURNS)
    edits = (
        repair.turns()
        .filter(col("conv_id") == 3)
        .select("turn", "role", "edit", "source_turn")
    )
    roles = ["supervisor", "user", "assistant", "user", "assistant"]
    assert to_sorted_tuples(edits) == list(
        zip(range(5), roles, "KIKKK", [None, None, 5, 5, 9])
    )


def test_chunked_repair_of_large_conversations_matches_reference(spark):
    rng = Random(1)
    lengths = {None: 150, 0: 400, **{n: n for n in range(1, 30)}}
    rows = [
        turn
        for conv_id, length in lengths.items()
        for turn in random_turns(rng, conv_id, length)
    ]
    rows += [(0, 77, "user", "Stuck.")] * 120
    with as_if_huge(spark, slice_rows=24):
        assert_repair_matches_reference(
            repair_conversations(make_conversations_df(spark, rows), part_rows=6), rows
        )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    repair = repair_conversations(make_conversations_df(spark, []))
    assert repair.report().isEmpty() and repair.turns().isEmpty()
    with pytest.raises(ValueError, match="insert"):
        EditCosts(insert=0)
    with pytest.raises(ValueError, match="two rows"):
        repair_conversations(make_conversations_df(spark, []), part_rows=1)
