"""Tests for conversation repair against exhaustive edit searches. All turns are synthetic."""

import itertools
import random
import re
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_min_cost_edits,
    repair_conversation,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted
from wearcast.llm import repair_tables as tables
from wearcast.llm.repair_tables import BlockTables, EditCosts
from wearcast.llm.turn_repair import TurnRepair, repair_report, repaired_turns
from wearcast.session import materialize

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("system", "user", "assistant", "tool")
ROW_BY_SYMBOL = [(role, "", fault) for fault in (None, "truncated") for role in ROLES]
ROW_BY_SYMBOL.append(("user", "", "blank"))


def trace_edits(block_tables, symbols):
    cost, steps = block_tables.trace(symbols)
    assert cost == sum(step.cost for step in steps)
    return cost, "".join(step.edit for step in steps)


def enumerate_repairs(rows, role_initials="", inserts_left=2):
    """Yield (cost, edit sequence) for every valid repair, limiting consecutive inserts."""
    if not re.fullmatch("s?(ua)*u?", role_initials):
        return
    if not rows and re.fullmatch("(s?(ua)+)?", role_initials):
        yield 0, ""
    transitions = [
        (5, "I", rows, next_role, inserts_left - 1)
        for next_role in "ua" * bool(inserts_left)
    ]
    for role, _, fault in rows[:1]:
        transitions.append((2, "D", rows[1:], "", 2))
        if fault != "blank":
            choices = (0, "K", role[0]), (1, "R", "u"), (1, "R", "a")
            transitions += [
                (cost + 5 * bool(fault), edit, rows[1:], next_role, 2)
                for cost, edit, next_role in choices
            ]
    for cost, edit, remaining_rows, next_role, next_inserts_left in transitions:
        yield from (
            (cost + c, edit + e)
            for c, e in enumerate_repairs(
                remaining_rows, role_initials + next_role, next_inserts_left
            )
        )


def test_short_conversations_get_min_cost_repair_with_lexicographic_tie_break():
    block_tables = BlockTables(block_turns=2)
    for length in range(4):
        for symbols in itertools.product(range(tables.PADDING), repeat=length):
            assert trace_edits(block_tables, symbols) == min(
                enumerate_repairs([ROW_BY_SYMBOL[s] for s in symbols])
            )


@pytest.mark.parametrize("block_turns", [1, 2, 3, 4])
@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 1), EditCosts(3, 7, 1, 2)]
)
def test_block_lookups_match_reference_search(block_turns, costs):
    block_tables = BlockTables(costs, block_turns)
    rng = random.Random(block_turns)
    for _ in range(150):
        symbols = rng.choices(
            range(9), [2, 9, 9, 1, 1, 2, 2, 1, 2], k=rng.randint(0, 14)
        )
        expected = find_min_cost_edits(
            [ROW_BY_SYMBOL[s] for s in symbols], astuple(costs)
        )
        assert trace_edits(block_tables, symbols) == expected[:2]


def conversations():
    rng, turns_by_conv_id = random.Random(3), {}
    texts = [
        f"Said {n}{suffix}"
        for n in range(12)
        for suffix in (".", "!", "? \n", ".", "", ". ")
    ]
    for conv_id, length in [
        (None, 9),
        (-1, 70),
        *((n, rng.randint(1, 12)) for n in range(40)),
    ]:
        turns_by_conv_id[conv_id] = [
            (
                rng.choice([None, index, index, index, index, index + 1, 3 * index]),
                rng.choice(
                    [ROLES[1 + index % 2]] * 9 + [*ROLES, None, "", "admin", "User"]
                ),
                rng.choice(texts + EDGE_CASE_TEXTS),
            )
            for index in range(length)
        ]
    return turns_by_conv_id | {
        90: [(4, "user", "Again.")] * 7,
        91: [(None, "user", " ")] * 5,
    }


@pytest.mark.parametrize("stretch_turns", [512, 9, 3])
def test_edge_case_repairs_are_independent_of_segment_size(scattered, stretch_turns):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations().items() for row in turns
    ]
    turns_df = with_conflicting_columns(
        create_df(scattered, TURNS_SCHEMA, rows).repartition(3)
    )
    segments_df = materialize(TurnRepair(stretch_turns=stretch_turns).repair(turns_df))
    assert segments_df.agg(F.max(size("turns"))).first()[0] <= stretch_turns

    expected = {
        conv_id: repair_conversation(turns)
        for conv_id, turns in conversations().items()
    }
    reports = collect_sorted(repair_report(segments_df))
    assert len(reports) == len(expected)
    assert {row[0]: row[1:] for row in reports} == {
        conv_id: repair[0] for conv_id, repair in expected.items()
    }
    assert set(collect_sorted(repaired_turns(segments_df))) == {
        (conv_id, turn, *message)
        for conv_id, repair in expected.items()
        for turn, message in enumerate(repair[1])
    }


def test_empty_input_produces_no_repairs(spark):
    segments_df = TurnRepair().repair(create_df(spark, TURNS_SCHEMA, []))
    assert (
        repair_report(segments_df).count() == repaired_turns(segments_df).count() == 0
    )
