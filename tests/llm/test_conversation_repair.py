"""Tests for conversation repair. All chat turns are synthetic, and many are deliberately corrupted."""

from __future__ import annotations

import heapq
import random
import re
from itertools import pairwise, product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from shelfmatch.llm.conversation_repair import FAULT_TYPES, repair_conversations
from shelfmatch.llm.repair_automaton import (
    CLOSING_EDITS,
    STATES,
    SYMBOLS,
    SuffixGraph,
    profiles,
    transfer,
)
from shelfmatch.llm.turns import hash_ordered_groups
from tests.llm.corpus import (
    TURNS_SCHEMA,
    group_conversations,
    create_df,
    sort_rows,
    generate_prose,
    sha256,
)

WELL_FORMED = re.compile("(s?(ua)+)?")
PROMISING = re.compile("s?(ua)*u?")


def find_min_cost_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Run Dijkstra's search over ``(role, text, fault)`` rows, validating roles directly against the regexes."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, pos, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not PROMISING.fullmatch(role_initials)
            or (pos, role_initials[-1:]) in visited
        ):
            continue
        if pos == len(turns) and WELL_FORMED.fullmatch(role_initials):
            return cost, audit, repaired
        visited.add((pos, role_initials[-1:]))
        transitions = [
            (2, "I", 0, [(new_role, "")]) for new_role in ("user", "assistant")
        ]
        for role, text, fault in turns[pos : pos + 1]:
            transitions.append((3, "D", 1, []))
            if fault in (None, "truncated"):
                transitions.append((bool(fault), "K", 1, [(role, text)]))
                transitions += [
                    (2 + bool(fault), "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, n_consumed, emitted in transitions:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit,
                    pos + n_consumed,
                    (*repaired, *emitted),
                ),
            )


def brute_force(conversations: dict[int, list[tuple]]):
    for conv_id, rows in conversations.items():
        turns = []
        for pos, (_, role, text) in enumerate(rows):
            stripped = text.strip(" \t\n\x0b\x0c\r")
            is_duplicate = (role, text) in [row[1:] for row in rows[:pos]]
            fault_flags = [
                not stripped,
                is_duplicate,
                not stripped.endswith((".", "!", "?")),
            ]
            turns.append(
                (
                    role,
                    text,
                    next(
                        (
                            fault
                            for fault, flag in zip(FAULT_TYPES, fault_flags)
                            if flag
                        ),
                        None,
                    ),
                )
            )
        turn_numbers = {turn for turn, _, _ in rows} - {None}
        n_missing = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_repair(turns)
        fault_counts = (
            sum(turn[2] == fault for turn in turns) for fault in FAULT_TYPES
        )
        yield conv_id, n_missing, *fault_counts, n_invalid_transitions, cost, audit, sha256(
            "\n".join(map(":".join, repaired))
        )


def make_mixed_turns() -> list[tuple]:
    rng = random.Random(1)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "é",
        "",
        None,
    ]
    endings = [".", ".", "!", "? \n", "", ". ", ",\x0b"]

    def generate_text() -> str | None:
        return (
            rng.choice([None, "", " \t", "Again."])
            if rng.random() < 0.2
            else generate_prose(rng, 3) + rng.choice(endings)
        )

    rows = [
        (
            conv_id,
            None if rng.random() < 0.05 else turn + rng.choice([0, 0, 0, 1, 4]),
            rng.choice(roles),
            generate_text(),
        )
        for conv_id in range(-5, 150)
        for turn in range(90 if conv_id == 7 else rng.randint(1, 12))
    ]
    return [*rows, *rows[::17], (None, 0, "user", "Lost."), (500, None, None, None)]


@settings(deadline=None, max_examples=500)
@given(st.text(SYMBOLS, max_size=14))
def test_suffix_graph_finds_min_cost_repair_with_lexicographic_tie_break(signature):
    turns = [
        (
            char.lower(),
            "",
            "blank" if char == "x" else "truncated" if char.isupper() else None,
        )
        for char in signature
    ]
    graph = SuffixGraph()
    cost, edits, states = graph.plan(graph.add(signature))
    closing_edits = CLOSING_EDITS[states[-1]]
    assert (
        cost + 2 * len(closing_edits),
        "".join(edits) + closing_edits,
    ) == find_min_cost_repair(turns)[:2]


def test_signatures_with_common_suffix_share_nodes():
    graph = SuffixGraph()
    start_nodes = {
        graph.add("".join(prefix) + "ua" * 50) for prefix in product("uax", repeat=2)
    }
    assert (len(start_nodes), len(graph)) == (9, 100 + 3 + 9)
    assert graph.add("xu" + "ua" * 50) in start_nodes and len(graph) == 112


@settings(deadline=None, max_examples=50)
@given(st.text(SYMBOLS, max_size=9), st.text(SYMBOLS, max_size=9))
def test_segment_plan_depends_on_suffix_only_through_its_profile(segment, suffix):
    graph = SuffixGraph()
    for tail_profile, entry_state in product(range(len(profiles())), STATES):
        _, edits, states = graph.plan(
            graph.add(segment + suffix, tail_profile), entry_state
        )
        suffix_profile = transfer(suffix)[0][tail_profile]
        assert (
            graph.plan(graph.add(segment, suffix_profile), entry_state)[1]
            == edits[: len(segment)]
        )
        assert transfer(segment)[1][suffix_profile, entry_state] == states[len(segment)]


def test_repair_matches_hand_computed_result(spark):
    long_text = generate_prose(random.Random(2), 600_000) + "."
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello!"),
        ("user", long_text),
        ("user", long_text),
        ("user", "It is"),
    ]
    repairs = repair_conversations(
        create_df(
            spark,
            [(1, 2 * turn, *msg) for turn, msg in enumerate(messages)],
            TURNS_SCHEMA,
        )
    )
    assert repairs.report.collect() == [(1, 4, 0, 1, 1, 3, 8, "KIKKDR")]
    assert sort_rows(repairs.turns.collect()) == [
        (1, 0, "system", "Be brief.", "K"),
        (1, 1, "user", "", "I"),
        (1, 2, "assistant", "Hello!", "K"),
        (1, 3, "user", long_text, "K"),
        (1, 4, "assistant", "It is", "R"),
    ]


def test_empty_input_returns_empty_tables(spark):
    assert all(
        df.isEmpty() for df in repair_conversations(create_df(spark, [], TURNS_SCHEMA))
    )


def test_group_checksum_spans_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    df = session.range(40).selectExpr("id", "least(id % 7, 2) AS own")
    expected = [
        (key, sha256("; ".join(str(n) for n in range(40) if min(n % 7, 2) == key)))
        for key in range(3)
    ]
    assert (
        sort_rows(
            hash_ordered_groups(df, ["own"], "id", expr("string(id)"), "; ").collect()
        )
        == expected
    )
