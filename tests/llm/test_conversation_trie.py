"""Tests for the prefix trie and its rollup. All chat turns are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from shelfmatch.llm import centroids
from shelfmatch.llm.conversation_trie import build_prefix_trie
from tests.llm.corpus import (
    TURNS_SCHEMA,
    group_conversations,
    create_df,
    sort_rows,
    sha256,
)


def brute_force(conversations: dict[int, list[tuple]]):
    members = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple(turn[1:] for turn in turns)
        terminal_ids[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    n_children = defaultdict(int)
    n_leaves = defaultdict(int)
    tokens_saved = defaultdict(int)
    for node in filter(None, members):
        n_children[node[:-1]] += 1
    for node, ids in members.items():
        node_tokens_saved = (
            (len(ids) - 1) * len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0
        )
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not n_children[node]
            tokens_saved[node[:depth]] += node_tokens_saved
    for node, ids in members.items():
        parent = members[node[:-1]][0] if node else None
        checksum = sha256(",".join(terminal_ids[node]))
        yield ids[0], len(node), parent, len(ids), n_children[node], n_leaves[
            node
        ], tokens_saved[node], checksum


def make_mixed_turns() -> list[tuple]:
    """Generate a wide trie with a common first turn, a deep chain that branches at many depths, and edge cases."""
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            2 * turn,
            rng.choice(["user", "assistant"]),
            rng.choice(["a", "b c", "d\te\nf"]) if turn else "o hi",
        )
        for conv_id in range(-20, 100)
        for turn in range(rng.randint(1, 5))
    ]
    for conv_id in range(70_000, 70_012):
        n_shared = rng.randint(1, 60)
        rows += [
            (conv_id, turn, "user", f"step {turn}" + "!" * (turn > n_shared))
            for turn in range(n_shared + 5)
        ]
    rows += [(200, None, None, None), (201, 5, "", ""), (None, 0, "user", "lost")]
    rows += [
        (202, 0, "ab", "c"),
        (203, 0, "a", "bc"),
        (207, 0, "user", "y"),
        (207, 1, "user", "x"),
    ]
    rows += [
        (204, 1, "user", "z"),
        (204, 1, "user", "y"),
        (204, None, "user", "x"),
        *[(205, 0, "user", "x")] * 2,
    ]
    rows += [(206, turn, "user", text) for turn, text in enumerate("xyz")]
    rng.shuffle(rows)
    return rows


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(-9, 9)), min_size=1, max_size=60)
)
def test_centroid_decomposition_matches_naive_subtree_sums(nodes):
    parents = np.array(
        [max(n - parent_offset, 0) for n, (parent_offset, _) in enumerate(nodes)]
    )
    values = np.array([[1, value] for _, value in nodes])
    expected = values.copy()
    for node in reversed(range(len(nodes))):
        if parents[node] != node:
            expected[parents[node]] += expected[node]
    totals, n_steps = centroids.centroid_decompose(parents, expected[:, 0], values)
    assert totals.tolist() == expected.tolist()
    assert n_steps <= math.log2(len(nodes)) + 1


def test_long_chain_decomposes_in_logarithmic_steps():
    n = 100_000
    totals, n_steps = centroids.centroid_decompose(
        np.arange(-1, n - 1).clip(0), np.arange(n, 0, -1), np.ones((n, 1), int)
    )
    assert (totals[:, 0].tolist(), n_steps) == (list(range(n, 0, -1)), 17)


def test_small_trie_matches_hand_computed_result(spark):
    messages = {
        1: ["be brief", "hi", "hello"],
        2: ["be brief", "hi"],
        3: ["be brief", "bye"],
        4: ["other"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in messages.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_prefix_trie(
        create_df(spark, rows, TURNS_SCHEMA), n_tokens=length("text")
    )
    assert sort_rows(trie.nodes.collect()) == [
        (1, 0, None, 4, 2, 6, 3, 18),
        (1, 1, 1, 3, 2, 4, 2, 18),
        (1, 2, 1, 2, 1, 2, 1, 2),
        (1, 3, 1, 1, 0, 1, 1, 0),
        (3, 2, 1, 1, 0, 1, 1, 0),
        (4, 1, 1, 1, 0, 1, 1, 0),
    ]
    path_df = trie.paths.filter("member_id = 3")
    assert sort_rows(path_df.collect()) == [
        (3, 1, 0, False),
        (3, 1, 1, False),
        (3, 3, 2, True),
    ]
