from __future__ import annotations

import random
from unittest.mock import Mock

from shelfmatch.operators import graph, scaling
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.samples import create_df


def compute_transitive_pairs(pairs):
    edges = [(("left", a), ("right", b)) for a, b in pairs]
    for source_id in {a for a, _ in pairs}:
        distances = brute_force.bfs_distances(edges, ("left", source_id))
        yield from (
            (source_id, b, min(distances)[1], hops)
            for (side, b), hops in distances.items()
            if side == "right" and hops > 1
        )


def test_long_chain_traversal_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(scaling, "MIN_TASK_ROWS", 400)
    monkeypatch.setattr(scaling, "TASK_ROWS", 400)
    pairs = [(f"n{i}", f"n{i + offset}") for i in range(30) for offset in (0, 1)]
    result_df = graph.find_implied_pairs(
        create_df(spark, pairs, "left_id string, right_id string")
    )
    assert collect_sorted_rows(result_df) == sorted(compute_transitive_pairs(pairs))


def test_chain_exceeding_task_limit_uses_path_doubling(spark, monkeypatch):
    join_spy = Mock(wraps=graph.balanced_join)
    monkeypatch.setattr(graph, "balanced_join", join_spy)
    monkeypatch.setattr(graph, "TASK_EDGES", 50)
    pairs = [(f"n{i}", f"n{i + offset}") for i in range(60) for offset in (0, 1)] + [
        ("n20", "n31"),
        ("leaf", "n7"),
    ]
    result_df = graph.find_implied_pairs(
        create_df(spark, pairs, "left_id string, right_id string")
    )
    assert collect_sorted_rows(result_df) == sorted(compute_transitive_pairs(pairs))
    assert join_spy.call_count <= 8
