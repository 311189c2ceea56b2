from __future__ import annotations

import random
from unittest.mock import Mock

from shelfmatch.operators import bridges
from shelfmatch.operators.entities import find_bridge_matches
from shelfmatch.operators.vectors import fit_vectors
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.samples import make_corpus, create_df


def make_weighted_edges(spark, edges, weight_fn=lambda node: 1):
    return create_df(
        spark,
        [(a, b, weight_fn(a), weight_fn(b)) for a, b in edges],
        "a long, b long, a_weight int, b_weight int",
    )


def test_finds_bridges_in_long_path_with_few_staging_steps(spark, monkeypatch):
    stage_spy = Mock(wraps=bridges.stage)
    monkeypatch.setattr(bridges, "stage", stage_spy)
    nodes = random.Random(4).sample(range(2000), 2000)
    edges = list(zip(nodes, nodes[1:]))
    actual = collect_sorted_rows(
        bridges.find_bridges(make_weighted_edges(spark, edges)),
        "a",
        "b",
        "with_a",
        "with_b",
    )
    assert actual == sorted(
        (a, b, n, 2000 - n) for n, (a, b) in enumerate(edges, start=1)
    )
    assert stage_spy.call_count <= 37


def test_duplicates_form_bridges_with_one_neighbor_and_cycles_with_two(spark):
    left = {
        "lamp": "red lamp",
        "desk1": "oak desk",
        "desk2": "oak desk",
        "rug1": "wool rug",
        "rug2": "wool rug",
    }
    right = {
        "lamp1": "red lamp",
        "lamp2": "red lamp",
        "desk": "oak desk",
        "rug1": "wool rug",
        "rug2": "wool rug",
    }
    left |= {"pen": "ink pen", "pad": "note pad"}
    right |= {
        "bundle": "red lamp oak desk",
        "set1": "ink pen note pad",
        "set2": "ink pen note pad",
    }
    bridges_df = find_bridge_matches(fit_vectors(make_corpus(spark, left, right)), 0.5)
    assert collect_sorted_rows(bridges_df.drop("similarity")) == [
        ("lamp", "bundle", 3, 4),
        ("lamp", "lamp1", 6, 1),
        ("lamp", "lamp2", 6, 1),
    ]
