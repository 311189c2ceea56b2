from __future__ import annotations

from collections import Counter

from shelfmatch.operators.regions import partition_graph
from tests.samples import create_df


def compute_validated_regions(
    spark, edges: list[tuple[int, int]], most_edges: int
) -> dict[int, int]:
    """Return the node-to-region mapping after asserting that every region is connected and within the size limit."""
    rows = partition_graph(
        create_df(spark, edges, "a long, b long"), most_edges
    ).collect()
    regions = dict(rows)
    endpoints = [node for edge in edges for node in edge]
    assert sorted(row.node for row in rows) == sorted(set(endpoints))
    n_endpoints = Counter(map(regions.get, endpoints))
    n_nodes = Counter(regions.values())
    assert all(
        n_endpoints[region] <= 2 * most_edges or n_nodes[region] == 1
        for region in n_nodes
    )
    internal_edges, visited = [
        set(edge) for edge in edges if regions[edge[0]] == regions[edge[1]]
    ], set(n_nodes)
    while (
        frontier := set().union(*(edge for edge in internal_edges if edge & visited))
        - visited
    ):
        visited |= frontier
    assert visited == set(regions)
    return regions


def test_handles_high_degree_nodes_self_loops_and_duplicate_edges(spark):
    star_edges = [(0, leaf) for leaf in range(1, 40)]
    regions = compute_validated_regions(
        spark,
        [*star_edges, (50, 50), (60, 61), (61, 60), (60, 61), (61, 62)],
        most_edges=10,
    )
    assert regions == {node: node for node in [*range(40), 50]} | {
        60: 60,
        61: 60,
        62: 60,
    }


def test_empty_graph_has_no_regions(spark):
    assert compute_validated_regions(spark, [], most_edges=10) == {}
