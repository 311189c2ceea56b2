"""Bridge detection: find the edges that lie on no cycle, whose removal splits a connected component in two.

Every bridge belongs to every spanning forest. Each non-tree edge labels both endpoints with its hash
(``mark``). Within a subtree these labels cancel under XOR unless a non-tree edge leaves the subtree, so a
subtree's parent edge is a bridge if the XOR is zero (Pritchard and Thurimella, "Fast Computation of Small Cuts
via Cycle Space Sampling", 2011). There are no false negatives, and the false positive rate is 2^-64 per edge.

A subtree is a contiguous range of its tree's Euler tour, so its XOR and its weight are differences of
suffix sums. All steps are joins. Their number is logarithmic in the size of the largest component, and
neither a component nor the edges of a high-degree node have to fit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmatch.operators.graph import connected_components
from shelfmatch.operators.scaling import materialize_lookup, add_group_row_number
from shelfmatch.sources.scratch import materialize, delete_staged, stage


def find_bridges(edges: DataFrame) -> DataFrame:
    """Find the bridges among distinct undirected ``(a, b)`` edges with positive ``a_weight`` and ``b_weight``.

    Adds ``with_a`` and ``with_b``, the total node weight still connected to each endpoint once the edge is removed.
    ``edges`` is read several times, so it should be materialized.
    """
    forest, stats = stage(
        build_spanning_forest(edges).selectExpr(
            "monotonically_increasing_id() AS edge", "a", "b"
        )
    )
    arcs = _compute_tour_suffix_sums(
        _build_euler_tours(forest, _nodes(edges, forest), stats["n_rows"])
    )
    # The arc that leads away from the root comes first in the tour, so it has the larger suffix sum.
    cut_weights = (
        arcs.groupBy(expr("arc DIV 2 AS edge"), "tree_weight")
        .agg(
            expr("bit_xor(mark) AS mark"),
            expr("sum(if(arc % 2 = 0, weight, -weight)) AS below_b"),
        )
        .filter("mark = 0")
        .selectExpr(
            "edge",
            "pmod(-below_b, tree_weight) AS with_a",
            "pmod(below_b, tree_weight) AS with_b",
        )
    )
    return edges.join(forest.join(cut_weights, "edge").drop("edge"), ["a", "b"])


def build_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return a spanning forest of the ``(a, b)`` edges, using Boruvka's algorithm.

    In each iteration every tree selects its minimum outgoing edge, which at least halves the number of trees.
    """
    forest = edges.select("a", "b").limit(0)
    cross_edges, stats = stage(
        edges.filter("a != b").selectExpr("a", "b", "a AS tree_a", "b AS tree_b")
    )
    while stats["n_rows"]:
        incident_edges = cross_edges.selectExpr(
            "explode(array(tree_a, tree_b)) AS tree",
            "struct(a, b, tree_a, tree_b) AS edge",
        )
        min_edges, _ = stage(
            incident_edges.groupBy("tree")
            .agg(expr("min(edge) AS edge"))
            .select("edge.*")
            .distinct()
        )
        forest = forest.union(min_edges.select("a", "b"))
        trees = materialize_lookup(
            connected_components(min_edges.selectExpr("tree_a AS a", "tree_b AS b"))
        )
        remaining_edges, stats = stage(
            cross_edges.join(trees.toDF("tree_a", "new_a"), "tree_a")
            .join(trees.toDF("tree_b", "new_b"), "tree_b")
            .filter("new_a != new_b")
            .selectExpr("a", "b", "new_a AS tree_a", "new_b AS tree_b")
        )
        delete_staged(cross_edges)
        cross_edges = remaining_edges
    delete_staged(cross_edges)
    return forest


def _nodes(edges: DataFrame, forest: DataFrame) -> DataFrame:
    """Return each node's ``weight``, ``mark`` and forest ``degree``, with its tree's ``root``, weight and arc count."""
    # Forest edges appear twice in the union, so their hashes cancel under XOR.
    endpoints = edges.selectExpr(
        "stack(2, a, a_weight, b, b_weight) AS (node, weight)", "a", "b", "0 AS degree"
    ).union(forest.selectExpr("explode(array(a, b))", "NULL", "a", "b", "1"))
    nodes = materialize(
        endpoints.groupBy("node")
        .agg(
            *map(
                expr,
                (
                    "max(weight) AS weight",
                    "bit_xor(xxhash64(a, b)) AS mark",
                    "sum(degree) AS degree",
                ),
            )
        )
        .join(
            connected_components(forest.select("a", "b")).toDF("node", "root"), "node"
        )
    )
    tree_stats = nodes.groupBy("root").agg(
        expr("sum(weight) AS tree_weight"), expr("sum(degree) AS n_arcs")
    )
    return nodes.join(materialize_lookup(tree_stats), "root")


def _build_euler_tours(forest: DataFrame, nodes: DataFrame, n_edges: int) -> DataFrame:
    """Build each tree's Euler tour as a linked list of arcs, each pointing to the ``next`` one.

    Arc ``2 * edge`` leads to ``b`` and arc ``2 * edge + 1`` to ``a``. A tour leaves a node by the edge after the
    one it arrived on, and ends at the root. Exactly one incoming arc per node carries its ``weight`` and ``mark``.
    """
    arcs = forest.selectExpr("stack(2, 2 * edge, b, 2 * edge + 1, a) AS (arc, node)")
    incoming_arcs = materialize(
        add_group_row_number(arcs, "node", ["arc"], "place", n_edges)
    )
    outgoing_arcs = incoming_arcs.selectExpr(
        "node", "place AS next_place", "arc ^ 1 AS next"
    )
    return (
        incoming_arcs.join(materialize_lookup(nodes), "node")
        .withColumn("next_place", expr("place % degree + 1"))
        .join(outgoing_arcs.hint("merge"), ["node", "next_place"])
        .selectExpr(
            "arc",
            "tree_weight",
            "n_arcs",
            "if(node = root AND place = degree, NULL, next) AS next",
            "if(place = 1, bigint(weight), 0) AS weight",
            "if(place = 1, mark, 0) AS mark",
        )
    )


def _compute_tour_suffix_sums(tours: DataFrame) -> DataFrame:
    """Replace each arc's ``weight`` and ``mark`` with their sum and XOR from that arc to the end of its tour.

    Uses pointer jumping: each iteration doubles the span an arc covers. A tour is done once that reaches its length.
    """
    arcs, stats = stage(tours, longest="max(n_arcs)")
    finished, span = [tours.limit(0)], 1
    sum_exprs = ("weight + ahead.weight AS weight", "mark ^ ahead.mark AS mark")
    while span < stats["longest"]:
        unfinished = arcs.filter(f"n_arcs > {span}")
        successors = unfinished.selectExpr(
            "arc AS target", "struct(next, weight, mark) AS ahead"
        )
        # Arcs that have reached the end of their tour bypass the join to avoid skew on the null key.
        updated_arcs, _ = stage(
            unfinished.join(successors, expr("next = target"))
            .selectExpr("arc", "tree_weight", "n_arcs", "ahead.next", *sum_exprs)
            .unionByName(unfinished.filter("next IS NULL"))
        )
        delete_staged(arcs)
        arcs, span = updated_arcs, 2 * span
        finished.append(materialize(arcs.filter(f"n_arcs <= {span}")))
    delete_staged(arcs)
    return reduce(DataFrame.unionByName, finished)
