"""Connected components and transitively implied pairs of the match graph."""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmatch.operators import scaling
from shelfmatch.operators.scaling import materialize_lookup, balanced_join, tasks_for
from shelfmatch.sources.scratch import materialize, measure, delete_staged, stage

# Maximum number of edges that one task may hold in memory.
TASK_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(a, b)`` edges. Each component is labelled with a node id.

    Each iteration contracts every node into its neighbour with the lowest hash, unless its own hash is lower.
    The graph shrinks by a constant factor per iteration, for both stars and long chains. Once at most
    ``TASK_EDGES`` edges remain, a single task processes them. ``edges`` is read twice, so it should be materialized.
    """
    parent_mappings = []
    for iteration in itertools.count():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        parent_sql = f"min_by(neighbour, xxhash64(neighbour, {iteration})) AS parent"
        parents, _ = stage(neighbours.groupBy("node").agg(expr(parent_sql)))
        parent_mappings.append(parents)
        contracted_edges, stats = stage(
            edges.join(parents.toDF("a", "new_a"), "a")
            .join(parents.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
        if iteration:
            delete_staged(edges)
        edges = contracted_edges
        if stats["n_rows"] <= TASK_EDGES:
            break
    components = edges.coalesce(1).mapInArrow(_find_component_roots, edges.schema)
    for parents in reversed(parent_mappings):
        components = parents.join(
            components.toDF("parent", "component"), "parent", "left"
        ).selectExpr("node", "coalesce(component, parent) AS component")
    return components


def _find_component_roots(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node of the ``(a, b)`` edges as ``a``, with its component root as ``b``.

    Uses vectorized union-find: each root is attached to its smallest adjacent root until no edge connects two roots.
    """
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    nodes = pa.concat_arrays(edges.columns).dictionary_encode()
    endpoints = nodes.indices.to_numpy().reshape(2, -1)
    roots = np.arange(len(nodes.dictionary))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch(
        [nodes.dictionary, nodes.dictionary.take(roots)], edges.schema
    )


def find_implied_pairs(pairs: DataFrame) -> DataFrame:
    """The pairs that distinct ``(left_id, right_id)`` rows connect through chains but do not state.

    Adds ``group_id``, the least left id of the connected group, and ``n_hops``, the length of the
    shortest chain. Searches start from the side of a group that has fewer ids, so the work follows the
    size of the result even where one id has most of the partners.
    """
    edges = materialize(pairs.selectExpr("'L' || left_id AS a", "'R' || right_id AS b"))
    components = materialize(connected_components(edges))
    groups = components.groupBy("component").agg(
        expr("substring(min(node), 2) AS group_id"),
        expr("count_if(startswith(node, 'L')) AS n_left"),
        expr("count_if(startswith(node, 'R')) AS n_right"),
    )
    # Skip components with a single id on either side: all their pairs are already in the input.
    members = components.join(
        materialize_lookup(groups.filter("n_left > 1 AND n_right > 1")), "component"
    )
    edges = materialize(
        edges.join(
            materialize_lookup(members.withColumnRenamed("node", "a")), "a"
        ).selectExpr(
            "group_id",
            "if(n_left <= n_right, a, b) AS near",
            "if(n_left <= n_right, b, a) AS far",
            "least(n_left, n_right) AS n_near",
        )
    )
    edge_counts = materialize_lookup(
        edges.groupBy("group_id").agg(expr("count(*) AS n_edges"))
    )
    edges, stats = measure(
        edges.join(edge_counts, "group_id"), work="sum(n_near)", largest="max(n_edges)"
    )
    implied_pairs = _bfs_in_tasks(
        edges.filter(f"n_edges <= {TASK_EDGES}"), stats["work"]
    )
    if stats["largest"] > TASK_EDGES:
        implied_pairs = implied_pairs.unionByName(
            _bfs_with_joins(edges.filter(f"n_edges > {TASK_EDGES}"))
        )
    return implied_pairs.selectExpr(
        "substring(least(start, node), 2) AS left_id",
        "substring(greatest(start, node), 2) AS right_id",
        "group_id",
        "n_hops",
    )


def _bfs_in_tasks(edges: DataFrame, work: int) -> DataFrame:
    """Run breadth-first search on components that fit in a task, sharding the start nodes of large ones."""
    n_tasks = tasks_for(edges.sparkSession, work)
    n_shards_sql = f"least(n_near, ceil(n_near * n_edges / {scaling.TASK_ROWS}))"
    return (
        edges.selectExpr("group_id", "near", "far", f"{n_shards_sql} AS n_shares")
        .selectExpr("*", "explode(sequence(0, n_shares - 1)) AS share")
        .repartition(n_tasks, "group_id", "share")
        .selectExpr(
            "group_id",
            "near",
            "far",
            "pmod(xxhash64(near), n_shares) = share AS is_start",
        )
        .mapInArrow(
            _bfs_batches, "group_id string, start string, node string, n_hops int"
        )
    )


def _bfs_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run BFS from all start nodes of a partition at once. Frontier entries are ``start * n_nodes + node``."""
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    encoded = pa.concat_arrays([edges["near"], edges["far"]]).dictionary_encode()
    node_ids = encoded.dictionary
    n_nodes = len(encoded.dictionary)
    endpoints = encoded.indices.to_numpy().astype(np.int64)
    near, far = endpoints.reshape(2, -1)
    group_ids = edges["group_id"].take(
        np.unique(endpoints, return_index=True)[1] % len(edges)
    )
    sources, neighbours = np.divmod(
        np.unique(endpoints * n_nodes + np.append(far, near)), n_nodes
    )
    offsets = np.searchsorted(sources, np.arange(n_nodes + 1))

    previous = frontier = np.unique(
        near[edges["is_start"].to_numpy(zero_copy_only=False)]
    ) * (n_nodes + 1)
    for n_hops in itertools.count(1):
        starts, nodes = np.divmod(frontier, n_nodes)
        degrees = offsets[nodes + 1] - offsets[nodes]
        edge_indices = np.repeat(
            offsets[nodes + 1] - np.cumsum(degrees), degrees
        ) + np.arange(degrees.sum())
        # In a bipartite graph an edge leads to the next or the previous level, so only the latter needs excluding.
        previous, frontier = frontier, np.setdiff1d(
            np.repeat(starts, degrees) * n_nodes + neighbours[edge_indices], previous
        )
        if not len(frontier):
            return
        if n_hops > 1 and n_hops % 2:
            starts, nodes = np.divmod(frontier, n_nodes)
            columns = [
                group_ids.take(starts),
                node_ids.take(starts),
                node_ids.take(nodes),
                np.full(len(nodes), n_hops, "i4"),
            ]
            yield pa.record_batch(columns, ["group_id", "start", "node", "n_hops"])


def _bfs_with_joins(edges: DataFrame) -> DataFrame:
    """Run join-based BFS from all start nodes at once, for components of any size.

    After an even number of hops, every frontier node is itself a start node that has been explored to the
    same depth. While the frontier is small, as in a chain, one join with those paths doubles the depth. A
    large frontier would reach the same nodes along many paths, so it advances one edge at a time.
    """
    single_hops = edges.selectExpr(
        "stack(2, near, far, far, near) AS (node, next)", "1 AS length"
    )
    level, stats = stage(
        edges.selectExpr("group_id", "near AS start", "far AS node", "1 AS n_hops")
    )
    levels = [level]
    depth = 1
    n_edges = stats["n_rows"]
    n_frontier = stats["n_rows"]
    while n_frontier:
        frontier = levels[-1].filter(f"n_hops = {depth}")
        visited = reduce(DataFrame.union, levels)
        stride = depth if depth % 2 == 0 and n_frontier <= 2 * n_edges else 1
        paths = (
            visited.select("start", "node", "n_hops").toDF(*single_hops.columns)
            if stride > 1
            else single_hops
        )
        level, stats = stage(
            balanced_join(frontier, paths, ["node"])
            .filter("start != next")
            .groupBy("group_id", "start", expr("next AS node"))
            .agg(expr("min(n_hops + length) AS n_hops"))
            .join(
                visited.filter(f"n_hops >= {depth - stride}"),
                ["group_id", "start", "node"],
                "left_anti",
            ),
            n_frontier=f"count_if(n_hops = {depth + stride})",
        )
        levels.append(level)
        depth = depth + stride
        n_frontier = stats["n_frontier"]
    return reduce(DataFrame.union, levels).filter("n_hops > 1 AND n_hops % 2 = 1")
