"""Partition a graph into size-bounded regions with few edges between them.

Uses affinity clustering (Bateni et al., 2017) with a size limit. Each region merges with the neighbour it shares
the most edges with, so dense clusters form before the sparse links between them are considered. Each iteration at
least halves the number of regions that are still growing. A graph that is highly interconnected at every scale has
no such partitioning, so its regions stay small.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from shelfmatch.operators.graph import connected_components
from shelfmatch.operators.scaling import materialize_lookup, broadcast_if_small
from shelfmatch.sources.scratch import delete_staged, stage

_ROW_BYTES = 32


def partition_graph(edges: DataFrame, max_edges: int) -> DataFrame:
    """Return ``(node, region)`` for undirected ``(a, b)`` edges. Each region is connected and labelled with a node id.

    Each edge, including duplicates, adds 0.5 to the size of each endpoint's region. Only single-node regions can
    exceed ``max_edges``. ``edges`` is read twice, so it should be materialized.
    """
    node_sizes = (
        edges.selectExpr("stack(2, a, b) AS node")
        .groupBy("node")
        .agg(expr("count(*) / 2 AS size"))
    )
    levels = [stage(node_sizes.selectExpr("node", "node AS region", "size"))[0]]
    cross_edges, stats = stage(
        _aggregate_cross_edges(edges.selectExpr("a", "b", "1L AS n_edges"))
    )
    for iteration in count():
        if not stats["n_rows"]:
            break
        merged, n_bytes = _merge_adjacent_regions(
            cross_edges, levels[-1], max_edges, iteration
        )
        levels.append(merged)
        # Regions whose merge was rejected are not in `merged`, so the inner joins drop their edges and they stop growing.
        relabelled = cross_edges
        for endpoint in "ab":
            labels = broadcast_if_small(
                merged.selectExpr(f"node AS {endpoint}", "region"), n_bytes
            )
            relabelled = (
                relabelled.join(labels, endpoint)
                .drop(endpoint)
                .withColumnRenamed("region", endpoint)
            )
        previous_edges, (cross_edges, stats) = cross_edges, stage(
            _aggregate_cross_edges(relabelled)
        )
        delete_staged(previous_edges)

    regions = levels[-1].select("node", "region")
    for level in reversed(levels[:-1]):
        regions = level.join(
            regions.toDF("region", "higher").hint("merge"), "region", "left"
        ).selectExpr("node", "coalesce(higher, region) AS region")
    regions, _ = stage(regions)
    delete_staged(cross_edges, *levels)
    return regions


def _aggregate_cross_edges(edges: DataFrame) -> DataFrame:
    """Sum ``n_edges`` for each unordered pair of distinct regions."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return (
        edges.filter("a != b")
        .groupBy(*endpoints)
        .agg(F.sum("n_edges").alias("n_edges"))
    )


def _merge_adjacent_regions(
    cross_edges: DataFrame, level: DataFrame, max_edges: int, iteration: int
) -> tuple[DataFrame, int]:
    """Return ``(node, region, size)`` for regions that merge within ``max_edges``, and the result's estimated bytes."""
    directed_edges = cross_edges.selectExpr(
        "stack(2, a, b, b, a) AS (a, b)",
        f"struct(n_edges, xxhash64(a, b, {iteration})) AS affinity",
    )
    best_neighbours, _ = stage(
        directed_edges.groupBy("a").agg(expr("max_by(b, affinity) AS b"))
    )
    region_sizes = level.groupBy(col("region").alias("node")).agg(
        F.sum("size").alias("size")
    )
    proposed_merges, _ = stage(
        connected_components(best_neighbours).join(region_sizes, "node")
    )
    accepted_merges = (
        proposed_merges.groupBy("component")
        .agg(F.min("node").alias("region"), F.sum("size").alias("total"))
        .filter(f"total <= {max_edges}")
    )
    merged, stats = stage(
        proposed_merges.join(materialize_lookup(accepted_merges), "component").select(
            "node", "region", "size"
        )
    )
    delete_staged(best_neighbours, proposed_merges)
    return merged, _ROW_BYTES * stats["n_rows"]
