"""Cluster records into entities, the connected components of the match graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from shelfmatch.functions.scores import SCORE_SCALE
from shelfmatch.operators.bridges import find_bridges
from shelfmatch.operators.graph import connected_components
from shelfmatch.operators.reports import explode_values
from shelfmatch.operators.scaling import materialize_lookup
from shelfmatch.operators.similarity import (
    PAIR_KEY,
    lookup_record_numbers,
    expand_to_record_pairs,
    similar_vectors,
)
from shelfmatch.operators.vectors import VectorSpace
from shelfmatch.sources.scratch import materialize


def cluster_records(space: VectorSpace, min_similarity: float) -> DataFrame:
    """Return both catalogs' records with ``cluster_id`` (the cluster's minimum ``side:id``) and ``cluster_size``.

    The graph has one node per distinct vector. Records that share a matched vector belong to the same cluster,
    and every unmatched record is a singleton cluster.
    """
    pairs = similar_vectors(space.left, space.right, min_similarity)
    components = connected_components(
        materialize(pairs.selectExpr("left_vector AS a", "right_vector AS b"))
    )
    records = (
        space.records.drop("terms", "weights", "rests")
        .join(
            materialize_lookup(components.toDF("vector", "cluster")), "vector", "left"
        )
        .withColumn("cluster", coalesce("cluster", "record"))
    )
    cluster_ids = records.groupBy("cluster").agg(
        expr("min(side || ':' || id) AS cluster_id"), expr("count(*) AS cluster_size")
    )
    return records.join(materialize_lookup(cluster_ids), "cluster").drop("cluster")


def find_bridge_matches(space: VectorSpace, min_similarity: float) -> DataFrame:
    """Return the matches whose removal would split a cluster, with ``n_with_left`` and ``n_with_right``.

    These columns count the records still connected to each endpoint once the match is removed. The graph has
    one node per distinct vector, weighted by its record count. Duplicates of a vector form a cycle with any two
    neighbours, so their matches are bridges only if they have a single neighbour, in which case each duplicate's
    match is a separate bridge.
    """
    left, right, _ = space
    edges = similar_vectors(left, right, min_similarity).selectExpr(
        "left_vector AS a",
        "right_vector AS b",
        "left_copies AS a_weight",
        "right_copies AS b_weight",
        "similarity",
    )
    bridges = (
        find_bridges(materialize(edges))
        .filter(
            "(a_weight = 1 AND b_weight IN (1, with_b)) OR (b_weight = 1 AND a_weight = with_a)"
        )
        .selectExpr(
            "a AS left_vector",
            "b AS right_vector",
            "similarity",
            "with_a - a_weight + b_weight AS n_with_left",
            "with_b - b_weight + a_weight AS n_with_right",
        )
    )
    size_cols = ("n_with_left", "n_with_right")
    return expand_to_record_pairs(bridges, left, right, *size_cols).select(
        *PAIR_KEY, "similarity", *size_cols
    )


def merge_clusters(members: DataFrame) -> DataFrame:
    """Merge each cluster into one product: member counts per side, longest title and most frequent manufacturer.

    Null and empty values are ignored, and ties are broken by the smallest value.
    """
    return (
        members.groupBy("cluster_id", "manufacturer")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(side = 'left') AS n_left"),
            expr(
                "min(if(title != '', struct(-length(title), title), NULL)) AS longest"
            ),
        )
        .groupBy("cluster_id")
        .agg(
            expr("sum(n_left) AS n_left"),
            expr("sum(n - n_left) AS n_right"),
            expr("min(longest).title AS title"),
            expr(
                "min(if(manufacturer != '', struct(-n, manufacturer), NULL)).manufacturer AS manufacturer"
            ),
        )
    )


def compare_clusterings(
    space: VectorSpace, gold: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute B-cubed ``precision`` and ``recall`` of the clusters at each threshold ``percent / 100``.

    The ground-truth clusters come from the gold pairs. The gold graph and the graph for each threshold are disjoint
    layers of one graph, so a single connected components run covers them all. The gold layer uses percent 0.
    """
    left, right, _ = space

    def node_id_sql(id_col: str, percent: str = "percent") -> str:
        return f"{id_col} * 101 + {percent}"

    predicted_edges = (
        similar_vectors(left, right, min(percents) / 100)
        .select("*", explode_values("percent", percents))
        .filter(f"billionths >= percent * {SCORE_SCALE // 100}L")
        .selectExpr(
            f"{node_id_sql('left_vector')} AS a", f"{node_id_sql('right_vector')} AS b"
        )
    )
    gold_edges = lookup_record_numbers(gold, left, right).selectExpr(
        node_id_sql("left_record", "0"), node_id_sql("right_record", "0")
    )
    components = materialize_lookup(
        connected_components(materialize(predicted_edges.union(gold_edges)))
    )
    overlaps = (
        space.records.selectExpr(
            "record", "vector", f"{node_id_sql('record', '0')} AS node"
        )
        .join(components, "node", "left")
        .select(
            "record",
            "vector",
            expr("coalesce(component, node) AS true_cluster"),
            explode_values("percent", percents),
        )
        .withColumn("node", expr(node_id_sql("vector")))
        .join(components, "node", "left")
        .groupBy(
            "percent",
            "true_cluster",
            expr(f"coalesce(component, {node_id_sql('record')}) AS predicted_cluster"),
        )
        .agg(expr("count(*) AS n"))
    )
    return _compute_b_cubed(overlaps)


def _compute_b_cubed(overlaps: DataFrame) -> DataFrame:
    """Compute B-cubed metrics from the overlaps between predicted and true clusters.

    Each of the ``n`` records shared by two clusters adds ``n / size`` to each cluster's agreement.
    """
    unpivot_expr = (
        "stack(2, true, predicted_cluster, false, true_cluster) AS (predicted, cluster)"
    )
    return (
        overlaps.selectExpr("percent", "n", unpivot_expr)
        .groupBy("percent", "predicted", "cluster")
        .agg(expr("sum(n) AS size"), expr("sum(double(n) * n) / sum(n) AS agreement"))
        .groupBy("percent")
        .agg(
            expr("count_if(predicted) AS n_clusters"),
            expr("max(size) FILTER (WHERE predicted) AS max_size"),
            expr(
                "sum(agreement) FILTER (WHERE predicted) / sum(size) FILTER (WHERE predicted) AS precision"
            ),
            expr(
                "sum(agreement) FILTER (WHERE NOT predicted) / sum(size) FILTER (WHERE predicted) AS recall"
            ),
        )
    )
