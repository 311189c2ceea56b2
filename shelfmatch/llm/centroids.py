"""Compute subtree sums over a forest of parent edges using centroid decomposition.

A component's *centroid* is the deepest node whose subtree contains more than half of the component. Each
iteration sums the values in that subtree, adds the sum to every node on the path from the centroid to the
component root, and removes the centroid. The remaining components are at most half the size, so a chain of a
million nodes takes twenty iterations instead of a million, and a node with a million children takes one.

Invariant: a node's result is its running total plus the values in its subtree within its current component.
Iterations use joins and partial aggregations until a component fits in one task, then switch to NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from shelfmatch.llm.counting import group_round_robin
from shelfmatch.operators.scaling import materialize_lookup, tasks_for
from shelfmatch.sources.scratch import materialize, delete_staged, stage

# Maximum size of a component decomposed within one task, and the approximate number of nodes per task.
MAX_NODES_PER_TASK = 200_000

_COMPONENT_ROOT_COLUMNS = ["top_branch", "top_depth"]


def compute_subtree_sums(
    nodes: DataFrame, ancestors: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Replace each long column in ``values`` with its sum over the node's subtree, including the node itself.

    The forest is split into *branches*: downward paths with an ID of type long. Nodes are keyed by ``branch`` and
    ``depth``. ``parent_branch`` is the branch of the parent node (null at depth 0), and ``size`` is the number of
    nodes in the subtree. ``ancestors`` contains ``(branch, depth, ancestor_branch)`` for each branch and every
    depth above its first node. Other columns are preserved.
    """
    ancestors = materialize_lookup(ancestors)
    initial_state = {"top_depth": lit(0).cast("long"), "n_below": col("size")}
    totals = {f"total_{name}": lit(0).cast("long") for name in values}
    large_df = _add_ancestor_branch(
        nodes.withColumns(initial_state | totals), ancestors, "top_depth", "top_branch"
    )
    small_dfs, n_nodes = [], 0
    while True:
        split_df, metrics = _split_at_centroids(large_df, ancestors, values)
        small_dfs.append(split_df.filter("fits_task").drop("fits_task"))
        large_df = split_df.filter("NOT fits_task").drop("fits_task")
        n_nodes = max(n_nodes, metrics["n_rows"])
        if not metrics["n_large"]:
            break
    n_tasks = max(
        math.ceil(n_nodes / MAX_NODES_PER_TASK), tasks_for(nodes.sparkSession, n_nodes)
    )
    assigned_df = reduce(DataFrame.union, small_dfs).selectExpr(
        "*",
        f"int(pmod(xxhash64({', '.join(_COMPONENT_ROOT_COLUMNS)}), {n_tasks})) AS task",
    )
    solve_locally = partial(
        _solve_components_locally, values=values, columns=nodes.columns
    )
    return group_round_robin(assigned_df, "task", n_tasks).applyInArrow(
        lambda group: solve_locally(group), nodes.schema.toNullable()
    )


def _add_ancestor_branch(
    nodes: DataFrame, ancestors: DataFrame, depth_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the branch of each node's ancestor at the depth given by ``depth_col``."""
    joined_df = nodes.join(
        ancestors.toDF("branch", depth_col, output_col), ["branch", depth_col], "left"
    )
    return joined_df.withColumn(output_col, coalesce(output_col, "branch"))


def _split_at_centroids(
    nodes: DataFrame, ancestors: DataFrame, values: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Split every component, keyed by its root, once. ``n_below`` is a node's subtree size within its component."""
    roots_df = nodes.filter("branch = top_branch AND depth = top_depth").selectExpr(
        *_COMPONENT_ROOT_COLUMNS, "n_below AS n_nodes"
    )
    on_path = "2 * n_below > n_nodes"
    centroids_df = (
        nodes.join(materialize_lookup(roots_df), _COMPONENT_ROOT_COLUMNS)
        .filter(on_path)
        .groupBy(*_COMPONENT_ROOT_COLUMNS, "n_nodes")
        .agg(
            expr("max_by(branch, depth) AS centroid_branch"),
            expr("max(depth) AS centroid_depth"),
            expr("max(depth) + 1 AS child_depth"),
            expr("min(n_below) AS n_cut"),
        )
    )
    annotated_df = _add_ancestor_branch(
        nodes.join(materialize_lookup(centroids_df), _COMPONENT_ROOT_COLUMNS),
        ancestors,
        "centroid_depth",
        "own_branch",
    )
    annotated_df, _ = stage(
        _add_ancestor_branch(
            annotated_df, ancestors, "child_depth", "child_branch"
        ).selectExpr(
            "*", "depth >= centroid_depth AND own_branch = centroid_branch AS is_cut"
        )
    )

    # The centroid becomes a singleton component, each child roots a new component, and the rest keep their root.
    new_root_cols = {
        "new_branch": expr(
            "if(is_cut, if(depth = centroid_depth, branch, child_branch), top_branch)"
        ),
        "new_depth": expr("if(is_cut, least(depth, child_depth), top_depth)"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in values]
    relabelled_df = annotated_df.withColumns(new_root_cols)
    components_df = materialize(
        relabelled_df.groupBy(*_COMPONENT_ROOT_COLUMNS, *new_root_cols, "is_cut").agg(
            count("*").alias("n"), *sum_exprs
        )
    )
    cut_sums_df = (
        components_df.filter("is_cut")
        .groupBy(*_COMPONENT_ROOT_COLUMNS)
        .agg(struct(*sum_exprs).alias("cut"))
    )
    oversized_df = components_df.filter(f"n > {MAX_NODES_PER_TASK}").select(
        *new_root_cols, "n"
    )
    updates = {
        "top_branch": "new_branch",
        "top_depth": "new_depth",
        "n_below": f"if({on_path}, greatest(n_below - n_cut, 1), n_below)",
        **{
            f"total_{name}": f"total_{name} + if({on_path}, cut.{name}, 0)"
            for name in values
        },
        **{name: f"if({on_path} AND is_cut, 0, {name})" for name in values},
    }
    result = stage(
        relabelled_df.join(materialize_lookup(cut_sums_df), _COMPONENT_ROOT_COLUMNS)
        .join(materialize_lookup(oversized_df), list(new_root_cols), "left")
        .selectExpr(
            *(f"{updates.get(name, name)} AS {name}" for name in nodes.columns),
            "n IS NULL AS fits_task",
        ),
        n_large="count_if(NOT fits_task)",
    )
    delete_staged(annotated_df)
    return result


def _solve_components_locally(
    nodes: pa.Table, values: Sequence[str], columns: Sequence[str]
) -> pa.Table:
    def to_matrix(names: Sequence[str]) -> np.ndarray:
        return np.column_stack([nodes[name].fill_null(0).to_numpy() for name in names])

    node_ids = to_matrix(["branch", "depth"])
    parent_ids = to_matrix(["parent_branch", "depth"]) - [0, 1]
    is_root = (node_ids == to_matrix(_COMPONENT_ROOT_COLUMNS)).all(1)
    branches, depths = np.vstack(
        [node_ids, np.where(is_root[:, None], node_ids, parent_ids)]
    ).T
    keys, parent_keys = (
        np.unique(branches, return_inverse=True)[1] * (depths.max() + 1) + depths
    ).reshape(2, -1)
    order = np.argsort(keys)
    parents = order[np.searchsorted(keys[order], parent_keys)]
    totals = to_matrix([f"total_{name}" for name in values])
    totals += centroid_decompose(
        parents, nodes["n_below"].to_numpy(), to_matrix(values)
    )[0]
    results = dict(zip(values, totals.T))
    return pa.table({name: results.get(name, nodes[name]) for name in columns})


def centroid_decompose(
    parents: np.ndarray, sizes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the subtree sums of the rows of ``values`` and the iteration count. A root is its own parent."""
    totals = np.zeros_like(values)
    nodes = np.arange(len(parents))
    n_iterations = 0
    roots = _find_roots(parents)
    while len(nodes):
        indices = np.arange(len(nodes))
        on_path = 2 * sizes > sizes[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != indices)]] = False
        new_parents = np.where(is_centroid | is_centroid[parents], indices, parents)
        new_roots = _find_roots(new_parents)
        is_cut = is_centroid | (new_roots != roots)
        cut_sums = np.zeros((len(nodes), values.shape[1]), values.dtype)
        np.add.at(cut_sums, roots[is_cut], values[nodes[is_cut]])
        totals[nodes[on_path]] += cut_sums[roots[on_path]]
        sizes = (
            sizes - on_path * np.bincount(roots[is_cut], minlength=len(nodes))[roots]
        )

        keep_mask = ~is_centroid
        new_indices = np.cumsum(~is_centroid) - 1
        parents = new_indices[new_parents[keep_mask]]
        roots = new_indices[new_roots[keep_mask]]
        nodes = nodes[keep_mask]
        sizes = sizes[keep_mask]
        n_iterations = n_iterations + 1
    return totals, n_iterations


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return parents
