"""Skew-resistant joins and rankings."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, row_number
from pyspark.sql.types import BooleanType, NumericType

from shelfmatch.sources.scratch import materialize, measure

BROADCAST_BYTES = 64 * 2**20
# Target rows per task: the minimum that justifies the task overhead, and the preferred maximum.
MIN_TASK_ROWS = 20_000
TASK_ROWS = 2_000_000
# Maximum tasks per stage. Beyond this, scheduling overhead outweighs the benefit of smaller tasks.
MAX_TASKS = 200_000
# Maximum number of rows per group that a window function may process in one task.
GROUP_ROWS = 5_000_000
# A hot join key is salted into grid cells with about this many rows from each side.
CELL_ROWS = 1_500


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a join strategy hint to a DataFrame whose size is known to be at most ``n_bytes``.

    If it is too large to broadcast, use a shuffle join, where adaptive execution splits skewed
    partitions: shuffle hash join if the partitions are small, otherwise sort-merge join, which can spill.
    A hint is always set, because Spark's size estimates ignore ``explode`` and it might broadcast
    the other side.
    """
    if fits_broadcast(n_bytes):
        return df.hint("broadcast")
    return df.hint(
        "shuffle_hash"
        if fits_broadcast(n_bytes // _get_shuffle_partitions(df))
        else "merge"
    )


def fits_broadcast(n_bytes: int) -> bool:
    return n_bytes <= BROADCAST_BYTES


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table with one row per join key, and broadcast it if it is small.

    Truncating the lineage also matters for large tables: adaptive execution does not split a skewed join
    that directly follows an aggregation on the join key.
    """
    return broadcast_if_small(*materialize_with_size(df))


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its estimated size in bytes."""
    df, stats = measure(df, n_bytes=f"sum({row_size_sql(df)})")
    return df, stats["n_bytes"]


def row_size_sql(df: DataFrame) -> str:
    """Return a SQL expression that estimates a row's in-memory size in bytes."""
    fields = df.schema.fields
    variable_width_cols = [
        field.name
        for field in fields
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    return " + ".join(
        [
            str(16 * len(fields)),
            *(f"coalesce(octet_length(string({c})), 0)" for c in variable_width_cols),
        ]
    )


def tasks_for(spark: SparkSession, n_rows: float) -> int:
    """Return the task count for ``n_rows``: one per core given enough rows, and full waves for larger inputs."""
    cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (TASK_ROWS * cores))
    return max(1, min(math.ceil(n_rows / MIN_TASK_ROWS), n_waves * cores, MAX_TASKS))


def _get_shuffle_partitions(df: DataFrame, min_rows: int = 0) -> int:
    """Return the session's shuffle partition count, or the task count for ``min_rows`` rows if that is higher."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), tasks_for(spark, min_rows)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def balanced_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys so that no task outputs much more than ``TASK_ROWS`` rows.

    Adaptive execution detects skew by input size, so it misses keys with few input rows but very many
    output pairs. This join counts the pairs per key first and splits each hot key into a grid. Each left
    row is hashed to a grid row and replicated across it, and each right row likewise to a grid column, so
    every pair is produced in exactly one cell. Both inputs are read twice, so they should be cheap to compute.
    """
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        expr("count_if(is_left) AS n_left"), expr("count_if(NOT is_left) AS n_right")
    )
    is_hot = f"double(n_left) * n_right > {CELL_ROWS**2}"
    key_counts, stats = measure(
        key_counts.filter("n_left > 0 AND n_right > 0"),
        work="sum(double(n_left) * n_right + n_left + n_right)",
        n_hot=f"count_if({is_hot})",
        hot_bytes=f"sum(if({is_hot}, {row_size_sql(key_counts)}, 0))",
    )
    n_tasks = tasks_for(left.sparkSession, stats["work"])
    join_keys = list(keys)
    if stats["n_hot"]:
        grid_sizes = key_counts.filter(is_hot).selectExpr(
            *keys,
            f"ceil(n_left / {CELL_ROWS}) AS grid_rows",
            f"ceil(n_right / {CELL_ROWS}) AS grid_columns",
        )
        grid_sizes = broadcast_if_small(grid_sizes, stats["hot_bytes"])
        left = _salt_and_replicate(
            left, grid_sizes, keys, own="grid_row", other="grid_column"
        )
        right = _salt_and_replicate(
            right, grid_sizes, keys, own="grid_column", other="grid_row"
        )
        join_keys += ["grid_row", "grid_column"]
    joined = (
        left.repartition(n_tasks, *join_keys)
        .hint("merge")
        .join(right.repartition(n_tasks, *join_keys), join_keys)
    )
    return joined.drop("grid_row", "grid_column")


def _salt_and_replicate(
    df: DataFrame, grid_sizes: DataFrame, keys: Sequence[str], own: str, other: str
) -> DataFrame:
    # Salt with a row hash rather than a random number, so a retried task assigns the row to the same cell.
    return df.join(grid_sizes, list(keys), "left").selectExpr(
        *df.columns,
        f"pmod(xxhash64({', '.join(df.columns)}), coalesce({own}s, 1)) AS {own}",
        f"explode(sequence(0, coalesce({other}s, 1) - 1)) AS {other}",
    )


def top_per_group(df: DataFrame, partition_by: str, order: str, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``. ``partition_by`` and ``order`` are SQL fragments.

    Spark applies the ``row_number`` limit within each input partition before the shuffle, so a very large
    group is never sent to a single task in full.
    """
    ranked = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS rank"
    )
    return ranked.filter(f"rank <= {k}")


def add_group_row_number(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    name: str,
    max_group_size: int,
) -> DataFrame:
    """Add a 1-based row number within each group, given an upper bound on the group size.

    Groups too large for one task are range-partitioned. A row's number is then its position in its
    own partition plus the number of the group's rows in earlier partitions.
    """
    if max_group_size <= GROUP_ROWS:
        return df.withColumn(
            name, row_number().over(Window.partitionBy(group_col).orderBy(*order))
        )
    sorted_df = materialize(
        df.repartitionByRange(
            _get_shuffle_partitions(df, max_group_size), group_col, *order
        )
        .sortWithinPartitions(group_col, *order)
        .selectExpr(
            "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS slot"
        )
    )
    partition_stats = sorted_df.groupBy(group_col, "part").agg(
        expr("count(*) AS n"), expr("min(slot) AS first_slot")
    )
    offsets = partition_stats.selectExpr(
        group_col,
        "part",
        f"sum(n) OVER (PARTITION BY {group_col} ORDER BY part) - n - first_slot + 1 AS shift",
    )
    return sorted_df.join(offsets, [group_col, "part"]).selectExpr(
        *df.columns, f"slot + shift AS {name}"
    )


def repeat_rows(df: DataFrame, count_sql: str, name: str, most: int) -> DataFrame:
    """Repeat each row ``count_sql`` times (a SQL expression from 1 to ``most``) and number the repeats from 1."""
    if most <= CELL_ROWS:
        return df.selectExpr("*", f"explode(sequence(1L, {count_sql})) AS {name}")
    chunk_size = math.isqrt(most)
    chunks = df.selectExpr(
        "*", f"explode(sequence(1L, {count_sql}, {chunk_size})) AS chunk"
    )
    return chunks.repartition(
        _get_shuffle_partitions(df, most), *chunks.columns
    ).selectExpr(
        *df.columns,
        f"explode(sequence(chunk, least(chunk + {chunk_size - 1}, {count_sql}))) AS {name}",
    )
