"""Operations on half-open ``[start, stop)`` intervals with integer bounds.

No step requires all rows of a key to fit in one task, and no interval is joined to every period that it
covers. This keeps the operations scalable even if one key has most of the intervals and all of them overlap.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from shelfmatch.operators.scaling import materialize_lookup, add_group_row_number
from shelfmatch.sources.scratch import materialize, measure

# Sentinel values for an unbounded start and an unbounded stop.
ALWAYS, NEVER = -(2**62), 2**62


def add_interval_stop(changes: DataFrame, key: str) -> DataFrame:
    """Add a ``stop`` column with the next ``start`` of the same key. Rows must be unique on ``(key, start)``."""
    numbered = _add_row_numbers(changes, key)
    next_starts = numbered.selectExpr(key, "place - 1 AS place", "start AS stop").hint(
        "merge"
    )
    stop_sql = f"coalesce(stop, {NEVER}) AS stop"
    return numbered.join(next_starts, [key, "place"], "left").selectExpr(
        *changes.columns, stop_sql
    )


def aggregate_over_time(
    intervals: DataFrame, key: str, aggregations: Mapping[str, str]
) -> DataFrame:
    """Return ``(key, period, start, stop, ...)`` for the maximal periods in which the aggregates are constant.

    ``aggregations`` maps non-null columns to ``sum``, ``min`` or ``max``. Periods are numbered from 1, and gaps
    not covered by any interval are omitted. ``intervals`` is read several times, so it should be materialized.

    The interval boundaries form the leaves of a segment tree. Each interval is assigned to the few nodes that
    cover it exactly, and each leaf then aggregates the nodes on its path to the root.
    """
    agg_exprs = [
        expr(f"{function}({name}) AS {name}") for name, function in aggregations.items()
    ]
    boundaries = _add_row_numbers(
        intervals.selectExpr(key, "explode(array(start, stop)) AS start").distinct(),
        key,
    )
    low = "(shiftright(first - 1, level) + 1)"
    high = "shiftright(last, level)"
    nodes = materialize(
        intervals.filter("start < stop")
        .join(boundaries.toDF(key, "start", "first").hint("merge"), [key, "start"])
        .join(boundaries.toDF(key, "stop", "last").hint("merge"), [key, "stop"])
        .selectExpr("*", "explode(sequence(0, length(bin(last - first)) - 1)) AS level")
        .selectExpr(
            "*",
            f"explode(array(if({low} % 2 = 1, {low}, NULL), if({high} % 2 = 1, {high} - 1, NULL))) node",
        )
        .filter(f"node IS NOT NULL AND {low} < {high}")
        .groupBy(key, "level", "node")
        .agg(*agg_exprs)
    )
    leaves = materialize(
        boundaries.join(
            materialize_lookup(
                nodes.groupBy(key).agg(expr("collect_set(level) AS levels"))
            ),
            key,
        )
        .selectExpr("*", "explode(levels) AS level")
        .withColumn("node", expr("shiftright(place, level)"))
        .join(nodes.hint("merge"), [key, "level", "node"], "left")
        .groupBy(key, "place", "start")
        .agg(struct(*agg_exprs).alias("state"))
    )
    previous_states = leaves.selectExpr(
        key, "place + 1 AS place", "state AS before"
    ).hint("merge")
    changes = (
        leaves.join(previous_states, [key, "place"], "left")
        .filter("NOT state <=> before")
        .select(key, "start", "state")
    )
    periods = (
        add_interval_stop(changes, key)
        .select(key, "start", "stop", "state.*")
        .dropna(subset=list(aggregations))
    )
    return _add_row_numbers(periods, key).selectExpr(
        key, "int(place) AS period", "start", "stop", *aggregations
    )


def _add_row_numbers(df: DataFrame, key: str) -> DataFrame:
    """Add ``place``, the 1-based row number within each key ordered by ``start``, and materialize the result."""
    df, stats = measure(df)
    return materialize(
        add_group_row_number(df, key, ["start"], "place", stats["n_rows"])
    )
