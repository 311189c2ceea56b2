"""Approximate maximum-weight one-to-one matching.

Records with the same vector (its copies) are interchangeable, so this is a transportation problem between distinct
vectors: how many ``units`` (links) to assign to each vector pair. Every connected component is solved as follows:

1. Run an epsilon-scaling auction on a *candidate set* of a few pairs per vector, which gives each vector a price.
2. Check all other pairs against the prices. Underpriced pairs bound how much the total could still improve.
3. If that bound is within the tolerance, the component has converged. Otherwise add a sample of those pairs to the
   candidate set and repeat.

As in Clarkson's method for linear programs, each sample reduces the underpriced pairs by a large factor. The full
set of pairs is only scanned. The shuffled data is the candidate set, which scales with vectors rather than pairs.

The auction is partitioned into *markets*, each of which runs in one task and holds whole regions of the candidate
graph. In the initial phase every market is solved independently, and a vector allocated in several markets keeps its
highest bids. That ends the auction unless too many units were outbid, which requires many cross-region pairs. In
that case the markets run through the epsilon schedule in lockstep.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfmatch.operators.auction import Market
from shelfmatch.operators.graph import connected_components
from shelfmatch.operators.one_to_one import select_greedy_links
from shelfmatch.operators.regions import partition_graph
from shelfmatch.operators.scaling import (
    materialize_lookup,
    broadcast_if_small,
    add_group_row_number,
    repeat_rows,
    tasks_for,
    materialize_with_size,
)
from shelfmatch.operators.similarity import PAIR_KEY, VECTOR_PAIR_KEY
from shelfmatch.operators.vectors import SIDES, VectorSpace
from shelfmatch.sources.scratch import materialize, measure, delete_staged, stage

# Approximate number of pairs sampled per vector in each iteration, plus two for each of its copies.
DRAWN_PAIRS = 30
# Approximate maximum number of candidate pairs per region.
TASK_EDGES = 2_000_000
# Epsilon scaling factor: each epsilon is this many times smaller than the previous one.
STEP_RATIO = 6

# An auction phase: (epsilon, bidding side).
Phase = tuple[float, str]
# Index of the initial phase, which runs all other phases locally. It is even, like all in which the left side bids.
_INITIAL_PHASE = -2


def find_max_weight_matching(
    vector_pairs: DataFrame, space: VectorSpace, tolerance: float = 0.001
) -> DataFrame:
    """Return ``(left_id, right_id, similarity)`` links whose total similarity is within ``tolerance`` of the optimum.

    The matching is maximal: no pair is left with both records unmatched.
    """
    vector_pairs = materialize(vector_pairs)
    links = materialize(
        _expand_flows_to_records(find_max_weight_flows(vector_pairs, tolerance), space)
    )
    return select_greedy_links(vector_pairs, space, given=links)


def find_max_weight_flows(
    vector_pairs: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return ``(left_vector, right_vector, similarity, units)`` for the materialized pairs with positive flow."""
    components = connected_components(
        vector_pairs.selectExpr("left_vector AS a", "right_vector AS b")
    )
    pairs, stats = stage(
        vector_pairs.join(
            materialize_lookup(components.toDF("left_vector", "component")),
            "left_vector",
        ),
        lightest="min(billionths)",
        heaviest="max(billionths)",
    )
    # Split the tolerance across three sources of error: the final epsilon, unmatched copies and non-candidate pairs.
    error_budget = tolerance / 3
    epsilons = [stats["lightest"] * error_budget]
    while epsilons[0] * STEP_RATIO < stats["heaviest"]:
        epsilons.insert(0, epsilons[0] * STEP_RATIO)

    active_pairs, candidates, underpriced = (
        pairs,
        pairs.limit(0),
        pairs.withColumn("excess", col("billionths")),
    )
    vector_stats = _compute_gains_and_sample_rates(underpriced)
    converged_flows = []
    for iteration in count():
        candidates = candidates.select(*pairs.columns).union(
            _sample_pairs(underpriced, vector_stats, iteration).select(*pairs.columns)
        )
        allocations = _auction(candidates, list(product(epsilons, SIDES)), error_budget)
        underpriced = materialize(
            _find_underpriced_pairs(active_pairs, allocations, epsilons[-1])
        )
        vector_stats = _compute_gains_and_sample_rates(underpriced)
        unconverged, n_bytes = materialize_with_size(
            _find_unconverged_components(vector_stats, allocations, error_budget)
        )
        unconverged = broadcast_if_small(unconverged, n_bytes)
        converged_flows.append(
            allocations.filter("units > 0").join(unconverged, "component", "left_anti")
        )
        if not n_bytes:
            return reduce(DataFrame.union, converged_flows).select(
                *VECTOR_PAIR_KEY, "similarity", "units"
            )
        active_pairs, candidates, underpriced = (
            df.join(unconverged, "component", "semi")
            for df in (pairs, allocations, underpriced)
        )


def _ends(pairs: DataFrame, own: str, *shared: str) -> DataFrame:
    """Unpivot each pair to one row per side: ``side``, ``vector``, that side's ``own`` column and ``shared``."""
    stack_args = ", ".join(f"'{side}', {side}_vector, {side}_{own}" for side in SIDES)
    return pairs.selectExpr(f"stack(2, {stack_args}) AS (side, vector, {own})", *shared)


def _join_both_sides(pairs: DataFrame, vectors: DataFrame, name: str) -> DataFrame:
    """Join column ``name`` of ``vectors`` onto both sides of each pair, defaulting to 0 for missing vectors."""
    for side in SIDES:
        side_lookup = vectors.selectExpr(
            f"vector AS {side}_vector", f"{name} AS {side}_{name}"
        )
        pairs = pairs.join(side_lookup, f"{side}_vector", "left").fillna(
            0, f"{side}_{name}"
        )
    return pairs


def _find_underpriced_pairs(
    pairs: DataFrame, allocations: DataFrame, epsilon: float
) -> DataFrame:
    """Return the non-candidate pairs whose weight exceeds their two prices plus ``epsilon``, with that ``excess``."""
    prices = materialize_lookup(
        _ends(allocations, "price").groupBy("vector").agg(expr("max(price) AS price"))
    )
    return (
        _join_both_sides(pairs, prices, "price")
        .selectExpr(
            *pairs.columns,
            f"billionths - left_price - right_price - {epsilon}D AS excess",
        )
        .filter("excess > 0")
        .join(allocations, VECTOR_PAIR_KEY, "left_anti")
    )


def _compute_gains_and_sample_rates(underpriced: DataFrame) -> DataFrame:
    """Compute each vector's maximum possible ``gain`` and the sample rate (``chance``) of its underpriced pairs."""
    by_vector = _ends(underpriced, "copies", "component", "excess").groupBy(
        "component", "side", "vector", "copies"
    )
    sample_rate_sql = f"({DRAWN_PAIRS} + 2 * copies) / count(*) AS chance"
    return materialize_lookup(
        by_vector.agg(expr("copies * max(excess) AS gain"), expr(sample_rate_sql))
    )


def _sample_pairs(
    underpriced: DataFrame, vector_stats: DataFrame, seed: int
) -> DataFrame:
    """Sample each pair at the lower of its two vectors' rates, so high-degree vectors are not oversampled."""
    uniform_sql = f"shiftrightunsigned(xxhash64(left_vector, right_vector, {seed}), 11) / {2**53}D"
    return _join_both_sides(underpriced, vector_stats, "chance").filter(
        f"{uniform_sql} < least(left_chance, right_chance)"
    )


def _find_unconverged_components(
    vector_stats: DataFrame, allocations: DataFrame, error_budget: float
) -> DataFrame:
    """Return the components whose possible gain exceeds the error budget.

    Raising either side's prices by its gains would leave no pair underpriced, so the smaller sum is an upper bound.
    """
    left_gain_sql, right_gain_sql = (
        f"sum(if(side = '{side}', gain, 0))" for side in SIDES
    )
    gains = vector_stats.groupBy("component").agg(
        expr(f"least({left_gain_sql}, {right_gain_sql}) AS surplus")
    )
    surplus_terms = gains.union(
        allocations.selectExpr("component", f"-{error_budget}D * units * billionths")
    )
    return (
        surplus_terms.groupBy("component")
        .agg(expr("sum(surplus) AS surplus"))
        .filter("surplus > 0")
        .drop("surplus")
    )


def _assign_regions(candidates: DataFrame) -> DataFrame:
    """Add both vectors' regions (partitions of their component). A component that fits in one task is one region."""
    large_components, n_bytes = materialize_with_size(
        candidates.groupBy("component").count().filter(f"count > {TASK_EDGES}")
    )
    if not n_bytes:
        return candidates.selectExpr("*", *(f"0L AS {side}_region" for side in SIDES))
    edges = candidates.join(
        broadcast_if_small(large_components, n_bytes), "component", "semi"
    ).select(*VECTOR_PAIR_KEY)
    regions = partition_graph(edges.toDF("a", "b"), TASK_EDGES)
    return _join_both_sides(
        candidates, materialize_lookup(regions.toDF("vector", "region")), "region"
    )


def _auction(
    candidates: DataFrame, phases: list[Phase], error_budget: float
) -> DataFrame:
    """Run the auction, adding ``units`` and both prices. Components advance and finish independently.

    A phase ends once the prices of the bidders' unmatched copies sum to at most ``error_budget / 2`` of the total.
    """
    candidates, stats = measure(candidates)
    tie_breaker_sql = (
        "pmod(xxhash64(left_vector, right_vector), 1000003) / 1000003 AS luck"
    )
    pairs = _assign_regions(candidates).selectExpr(
        "*",
        tie_breaker_sql,
        "0L AS units",
        "double('inf') AS left_price",
        "0D AS right_price",
        f"{_INITIAL_PHASE} AS phase",
    )
    n_markets = tasks_for(pairs.sparkSession, 4 * stats["n_rows"])
    finished = []
    stale_dfs = []
    while True:
        allocations, _ = stage(_one_pass(pairs, phases, n_markets))
        delete_staged(*stale_dfs)
        is_done_sql = f"has_ended AND reached IN ({_INITIAL_PHASE}, {len(phases) - 1})"
        progress, stats = measure(
            _get_component_progress(allocations, error_budget / 2),
            n_done=f"count_if({is_done_sql})",
        )
        if stats["n_done"] == stats["n_rows"]:
            return reduce(DataFrame.unionByName, finished, allocations)
        with_progress = allocations.join(
            broadcast_if_small(progress, 48 * stats["n_rows"]), "component"
        )
        if stats["n_done"]:
            finished.append(
                materialize(
                    with_progress.filter(is_done_sql).select(*allocations.columns)
                )
            )
        should_restart_sql = f"phase = {_INITIAL_PHASE} OR has_ended AND phase % 2 = 1"
        column_updates = {
            "units": expr(f"if({should_restart_sql}, 0, units)"),
            "left_price": expr(f"if({should_restart_sql}, double('inf'), left_price)"),
            "phase": expr("greatest(phase + int(has_ended), 0)"),
        }
        pairs = (
            with_progress.filter(f"NOT ({is_done_sql})")
            .withColumns(column_updates)
            .select(*allocations.columns)
        )
        stale_dfs = [allocations]


def _one_pass(pairs: DataFrame, phases: list[Phase], n_markets: int) -> DataFrame:
    """Run bidding within each market, then keep each vector's highest bids across all markets."""

    def place_bids(market: Market, phase: int) -> None:
        for index, (epsilon, side) in enumerate(
            phases if phase == _INITIAL_PHASE else [phases[phase]]
        ):
            if index and side == "left":
                market.restart()
            market.bid(side, epsilon)

    def resolve_bids(market: Market, phase: int) -> None:
        epsilon, side = (
            (phases[-1][0], "left") if phase == _INITIAL_PHASE else phases[phase]
        )
        market.settle(side, epsilon)

    bids = _run_partitioned_auctions(
        pairs, _bidder_column_sql("region"), n_markets, place_bids
    )
    return _run_partitioned_auctions(
        bids, "if(phase % 2 = 0, right_region, left_region)", n_markets, resolve_bids
    )


def _run_partitioned_auctions(
    pairs: DataFrame,
    region: str,
    n_markets: int,
    auction_fn: Callable[[Market, int], None],
) -> DataFrame:
    """Hash-partition the pairs by component and ``region``, then apply ``auction_fn`` per market and phase."""

    def run_market(table: pa.Table) -> pa.Table:
        market = Market(
            table.drop_columns("market").sort_by(
                [(name, "ascending") for name in VECTOR_PAIR_KEY]
            )
        )
        auction_fn(market, table["phase"][0].as_py())
        return market.table()

    market_sql = f"int(pmod(xxhash64(component, {region}), {n_markets})) AS market"
    partitioned = pairs.selectExpr("*", market_sql).repartitionById(n_markets, "market")
    return partitioned.groupBy("market", "phase").applyInArrow(
        run_market, pairs.schema.toNullable()
    )


def _get_component_progress(allocations: DataFrame, error_budget: float) -> DataFrame:
    """Return each component's current phase (``reached``) and whether that phase ``has_ended``."""
    bidders = allocations.groupBy(
        "component", "phase", expr(_bidder_column_sql("vector"))
    ).agg(
        expr(
            f"(max({_bidder_column_sql('copies')}) - sum(units)) * max({_bidder_column_sql('price')}) AS unspent"
        ),
        expr("sum(double(units) * billionths) AS total"),
    )
    has_ended = expr(f"sum(unspent) <= {error_budget}D * sum(total) AS has_ended")
    return bidders.groupBy("component", expr("phase AS reached")).agg(has_ended)


def _bidder_column_sql(column: str) -> str:
    return f"if(phase % 2 = 0, left_{column}, right_{column})"


def _expand_flows_to_records(flows: DataFrame, space: VectorSpace) -> DataFrame:
    """Assign each unit of flow one record of its left vector and one of its right vector."""
    max_units = min(space.left.most_copies, space.right.most_copies)
    links = repeat_rows(flows, "units", "unit", max_units)
    for side, vectors in (("left", space.left), ("right", space.right)):
        vector_col = f"{side}_vector"
        row_number_col = f"{side}_place"
        records = vectors.records.selectExpr(
            f"vector AS {vector_col}", f"id AS {side}_id"
        )
        links = add_group_row_number(
            links,
            vector_col,
            [*VECTOR_PAIR_KEY, "unit"],
            row_number_col,
            vectors.most_copies,
        ).join(
            add_group_row_number(
                records, vector_col, [f"{side}_id"], row_number_col, vectors.most_copies
            ),
            [vector_col, row_number_col],
        )
    return links.select(*VECTOR_PAIR_KEY, *PAIR_KEY, "similarity")
