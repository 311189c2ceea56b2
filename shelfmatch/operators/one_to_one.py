"""Greedy one-to-one matching by descending similarity, with ties broken by lowest left id, then lowest right id.

The greedy algorithm is sequential, but two parallel steps reproduce it exactly. They alternate until no pairs remain.

*Mutual choices.* The j-th unmatched duplicate of each vector chooses its j-th best unmatched candidate
record. It cannot get a better one, because earlier duplicates take priority. Two records that choose each
other are therefore linked. This resolves most pairs, including large groups of duplicates, in a single pass.

*Leading pairs.* Connected components are independent, and whether a pair is accepted depends only on the
pairs ranked before it. A task can therefore run the algorithm on as many of a component's top pairs as it can
hold. This resolves chains and dense clusters, where few choices are mutual.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from functools import reduce
from typing import Iterator, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from shelfmatch.operators.graph import connected_components
from shelfmatch.operators.scaling import (
    materialize_lookup,
    add_group_row_number,
    repeat_rows,
    tasks_for,
)
from shelfmatch.operators.similarity import PAIR_KEY, VECTOR_PAIR_KEY
from shelfmatch.operators.vectors import VectorSpace
from shelfmatch.sources.scratch import materialize, delete_staged, stage

# Maximum number of record pairs per component that one task processes sequentially.
TASK_PAIRS = 1_000_000

_GREEDY_SORT_KEY = "struct(-billionths AS weakness, left_id, right_id)"


class _MatchingState(NamedTuple):
    """Unresolved vector pairs (``edges``) and the unmatched ``(vector, id)`` records (``free``) that ``*_copies`` count."""

    edges: DataFrame
    free: DataFrame
    n_pairs: float
    n_offers: int
    most_copies: int

    @classmethod
    def of(cls, edges: DataFrame, unmatched: DataFrame) -> _MatchingState:
        edges, stats = stage(
            edges,
            n_pairs="sum(double(left_copies) * right_copies)",
            n_offers="sum(least(left_copies, right_copies))",
            most_copies="max(greatest(left_copies, right_copies))",
        )
        return cls(
            edges, unmatched, stats["n_pairs"], stats["n_offers"], stats["most_copies"]
        )

    @classmethod
    def left_by(
        cls, links: DataFrame, edges: DataFrame, unmatched: DataFrame
    ) -> _MatchingState:
        matched = links.selectExpr(
            "stack(2, left_vector, left_id, right_vector, right_id) AS (vector, id)"
        )
        active_vectors = materialize_lookup(
            edges.selectExpr(
                "stack(2, left_vector, right_vector) AS (vector)"
            ).distinct()
        )
        unmatched, _ = stage(
            unmatched.join(matched, ["vector", "id"], "left_anti").join(
                active_vectors, "vector", "left_semi"
            )
        )
        edges = edges.drop("left_copies", "right_copies")
        return cls.of(
            _join_both_ends(
                edges, materialize_lookup(unmatched.groupBy("vector").count()), "copies"
            ),
            unmatched,
        )


def select_greedy_links(
    vector_pairs: DataFrame, space: VectorSpace, given: DataFrame | None = None
) -> DataFrame:
    """Return ``(left_id, right_id, similarity)`` for the candidate pairs accepted by greedy matching.

    Links in ``given`` are accepted before all others and must include their vector columns.
    """
    records = space.records.select("vector", "id")
    state = (
        _MatchingState.of(vector_pairs, records)
        if given is None
        else _MatchingState.left_by(given, vector_pairs, records)
    )
    accepted = [] if given is None else [given]
    steps = itertools.cycle([_mutual_choices, _match_leading_pairs])
    while state.n_pairs > TASK_PAIRS:
        accepted.append(stage(next(steps)(state))[0])
        previous_state = state
        state = _MatchingState.left_by(accepted[-1], state.edges, state.free)
        delete_staged(
            previous_state.edges,
            *([] if previous_state.free is records else [previous_state.free]),
        )
    if state.n_pairs or not accepted:
        accepted.append(_match_leading_pairs(state))
    return reduce(
        DataFrame.union, (links.select(*PAIR_KEY, "similarity") for links in accepted)
    )


def _mutual_choices(state: _MatchingState) -> DataFrame:
    numbered_records = add_group_row_number(
        state.free, "vector", ["id"], "place", state.most_copies
    )
    repeated_edges = repeat_rows(
        state.edges, "least(left_copies, right_copies)", "place", state.most_copies
    )

    def select_choices(side: str, other_side: str) -> DataFrame:
        candidates = repeated_edges.join(
            numbered_records.toDF(f"{other_side}_vector", f"{other_side}_id", "place"),
            [f"{other_side}_vector", "place"],
        )
        order = [desc("billionths"), f"{other_side}_id"]
        ranked = add_group_row_number(
            candidates, f"{side}_vector", order, f"{side}_place", state.n_offers
        )
        return ranked.filter(f"{side}_place <= {side}_copies").selectExpr(
            *VECTOR_PAIR_KEY,
            f"{side}_place",
            f"place AS {other_side}_place",
            f"{other_side}_id",
            "similarity",
        )

    join_keys = [*VECTOR_PAIR_KEY, "left_place", "right_place"]
    return select_choices("left", "right").join(
        select_choices("right", "left").drop("similarity"), join_keys
    )


def _match_leading_pairs(state: _MatchingState) -> DataFrame:
    components = connected_components(
        state.edges.selectExpr("left_vector AS a", "right_vector AS b")
    )
    edges = state.edges.join(
        materialize_lookup(components.toDF("left_vector", "component")), "left_vector"
    )
    if state.n_pairs <= TASK_PAIRS:
        return _match_sequentially(_join_both_ends(edges, state.free, "id"), state)

    # Rank edges by their first record pair. Every pair that sorts before the first excluded edge belongs
    # to a retained edge, so the cutoff is safe at any position, even among tied scores.
    min_ids = materialize_lookup(
        state.free.groupBy("vector").agg(expr("min(id) AS id"))
    )
    edges = _join_both_ends(edges, min_ids, "id").selectExpr(
        *edges.columns, f"{_GREEDY_SORT_KEY} AS first_pair"
    )
    top_edges = materialize(
        add_group_row_number(edges, "component", ["first_pair"], "rank", state.n_offers)
        .filter(f"rank <= {TASK_PAIRS + 1}")
        .selectExpr(
            "*",
            "sum(double(left_copies) * right_copies) OVER (PARTITION BY component ORDER BY rank) AS n",
        )
        .selectExpr(
            "*",
            f"min(if(n > {TASK_PAIRS}, first_pair, NULL)) OVER (PARTITION BY component) AS cut",
        )
        .filter(f"n <= {TASK_PAIRS}")
    )
    return _match_sequentially(
        _join_both_ends(top_edges, state.free, "id").filter(
            f"cut IS NULL OR {_GREEDY_SORT_KEY} < cut"
        ),
        state,
    )


def _match_sequentially(pairs: DataFrame, state: _MatchingState) -> DataFrame:
    """Run sequential greedy matching on the record pairs of each ``component``."""
    pairs = (
        pairs.repartition(tasks_for(pairs.sparkSession, state.n_pairs), "component")
        .sortWithinPartitions(desc("billionths"), *PAIR_KEY)
        .select(*VECTOR_PAIR_KEY, *PAIR_KEY, "similarity")
    )
    return pairs.mapInArrow(_accept_unmatched_pairs, pairs.schema)


def _accept_unmatched_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matched_left_ids, matched_right_ids = set(), set()
    for batch in batches:
        accepted_indices = []
        for row_index, (left_id, right_id) in enumerate(
            zip(batch["left_id"].to_pylist(), batch["right_id"].to_pylist())
        ):
            if left_id not in matched_left_ids and right_id not in matched_right_ids:
                matched_left_ids.add(left_id)
                matched_right_ids.add(right_id)
                accepted_indices.append(row_index)
        yield batch.take(pa.array(accepted_indices, pa.int64()))


def _join_both_ends(edges: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Join ``(vector, value)`` rows to both endpoints of each edge, as ``left_<name>`` and ``right_<name>``."""
    return edges.join(values.toDF("left_vector", f"left_{name}"), "left_vector").join(
        values.toDF("right_vector", f"right_{name}"), "right_vector"
    )
