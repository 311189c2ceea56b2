from __future__ import annotations

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmatch.operators import assignment, one_to_one
from shelfmatch.operators.auction import Market
from shelfmatch.operators.similarity import similar_vectors
from shelfmatch.operators.vectors import fit_vectors
from tests import brute_force
from tests.compare import collect_sorted_rows, collect_scores
from tests.samples import make_corpus, create_df

VECTOR_PAIRS_SCHEMA = "left_vector long, right_vector long, left_copies long, right_copies long, similarity double, billionths long"


def test_dense_cluster_takes_fewer_passes_than_links(spark, monkeypatch):
    """All records have the same best candidate, so there is only one mutual best match at a time."""
    left, right = (
        {f"p{i}": "lamp " * (60 + 5 * i) + f"{side}{i}" for i in range(24)}
        for side in "ab"
    )
    vector_space = fit_vectors(make_corpus(spark, left, right))
    pass_spy = Mock(wraps=one_to_one._mutual_choices)
    monkeypatch.setattr(one_to_one, "_mutual_choices", pass_spy)
    monkeypatch.setattr(one_to_one, "TASK_PAIRS", 60)
    links_df = one_to_one.select_greedy_links(
        similar_vectors(vector_space.left, vector_space.right, 0.3), vector_space
    )
    assert collect_scores(links_df) == pytest.approx(
        brute_force.match_greedily(brute_force.scores(left, right))
    )
    assert pass_spy.call_count <= 3


def test_ties_exceeding_task_limit_are_processed_in_full_batches(spark, monkeypatch):
    """All pairs in the cycle have the same score, and only the first is a mutual best match."""
    left = {f"p{i:02}": f"a{i} b{i}" for i in range(40)}
    right = {f"p{i:02}": f"b{i} a{(i + 1) % 40}" for i in range(40)}
    vector_space = fit_vectors(make_corpus(spark, left, right))
    pass_spy = Mock(wraps=one_to_one._mutual_choices)
    monkeypatch.setattr(one_to_one, "_mutual_choices", pass_spy)
    monkeypatch.setattr(one_to_one, "TASK_PAIRS", 30)
    links_df = one_to_one.select_greedy_links(
        similar_vectors(vector_space.left, vector_space.right, 0.3), vector_space
    )
    assert collect_scores(links_df) == pytest.approx(
        brute_force.match_greedily(brute_force.scores(left, right))
    )
    assert pass_spy.call_count <= 3


def create_vector_pairs_df(spark, scores: dict[tuple[int, int], float]):
    """Create a DataFrame of scored vector pairs, with one record per vector and negative right vector IDs."""
    rows = [
        (a, -1 - b, 1, 1, score, round(score * 1e9)) for (a, b), score in scores.items()
    ]
    return create_df(spark, rows, VECTOR_PAIRS_SCHEMA)


def spy_on(monkeypatch, name: str) -> Mock:
    spy = Mock(wraps=getattr(assignment, name))
    monkeypatch.setattr(assignment, name, spy)
    return spy


def make_shared_preference_scores(
    n: int, first: int = 0
) -> dict[tuple[int, int], float]:
    """Build a dense n x n score matrix where all records rank candidates identically. The diagonal is the optimal assignment."""
    return {
        (first + i, first + j): (0.6 + 0.4 * i / n) * (0.6 + 0.4 * j / n)
        for i in range(n)
        for j in range(n)
    }


def assert_near_optimal_assignment(flows_pdf, scores):
    assert (
        flows_pdf.left_vector.is_unique
        and flows_pdf.right_vector.is_unique
        and (flows_pdf.units == 1).all()
    )
    assert flows_pdf.similarity.sum() >= 0.999 * sum(
        score for (i, j), score in scores.items() if i == j
    )


@pytest.mark.parametrize(
    "task_edges, most_passes", [(assignment.TASK_EDGES, 1), (450, 120)]
)
def test_dense_cluster_with_shared_preferences_converges_in_bounded_passes(
    spark, monkeypatch, task_edges, most_passes
):
    pass_spy = spy_on(monkeypatch, "_one_pass")
    monkeypatch.setattr(assignment, "TASK_EDGES", task_edges)
    scores = make_shared_preference_scores(30) | make_shared_preference_scores(
        3, first=100
    )
    assert_near_optimal_assignment(
        assignment.find_max_weight_flows(
            create_vector_pairs_df(spark, scores)
        ).toPandas(),
        scores,
    )
    assert pass_spy.call_count <= most_passes


def test_cluster_chain_spanning_multiple_regions_converges_in_first_pass(
    spark, monkeypatch
):
    pass_spy = spy_on(monkeypatch, "_one_pass")
    monkeypatch.setattr(assignment, "TASK_EDGES", 400)
    monkeypatch.setattr(assignment, "tasks_for", lambda spark, n_rows: 4)
    scores = {
        pair: score
        for first in range(0, 240, 6)
        for pair, score in make_shared_preference_scores(6, first).items()
    }
    # Each cluster's lowest-scoring listing is a bundle that also matches the previous cluster's top-scoring product.
    scores |= {(first - 1, first): 0.3 for first in range(6, 240, 6)}
    assert_near_optimal_assignment(
        assignment.find_max_weight_flows(
            create_vector_pairs_df(spark, scores)
        ).toPandas(),
        scores,
    )
    edges_pdf = pass_spy.call_args.args[0].toPandas()
    assert (pass_spy.call_count, edges_pdf.component.nunique()) == (1, 1)
    assert edges_pdf.left_region.value_counts().max() <= 401 < len(edges_pdf) / 3


def test_vector_shared_by_two_regions_is_linked_once(spark, monkeypatch):
    """Each product in the path graph is its own region, and each high-scoring listing is the best candidate for two."""
    pass_spy = spy_on(monkeypatch, "_one_pass")
    monkeypatch.setattr(assignment, "TASK_EDGES", 1)
    monkeypatch.setattr(assignment, "tasks_for", lambda spark, n_rows: 12)
    scores = {
        (n, n + offset): 0.9 - n / 100 if (n + offset) % 2 else 0.6 + n / 100
        for n in range(6)
        for offset in (0, 1)
    }
    flows_pdf = assignment.find_max_weight_flows(
        create_vector_pairs_df(spark, scores), tolerance=0.06
    ).toPandas()
    assert (
        flows_pdf.left_vector.is_unique
        and flows_pdf.right_vector.is_unique
        and pass_spy.call_count > 1
    )
    assert flows_pdf.similarity.sum() >= 0.94 * brute_force.max_matching_weight(scores)


def test_auction_uses_few_dense_cluster_pairs_and_drops_converged_components(
    spark, monkeypatch
):
    auction_spy = spy_on(monkeypatch, "_auction")
    scores = make_shared_preference_scores(400) | make_shared_preference_scores(
        5, first=1_000
    )
    assert_near_optimal_assignment(
        assignment.find_max_weight_flows(
            create_vector_pairs_df(spark, scores)
        ).toPandas(),
        scores,
    )
    first_input_df, *_, last_input_df = (
        call.args[0] for call in auction_spy.call_args_list
    )
    assert auction_spy.call_count <= 8
    assert [
        df.select("component").distinct().count()
        for df in (first_input_df, last_input_df)
    ] == [2, 1]
    assert last_input_df.count() < len(scores) / 5


@pytest.mark.parametrize("side", ["left", "right"])
def test_high_degree_node_does_not_send_all_neighbors_to_one_task(
    spark, monkeypatch, side
):
    auction_spy = spy_on(monkeypatch, "_auction")
    scores = {
        (0, n) if side == "left" else (n, 0): 0.5 + n / 20_000 + 0.1 * (n == 3_999)
        for n in range(4_000)
    }
    flows_df = assignment.find_max_weight_flows(create_vector_pairs_df(spark, scores))
    assert collect_sorted_rows(flows_df, "left_vector", "right_vector") == [
        (0, -4_000) if side == "left" else (3_999, -1)
    ]
    assert auction_spy.call_args.args[0].count() < 150


def test_pair_sampling_is_near_optimal_with_duplicate_records(spark, monkeypatch):
    monkeypatch.setattr(assignment, "DRAWN_PAIRS", -1)
    rng = random.Random(5)
    rows = []
    optimal_weight = 0
    for first in range(0, 400, 10):
        copies = {vector: rng.choice([1, 1, 2]) for vector in range(first, first + 9)}
        weights = {
            (a, b): rng.randint(30, 99)
            for a in list(copies)[:4]
            for b in list(copies)[4:]
        }
        rows += [
            (a, b, copies[a], copies[b], weight / 100, weight * 10**7)
            for (a, b), weight in weights.items()
        ]
        optimal_weight += brute_force.max_matching_weight(
            {
                ((a, i), (b, j)): weights[a, b]
                for a, b in weights
                for i in range(copies[a])
                for j in range(copies[b])
            }
        )
    flows_pdf = assignment.find_max_weight_flows(
        create_df(spark, rows, VECTOR_PAIRS_SCHEMA)
    ).toPandas()
    assert (
        0.999 * optimal_weight
        <= round(100 * (flows_pdf.similarity * flows_pdf.units).sum())
        <= optimal_weight
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    weights=st.dictionaries(
        st.tuples(st.integers(0, 3), st.integers(4, 6)), st.integers(1, 9), min_size=1
    ),
    copies=st.lists(st.integers(1, 3), min_size=7, max_size=7),
)
def test_auction_with_small_final_bid_increment_is_optimal(weights, copies):
    rows = [
        (a, b, copies[a], copies[b], weight, a * b % 7 / 7, 0, 0.0, 0.0)
        for (a, b), weight in weights.items()
    ]
    column_names = "left_vector right_vector left_copies right_copies billionths luck units left_price right_price"
    market = Market(pa.table(list(map(list, zip(*rows))), column_names.split()))
    for bid_increment in (3, 0.5, 0.05):
        market.restart()
        market.bid("left", bid_increment)
        market.bid("right", bid_increment)
    units = dict(zip(weights, market.table()["units"].to_pylist()))
    for vector, n in enumerate(copies):
        assert sum(flow for pair, flow in units.items() if vector in pair) <= n
    records_by_vector = [
        [(vector, i) for i in range(n)] for vector, n in enumerate(copies)
    ]
    record_pair_weights = {
        (x, y): weight
        for (a, b), weight in weights.items()
        for x in records_by_vector[a]
        for y in records_by_vector[b]
    }
    assert sum(
        units[pair] * weight for pair, weight in weights.items()
    ) == brute_force.max_matching_weight(record_pair_weights)
