from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from shelfmatch.operators import sharing
from shelfmatch.operators.vectors import fit_vectors
from tests import brute_force
from tests.samples import make_corpus, make_skewed_catalogs
from tests.shuffles import measure_shuffle_bytes


def build_vectors(spark, left: list[np.ndarray], right: list[np.ndarray]):
    """Build left and right vectors from records given as arrays of token IDs."""
    texts = (
        {str(i): " ".join(map(str, token_ids)) for i, token_ids in enumerate(side)}
        for side in (left, right)
    )
    return fit_vectors(make_corpus(spark, *texts))[:2]


def count_overlapping_pairs(
    left: list[np.ndarray], right: list[np.ndarray], vocab_size: int
) -> int:
    a, b = (
        np.array(
            [np.bincount(token_ids, minlength=vocab_size) for token_ids in side],
            np.float32,
        )
        for side in (left, right)
    )
    return np.count_nonzero(a @ b.T)


def total(levels: list[sharing.LevelStats]) -> int:
    return sum(level.n_pairs for level in levels[::2]) - sum(
        level.n_pairs for level in levels[1::2]
    )


@pytest.fixture
def eager_splits(monkeypatch):
    monkeypatch.setattr(sharing, "PARTNERS_PER_TERM", 4)


@pytest.mark.parametrize("tile_sets", [8_192, 16])
def test_pair_count_with_duplicate_records_and_skewed_terms(
    spark, monkeypatch, tile_sets
):
    monkeypatch.setattr(sharing, "TILE_SETS", tile_sets)
    catalogs = make_skewed_catalogs(seed=5, n_right=150)
    left, right, _ = fit_vectors(make_corpus(spark, *catalogs))
    assert sharing.count_sharing_pairs(left, right) == len(
        brute_force.scores(*catalogs)
    )


def test_term_in_every_record_does_not_prevent_splitting(spark, eager_splits):
    rng = np.random.default_rng(2)
    sides = [
        [np.append(0, rng.integers(1, 200, 3)) for _ in range(300)] for _ in range(2)
    ]
    levels = list(sharing.levels(*build_vectors(spark, *sides)))
    assert total(levels) == 300 * 300
    assert sum(level.n_compared for level in levels) < 300 * 300 / 10


def test_comparison_count_grows_subquadratically(spark, eager_splits):
    rng = np.random.default_rng(3)
    comparison_counts = []
    for n_records in (500, 4_000):
        sides = [
            [rng.choice(60, 5, replace=False) for _ in range(n_records)]
            for _ in range(2)
        ]
        levels = list(sharing.levels(*build_vectors(spark, *sides)))
        assert total(levels) == count_overlapping_pairs(*sides, 60) > n_records**2 / 3
        comparison_counts.append(sum(level.n_compared for level in levels))
    assert comparison_counts[1] < 16 * comparison_counts[0]


@pytest.mark.parametrize("right", [{}, {"a": ""}, {"a": "desk"}])
def test_pair_count_is_zero_without_shared_terms(spark, right):
    assert (
        sharing.count_sharing_pairs(
            *fit_vectors(make_corpus(spark, {"a": "lamp"}, right))[:2]
        )
        == 0
    )


@pytest.mark.parametrize("limit, value", [("TILE_SETS", 100), ("TILE_TERMS", 3_000)])
def test_shuffle_size_grows_at_most_linearly(spark, monkeypatch, limit, value):
    monkeypatch.setattr(sharing, limit, value)
    rng, shuffle_bytes = np.random.default_rng(4), []
    for n_records in (400, 1_600):
        sides = [
            [rng.integers(0, 3_000, 30) for _ in range(n_records)] for _ in range(2)
        ]
        sides = [side + 3 * side[:20] for side in sides]
        vectors = build_vectors(spark, *sides)
        n_pairs, n_bytes = measure_shuffle_bytes(
            spark, partial(sharing.count_sharing_pairs, *vectors)
        )
        assert n_pairs == count_overlapping_pairs(*sides, 3_000)
        shuffle_bytes.append(n_bytes)
    assert shuffle_bytes[1] < 4.4 * shuffle_bytes[0]
