"""Unsupervised match probabilities, following Fellegi and Sunter, "A Theory for Record Linkage" (1969).

Candidate pairs are modelled as a mixture of matches and non-matches, with field agreement conditionally
independent given the class. Comparisons are discretized into a few levels, so Spark can aggregate any number of
pairs into at most ``(N_AGREEMENT_LEVELS + 1) ** len(EVIDENCE_COLUMNS)`` pattern counts for fitting the mixture.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shelfmatch.sources.scratch import materialize

EVIDENCE_COLUMNS = (
    "title_containment",
    "description_containment",
    "manufacturer_containment",
    "code_containment",
    "price_ratio",
)
N_AGREEMENT_LEVELS = 5


def predict_mixture_probabilities(comparisons: DataFrame) -> DataFrame:
    """Add a match ``probability`` to candidate pairs from ``compare_fields`` that have a ``similarity``."""
    comparisons = materialize(comparisons)
    # Null comparisons map to a separate, final level.
    level_exprs = [
        f"if({name} IS NULL, {N_AGREEMENT_LEVELS}, least(int({name} * {N_AGREEMENT_LEVELS}), {N_AGREEMENT_LEVELS - 1}))"
        for name in EVIDENCE_COLUMNS
    ]
    pattern_counts = (
        comparisons.selectExpr(f"array({', '.join(level_exprs)}) AS levels")
        .groupBy("levels")
        .count()
        .collect()
    )
    prior, weights = fit_mixture(
        np.array([row["levels"] for row in pattern_counts], int).reshape(
            -1, len(EVIDENCE_COLUMNS)
        ),
        np.array([row["count"] for row in pattern_counts], float),
    )
    terms = (
        f"array({', '.join(f'{w!r}D' for w in row)})[{level}]"
        for row, level in zip(weights.tolist(), level_exprs)
    )
    return comparisons.selectExpr(
        "*", f"1 / (1 + exp(-({prior!r}D + {' + '.join(terms)}))) AS probability"
    )


def fit_mixture(
    levels: np.ndarray, counts: np.ndarray, n_iterations: int = 200
) -> tuple[float, np.ndarray]:
    """Fit the mixture by expectation-maximization. Return the prior log odds of a match and each field's level weights.

    Patterns with higher agreement are initialized as more likely matches, which determines the match component.
    """

    def log_level_probabilities(
        field_levels: np.ndarray, class_counts: np.ndarray
    ) -> np.ndarray:
        smoothed_counts = (
            np.bincount(field_levels, class_counts, N_AGREEMENT_LEVELS + 1)[
                :N_AGREEMENT_LEVELS
            ]
            + 0.5
        )
        return np.append(np.log(smoothed_counts / smoothed_counts.sum()), 0)

    match_probability = (
        np.where(
            levels == N_AGREEMENT_LEVELS, 0.5, levels / (N_AGREEMENT_LEVELS - 1)
        ).mean(axis=1)
        ** 2
    )
    for _ in range(n_iterations):
        matches, non_matches = counts * match_probability, counts * (
            1 - match_probability
        )
        prior = float(np.log((matches.sum() + 0.5) / (non_matches.sum() + 0.5)))
        weights = np.array(
            [
                log_level_probabilities(field_levels, matches)
                - log_level_probabilities(field_levels, non_matches)
                for field_levels in levels.T
            ]
        )
        match_probability = 1 / (
            1
            + np.exp(-prior - np.take_along_axis(weights, levels.T, axis=1).sum(axis=0))
        )
    return prior, weights
