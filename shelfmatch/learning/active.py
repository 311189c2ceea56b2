"""Active learning with uncertainty sampling, for training a match classifier from few labels.

Candidate pairs stay distributed. Each round scans them to select a few pairs to label, and the model is fitted
on the driver using only the labelled pairs, whose number is bounded by the labelling budget.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, xxhash64

from shelfmatch.learning.supervised import FEATURE_COLUMNS, add_model_features
from shelfmatch.operators.similarity import PAIR_KEY
from shelfmatch.sources.scratch import materialize, stage
from shelfmatch.sources.store import BatchTable

# Takes ``(left_id, right_id)`` rows and returns them with a boolean ``answer`` column.
Labeller = Callable[[DataFrame], DataFrame]

_ANSWERS_SCHEMA = "left_id string, right_id string, asked_round int, answer boolean, inputs array<double>"


def run_active_learning(
    comparisons: DataFrame, labeller: Labeller, path: str, n_rounds: int, n_queries: int
) -> DataFrame:
    """Return ``(left_id, right_id, similarity, asked_round, answer, probabilities)`` for ``compare_fields`` output.

    The first round samples pairs by hash, and later rounds query the unlabelled pairs whose probability is closest
    to 0.5. ``probabilities`` holds one prediction per round. Labels are persisted to ``path`` after each round, so
    rerunning or adding rounds never queries a pair twice.
    """
    spark = comparisons.sparkSession
    features_sql = f"array(1D, {', '.join(FEATURE_COLUMNS)}) AS inputs"
    candidates, _ = stage(
        add_model_features(materialize(comparisons)).selectExpr(
            *PAIR_KEY, "similarity", features_sql
        )
    )
    labels_table = BatchTable(spark, path, _ANSWERS_SCHEMA)
    candidates_with_labels = candidates.selectExpr("*", "NULL AS asked_round")
    probabilities = []

    def query_labels(
        unlabelled: DataFrame, sort_key: Column, round_number: int
    ) -> DataFrame:
        query_batch = materialize(
            unlabelled.orderBy(sort_key, *PAIR_KEY)
            .limit(n_queries)
            .select(*PAIR_KEY, "inputs")
        )
        labelled_batch = labeller(query_batch.select(*PAIR_KEY)).join(
            broadcast(query_batch), PAIR_KEY
        )
        return labelled_batch.selectExpr(
            *PAIR_KEY, f"{round_number} AS asked_round", "answer", "inputs"
        )

    for round_number in range(1, n_rounds + 1):
        sort_key = (
            F.abs(probabilities[-1] - 0.5) if probabilities else xxhash64(*PAIR_KEY)
        )
        labels_table.write(
            round_number,
            partial(
                query_labels,
                candidates_with_labels.filter("asked_round IS NULL"),
                sort_key,
                round_number,
            ),
        )
        labels = labels_table.read(up_to=round_number)
        training_data = labels.toArrow().sort_by(
            [(name, "ascending") for name in PAIR_KEY]
        )
        features = np.reshape(
            training_data["inputs"].to_pylist(), (-1, 1 + len(FEATURE_COLUMNS))
        )
        probabilities.append(
            _predict_probability(
                fit_local_logistic(features, training_data["answer"].to_numpy())
            )
        )
        candidates_with_labels = candidates.join(
            broadcast(labels.drop("inputs")), PAIR_KEY, "left"
        )
    return candidates_with_labels.select(
        *PAIR_KEY,
        "similarity",
        "asked_round",
        "answer",
        array(*probabilities).alias("probabilities"),
    )


def fit_local_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.1
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method and return its weights.

    Minimizes the total log loss plus ``penalty / 2`` times the sum of squared weights. Regularization keeps the
    weights finite even if all labels are the same. With no training examples, the weights are 0.
    """
    weights = np.zeros(features.shape[1])
    ridge = penalty * np.eye(features.shape[1])
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (probabilities * (1 - probabilities)) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - ridge @ weights
        )
        weights += step / max(np.abs(step).max(), 1)
    return weights


def _predict_probability(weights: np.ndarray) -> Column:
    margin = " + ".join(
        f"{weight!r}D * inputs[{i}]" for i, weight in enumerate(weights.tolist())
    )
    return expr(f"1 / (1 + exp(-({margin})))")
