"""Models that learn from known matches how likely a pair is to be one."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shelfmatch.learning.features import COMPARISON_FEATURES
from shelfmatch.operators.scaling import materialize_lookup
from shelfmatch.operators.vectors import SIDES
from shelfmatch.sources.scratch import materialize, measure

_FEATURE_SQL = [
    "similarity - 0.5D",
    *(f"coalesce({name} - 0.5D, 0)" for name in COMPARISON_FEATURES),
    *(f"agreement / {side}_best - 1" for side in SIDES),
]
FEATURE_COLUMNS = [f"x{i}" for i in range(len(_FEATURE_SQL))]


def add_model_features(comparisons: DataFrame) -> DataFrame:
    """Add the match model's ``FEATURE_COLUMNS`` to materialized candidate pairs from ``compare_fields``.

    Besides the field comparisons, the features score each pair relative to the best candidate for each of its
    two records, which helps distinguish a product from similar variants.
    """
    agreement_sql = "(similarity + coalesce(title_overlap, 0.5D) + coalesce(description_containment, 0.5D)) / 3"
    pairs = comparisons.selectExpr("*", f"{agreement_sql} AS agreement")
    for side in SIDES:
        max_agreement = pairs.groupBy(f"{side}_id").agg(
            expr(f"max(agreement) AS {side}_best")
        )
        pairs = pairs.join(materialize_lookup(max_agreement), f"{side}_id")
    # Quantize the features so that pairs of duplicate records aggregate into a few weighted examples.
    return pairs.selectExpr(
        *comparisons.columns,
        *(
            f"rint(50 * ({sql})) / 50 {name}"
            for sql, name in zip(_FEATURE_SQL, FEATURE_COLUMNS)
        ),
    )


def predict_match_probabilities(
    comparisons: DataFrame, penalty: float = 0.003
) -> DataFrame:
    """Add a match ``probability`` to candidate pairs from ``compare_fields``.

    Trains a logistic regression on the rows with a non-null ``label`` (0 or 1), using ``FEATURE_COLUMNS``
    and their pairwise products.
    """
    pairs, label_stats = measure(comparisons, share="avg(label)")
    if label_stats["share"] in (0, 1):
        return pairs.withColumn("probability", lit(float(label_stats["share"])))
    pairs = add_model_features(pairs)
    quadratic_terms = [
        f"{a} * {b}" for a, b in combinations_with_replacement(FEATURE_COLUMNS, 2)
    ]
    features_sql = f"array({', '.join(FEATURE_COLUMNS + quadratic_terms)}) AS inputs"
    examples = (
        pairs.filter("label IS NOT NULL").groupBy("label", *FEATURE_COLUMNS).count()
    )
    coefficients = _fit_logistic(
        materialize(examples).selectExpr("*", features_sql),
        regParam=penalty,
        maxIter=20,
    )
    probability_sql = f"1 / (1 + exp(-({_log_odds_sql(coefficients)}))) AS probability"
    return pairs.selectExpr("*", features_sql).selectExpr(
        *comparisons.columns, probability_sql
    )


def fit_weights(
    examples: DataFrame, features: Sequence[str], penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression of ``is_gold`` on unscaled ``features`` and return the model as a single row.

    Minimizes ``loss``: the mean log loss plus ``penalty`` times the sum of the squared weights
    ``w_<feature>``. The result is empty unless both classes are present.
    """
    examples, label_stats = measure(
        examples.selectExpr(
            "double(is_gold) AS label",
            "1 AS count",
            f"array({', '.join(features)}) AS inputs",
        ),
        share="avg(label)",
    )
    coefficient_names = ["intercept", *(f"w_{name}" for name in features)]
    if label_stats["share"] in (0, 1):
        columns_ddl = ", ".join(
            f"{name} double" for name in ["loss", *coefficient_names]
        )
        return examples.sparkSession.createDataFrame(
            [], f"n_pairs bigint, n_gold bigint, {columns_ddl}"
        )
    coefficients = _fit_logistic(
        examples, regParam=2 * penalty, standardization=False, tol=1e-10, maxIter=200
    )
    log_loss_sql = (
        "avg(greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin)"
    )
    return examples.selectExpr(
        "label", f"{_log_odds_sql(coefficients)} AS margin"
    ).selectExpr(
        "count(*) AS n_pairs",
        "count_if(label = 1) AS n_gold",
        f"{log_loss_sql} + {penalty * sum(weight**2 for weight in coefficients[1:])!r}D AS loss",
        *(
            f"{value!r}D AS {name}"
            for name, value in zip(coefficient_names, coefficients)
        ),
    )


def _fit_logistic(examples: DataFrame, **params: float) -> list[float]:
    """Fit a logistic regression of ``label`` on ``inputs``, weighted by ``count``. Return the intercept and weights."""
    vectors = examples.select(
        "label", "count", array_to_vector(col("inputs")).alias("features")
    )
    model = LogisticRegression(weightCol="count", **params).fit(vectors)
    return [model.intercept, *model.coefficients.toArray().tolist()]


def _log_odds_sql(coefficients: Sequence[float]) -> str:
    """Build SQL for a fitted model's log odds."""
    intercept, *weights = coefficients
    return " + ".join(
        [
            f"{intercept!r}D",
            *(f"{weight!r}D * inputs[{i}]" for i, weight in enumerate(weights)),
        ]
    )


def calibrate(histogram: DataFrame) -> DataFrame:
    """Fit a non-decreasing ``probability`` to the non-empty bins of a score histogram using isotonic regression."""
    bins, stats = measure(
        histogram.selectExpr("bin", "n_gold + n_non_gold AS n_pairs", "n_gold").filter(
            "n_pairs > 0"
        )
    )
    if not stats["n_rows"]:
        return bins.selectExpr("*", "0D AS probability")
    examples = bins.selectExpr(
        "*", "double(bin) AS features", "n_gold / n_pairs AS label"
    )
    model = IsotonicRegression(weightCol="n_pairs", predictionCol="probability").fit(
        examples
    )
    return model.transform(examples).drop("features", "label")
