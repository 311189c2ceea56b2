"""Approximate jobs that trade a bounded error for much lower cost on large catalogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, percentile_approx

from shelfmatch.operators import estimates, evaluation
from shelfmatch.operators.neighbours import nearest_records
from shelfmatch.operators.similarity import similarity_join
from shelfmatch.plans.catalogs import Catalogs
from shelfmatch.sources.scratch import materialize


def approx_similarity_join(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Find the pairs above a low similarity threshold, with their exact scores.

    This job is allowed to miss a few pairs, but the implementation is exact. Lossy pruning drops entire
    classes of pairs, which could be all the pairs in a catalog, and saves little over lossless pruning.
    """
    left, right, _ = Catalogs(spark, data_dir).vectors()
    return similarity_join(left, right, threshold)


def approx_top_matches(
    spark: SparkSession, data_dir: str, k: int = 3, tolerance: float = 0.05
) -> DataFrame:
    """Find each listing's approximate top ``k`` products. The best match is exact; low-scoring ones may differ."""
    products, listings, _ = Catalogs(spark, data_dir).vectors()
    nearest = nearest_records(listings, products, k, tolerance=tolerance)
    return nearest.selectExpr(
        "left_id AS right_id", "right_id AS left_id", "rank", "similarity"
    )


def approx_threshold_sweep(
    spark: SparkSession, data_dir: str, error: float = 0.02
) -> DataFrame:
    """Compute the precision-recall curve with exact recall and estimated false positives.

    ``error`` bounds the relative standard error of the estimate at every threshold.
    """
    catalogs = Catalogs(spark, data_dir)
    labelled = estimates.estimate_labels(catalogs.vectors(), catalogs.gold, error=error)
    counts = evaluation.confusion_counts(evaluation.score_histogram(labelled))
    return evaluation.add_precision_recall(
        counts.withColumn("fp", expr("bigint(round(fp))"))
    ).selectExpr(
        "step",
        "tp",
        "fn",
        "recall",
        "fp AS fp_estimate",
        "precision AS precision_estimate",
    )


def approx_candidate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many listings share a token with each product, to predict the cost of full scoring."""
    return estimates.estimate_candidate_counts(Catalogs(spark, data_dir).vectors())


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate score percentiles, to half a percent in rank, for known matches and other token-sharing pairs."""
    catalogs = Catalogs(spark, data_dir)
    space = catalogs.vectors()
    gold = materialize(catalogs.gold)
    gold_scores = evaluation.score_gold(gold, space.left, space.right).filter(
        "NOT missed"
    )
    non_gold_scores = estimates.sample_non_gold_scores(space, gold)
    quantiles = percentile_approx(
        "similarity", [percent / 100 for percent in percents], 10_000
    )
    return (
        gold_scores.selectExpr("true AS is_gold", "similarity")
        .union(non_gold_scores.selectExpr("false", "similarity"))
        .groupBy("is_gold")
        .agg(lit(list(percents)).alias("percent"), quantiles.alias("similarity"))
        .selectExpr("is_gold", "inline(arrays_zip(percent, similarity))")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tokens overall, per catalog and per manufacturer.

    Builds one HyperLogLog sketch per catalog and manufacturer, then merges the sketches for each scope.
    With 2 ** 14 registers the standard error is below 1%.
    """
    corpus = Catalogs(spark, data_dir).corpus(
        expr("coalesce(manufacturer, '') AS maker")
    )
    scopes_sql = (
        "stack(3, 'all', '', 'side', side, 'manufacturer', maker) AS (scope, name)"
    )
    return (
        corpus.selectExpr(
            "side", "maker", "posexplode_outer(array_distinct(tokens)) AS (i, token)"
        )
        .groupBy("side", "maker")
        .agg(
            expr("count_if(coalesce(i, 0) = 0) AS n"),
            expr("hll_sketch_agg(token, 14) AS sketch"),
        )
        .selectExpr("n", "sketch", scopes_sql)
        .groupBy("scope", "name")
        .agg(
            expr("sum(n) AS n_records"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_distinct_estimate"),
        )
    )


def approx_frequent_tokens(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find stop word candidates: tokens that occur in at least ``share`` of all records."""
    return estimates.estimate_frequent_tokens(
        Catalogs(spark, data_dir).corpus(), share, error=share / 10
    )
