"""Estimators for statistics that would take quadratic time or a large shuffle to compute exactly.

All records are included. Pairs and candidates are sampled by hashing their ids, so samples are
deterministic across task retries and reruns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmatch.functions.scores import scale_threshold, meets_threshold
from shelfmatch.operators.evaluation import label_vector_pairs, score_gold
from shelfmatch.operators.overlap import partner_counts
from shelfmatch.operators.scaling import materialize_lookup, repeat_rows, tasks_for
from shelfmatch.operators.similarity import (
    VECTOR_PAIR_KEY,
    lookup_record_numbers,
    join_with_vector_thresholds,
    with_similarity,
)
from shelfmatch.operators.vectors import VectorSpace, join_vector_arrays
from shelfmatch.sources.scratch import measure

# Conservative initial estimate of the non-gold pairs per right record that an approximate sweep counts exactly.
ASSUMED_PAIRS_PER_RECORD = 0.2


def estimate_candidate_counts(
    space: VectorSpace, min_holders: int = 2_000
) -> DataFrame:
    """Return exact ``n_token_hits`` and approximate distinct candidates (``n_candidates_estimate``) per ``left_id``.

    Hit counts come from the dictionary, so only the number of hits per candidate is estimated, using a sample of
    the right catalog. The more frequent a record's most frequent token, the smaller the sample, which is sized to
    keep about ``min_holders`` records containing that token. Records with no token that frequent are counted exactly.
    """
    left, right, dictionary = space
    hits = (
        left.distinct.selectExpr("vector", "explode(terms) AS term")
        .join(dictionary.lookup("term", "df_right"), "term")
        .groupBy("vector")
        .agg(
            expr("sum(df_right) AS n_token_hits"),
            expr(f"greatest(floor(log(4, max(df_right) / {min_holders})), 0) AS level"),
        )
    )
    probes, stats = measure(
        left.distinct.select("vector", "terms").join(hits, "vector"), top="max(level)"
    )
    counts = (
        partner_counts(
            probes.filter(f"level = {level}").selectExpr("vector AS id", "terms"),
            right.records.filter(
                f"{_uniform_hash_sql('id')} < {4.0**-level}D"
            ).selectExpr("record AS id", "terms"),
        )
        for level in range(stats["top"] + 1)
    )
    estimate_expr = "bigint(round(n_token_hits * coalesce(n_partners / n_hits, 1)))"
    estimates = probes.join(
        reduce(DataFrame.union, counts).withColumnRenamed("left_id", "vector"),
        "vector",
        "left",
    ).selectExpr("vector", "n_token_hits", f"{estimate_expr} AS n_candidates_estimate")
    records = left.records.selectExpr("vector", "id AS left_id")
    return (
        records.join(materialize_lookup(estimates), "vector", "left")
        .drop("vector")
        .fillna(0)
    )


def sample_non_gold_scores(
    space: VectorSpace, gold: DataFrame, min_samples: int = 200_000
) -> DataFrame:
    """Return the ``similarity`` of a uniform sample of the non-gold pairs that share a token.

    The sample has at least ``min_samples`` pairs, or all pairs if there are fewer. Each term's postings are hashed
    into buckets and joined only within a bucket, which downsamples the token join uniformly. A pair is counted
    only at its rarest shared term, to avoid bias towards pairs that share many terms.
    """
    excluded = materialize_lookup(lookup_record_numbers(gold, space.left, space.right))
    join_rows = (
        space.dictionary.table.selectExpr("sum(double(df_left) * df_right)").first()[0]
        or 0
    )
    n_buckets = max(1, int(join_rows / (2 * min_samples)))
    while True:
        sample = _sample_pairs(space, excluded, n_buckets, join_rows)
        sample, stats = measure(sample, n_pairs="sum(count)", most="max(count)")
        if stats["n_pairs"] >= min_samples or n_buckets == 1:
            return repeat_rows(sample, "count", "copy", stats["most"]).select(
                "similarity"
            )
        n_buckets = max(
            1, int(n_buckets * max(0.8 * stats["n_pairs"] / min_samples, 0.02))
        )


def _sample_pairs(
    space: VectorSpace, excluded: DataFrame, n_buckets: int, join_rows: float
) -> DataFrame:
    """Sample record pairs with probability ``1 / n_buckets`` and return their ``(similarity, count)``."""
    left, right, dictionary = space
    n_tasks = tasks_for(
        space.spark, left.n_postings + right.n_postings + join_rows / n_buckets
    )
    bucket_expr = f"pmod(xxhash64(seed, own), {n_buckets}) AS bucket"
    left_postings, right_postings = (
        vectors.records.selectExpr(
            "record", "vector", "xxhash64(side, id) AS own", "explode(terms) AS term"
        )
        .join(dictionary.lookup("term", "xxhash64(token) AS seed"), "term")
        .selectExpr(
            f"record AS {side}_record", f"vector AS {side}_vector", "term", bucket_expr
        )
        .repartition(n_tasks, "term", "bucket")
        for side, vectors in (("left", left), ("right", right))
    )
    pair_counts = (
        left_postings.join(right_postings.hint("merge"), ["term", "bucket"])
        .join(excluded, excluded.columns, "left_anti")
        .groupBy(*VECTOR_PAIR_KEY, "term")
        .count()
    )
    rarest_term_pairs = join_vector_arrays(pair_counts, left, right, "vector").filter(
        "term = get(array_intersect(left_terms, right_terms), 0)"
    )
    return with_similarity(rarest_term_pairs).select("similarity", "count")


def estimate_labels(
    space: VectorSpace,
    gold: DataFrame,
    min_similarity: float = 0.01,
    exact_threshold: float = 0.1,
    error: float = 0.02,
) -> DataFrame:
    """Return labelled scores from ``min_similarity`` upwards, estimating ``n_non_gold`` below ``exact_threshold``.

    A single join searches all left vectors down to ``exact_threshold`` and a sample of them down to
    ``min_similarity``. A vector's inclusion probability (``chance``) grows with the upper bound on its pair count:
    the sum of all its scores (``mass``) divided by ``min_similarity``. Sampled pairs are weighted by ``1 / chance``.
    The probabilities keep the standard error below ``error`` times the true count, given the number of pairs counted
    exactly. That number is initially assumed, and the join is rerun if the actual number is lower. The lower it is,
    the more probabilities reach 1.
    """
    left, right, _ = space
    n_assumed = ASSUMED_PAIRS_PER_RECORD * right.n_records
    sampling_weights = _compute_sampling_weights(space)
    threshold_expr = f"if(draw < chance, {scale_threshold(min_similarity)}L, {scale_threshold(exact_threshold)}L) AS floor"
    while True:
        probability_expr = f"least(try_divide(mass, {min_similarity * (2 * error) ** 2 * n_assumed}D), 1) AS chance"
        probabilities = materialize_lookup(
            sampling_weights.selectExpr("vector", probability_expr, threshold_expr)
        )
        pairs = join_with_vector_thresholds(
            left, right, probabilities.drop("chance"), scale_threshold(min_similarity)
        )
        non_gold_counts, stats = measure(
            label_vector_pairs(pairs, left, right, gold)
            .join(
                probabilities.selectExpr("vector AS left_vector", "chance"),
                "left_vector",
            )
            .withColumn("is_exact", meets_threshold(exact_threshold))
            .selectExpr(
                "similarity",
                "is_exact",
                "n_non_gold / if(is_exact, 1, chance) AS n_non_gold",
            ),
            n_exact="sum(if(is_exact, n_non_gold, 0))",
        )
        if stats["n_exact"] >= n_assumed:
            gold_counts = score_gold(gold, left, right).selectExpr(
                "similarity", "1L AS n_gold"
            )
            return gold_counts.unionByName(
                non_gold_counts.drop("is_exact"), allowMissingColumns=True
            )
        n_assumed = stats["n_exact"]


def _compute_sampling_weights(space: VectorSpace) -> DataFrame:
    """Return ``(vector, draw, mass)`` for left vectors sharing a term with the right side, without generating pairs."""
    postings_expr = "inline(arrays_zip(terms, weights)) AS (term, weight)"
    totals = (
        space.right.records.selectExpr(postings_expr)
        .groupBy("term")
        .agg(expr("sum(weight) AS total"))
    )
    return (
        space.left.distinct.selectExpr(
            "vector",
            "copies",
            f"{_uniform_hash_sql('first_id')} AS draw",
            postings_expr,
        )
        .join(materialize_lookup(totals), "term")
        .groupBy("vector", "draw")
        .agg(expr("sum(copies * weight * total) AS mass"))
    )


def estimate_frequent_tokens(
    corpus: DataFrame, min_support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Return ``(token, df_estimate)`` for all tokens that occur in at least a ``min_support`` fraction of records.

    Each batch emits only the tokens found in more than an ``error`` fraction of its records, so the long tail
    of the vocabulary is never shuffled. Estimates undercount by at most ``error * N`` and never overcount;
    tokens with support as low as ``min_support - error`` may therefore be returned too.
    """

    def count_tokens_per_batch(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(batch["tokens"].flatten())
            counts = counts.filter(
                pc.greater(counts.field("counts"), math.floor(error * batch.num_rows))
            )
            yield pa.record_batch(
                {"token": counts.field("values"), "n": counts.field("counts")}
            )

    # Append a null sentinel token to every record, so that its count gives the total record count N.
    distinct_tokens = corpus.selectExpr(
        "array_append(array_distinct(tokens), NULL) AS tokens"
    )
    counts, stats = measure(
        distinct_tokens.mapInArrow(count_tokens_per_batch, "token string, n bigint")
        .groupBy("token")
        .agg(expr("sum(n) AS df_estimate")),
        n_records="max(df_estimate)",
    )
    return counts.filter(
        f"token IS NOT NULL AND df_estimate >= {(min_support - error) * stats['n_records'] - 1e-9}D"
    )


def _uniform_hash_sql(column: str) -> str:
    """Return a SQL expression that deterministically hashes the column's value to a number in [0, 1)."""
    return f"shiftrightunsigned(xxhash64({column}), 11) / {2**53}D"
