"""Token-level explanations of why a pair did or did not match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmatch.functions.scores import billionths, merge_weights_sql, meets_threshold
from shelfmatch.operators import similarity
from shelfmatch.operators.scaling import materialize_lookup, top_per_group
from shelfmatch.operators.similarity import PAIR_KEY, VECTOR_PAIR_KEY
from shelfmatch.operators.vectors import VectorSet, VectorSpace, join_vector_arrays
from shelfmatch.sources.scratch import materialize


def get_top_contributing_tokens(
    space: VectorSpace, min_similarity: float, top_k: int
) -> DataFrame:
    """Return the ``top_k`` shared tokens of each match by ``contribution``. All contributions sum to the score."""
    left, right, dictionary = space
    contributions = (
        _compute_term_contributions(
            similarity.similar_vectors(left, right, min_similarity), left, right
        )
        .join(dictionary.lookup("term", "token"), "term")
        .withColumn("rounded", billionths("contribution"))
    )
    top_tokens = top_per_group(
        contributions, ", ".join(VECTOR_PAIR_KEY), "rounded DESC, token", top_k
    )
    return similarity.expand_to_record_pairs(
        top_tokens, left, right, "rank", "token", "contribution"
    )


def find_bundle_records(
    left: VectorSet, right: VectorSet, min_partial_score: float
) -> DataFrame:
    """Find left records that match their best candidate and a second candidate on different tokens.

    A candidate's *partial score* comes from the tokens that the other candidate lacks, and both partial scores
    must reach ``min_partial_score``. Duplicates and variants of one product share their distinctive tokens, so
    their partial scores are low. The second candidate is the qualifying one with the highest partial score, with
    ties broken by lowest id. Returns ``(left_id, first_id, second_id, first_part, second_part)``.
    """
    pairs = similarity.similar_vectors(left, right, min_partial_score).select(
        *VECTOR_PAIR_KEY, "billionths"
    )
    contributions_sql = f"map_filter({merge_weights_sql('a * b')}, (term, share) -> share IS NOT NULL) AS shares"
    candidates = materialize(
        join_vector_arrays(pairs, left, right, "vector", ["first_id"]).selectExpr(
            "left_vector", "billionths", "right_first_id AS id", contributions_sql
        )
    )
    best_matches = top_per_group(candidates, "left_vector", "billionths DESC, id", 1)

    def partial_score_sql(own_col: str, other_col: str) -> str:
        unshared_sql = (
            f"map_zip_with({own_col}, {other_col}, (term, a, b) -> if(b IS NULL, a, 0))"
        )
        return f"aggregate(map_values({unshared_sql}), 0D, (total, share) -> total + share)"

    partial_scores = (
        candidates.join(
            materialize_lookup(
                best_matches.selectExpr(
                    "left_vector", "id AS first_id", "shares AS best"
                )
            ),
            "left_vector",
        )
        .selectExpr(
            "left_vector",
            "first_id",
            "id AS second_id",
            f"{partial_score_sql('best', 'shares')} AS first_part",
            f"{partial_score_sql('shares', 'best')} AS second_part",
        )
        .filter(
            meets_threshold(min_partial_score, "first_part")
            & meets_threshold(min_partial_score, "second_part")
        )
    )
    rounded_scores = partial_scores.withColumn("rounded", billionths("second_part"))
    bundles = top_per_group(rounded_scores, "left_vector", "rounded DESC, second_id", 1)
    return left.with_ids(bundles, "left").select("left_id", *partial_scores.columns[1:])


def explain_missed_pairs(
    space: VectorSpace, gold_pairs: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the gold pairs below ``min_similarity`` with their ``similarity``, ``reason`` and ``obstacle``.

    ``obstacle`` is the highest-weighted token that appears in only one of the two records, typically a
    misspelling or a stock code. The vectors must retain all their terms.
    """
    left, right, dictionary = space
    reason_sql = """CASE
        WHEN shared_terms IS NULL THEN 'unknown_id'
        WHEN size(left_terms) = 0 OR size(right_terms) = 0 THEN 'no_tokens'
        WHEN size(shared_terms) = 0 THEN 'no_shared_token'
        ELSE 'low_score' END"""
    unshared_sql = f"map_filter({merge_weights_sql('if(a * b IS NULL, coalesce(a, b), 0)')}, (term, weight) -> weight > 0)"
    return (
        similarity.with_similarity(
            join_vector_arrays(gold_pairs, left, right, "id", how="left")
        )
        .fillna(0, ["similarity"])
        .filter(~meets_threshold(min_similarity))
        .selectExpr(
            *PAIR_KEY,
            "similarity",
            f"{reason_sql} AS reason",
            f"{unshared_sql} AS unshared",
        )
        .selectExpr(
            *PAIR_KEY,
            "similarity",
            "reason",
            "explode_outer(unshared) AS (term, weight)",
        )
        .join(dictionary.lookup("term", "token"), "term", "left")
        .withColumn("rounded", billionths("weight"))
        .groupBy(*PAIR_KEY, "similarity", "reason")
        .agg(expr("min(struct(-rounded, token)).token AS obstacle"))
    )


def explain_unmatched_records(space: VectorSpace, min_similarity: float) -> DataFrame:
    """Return ``(side, id, reason)`` for unmatched records. The vectors must retain only terms found on both sides."""
    left, right, _ = space
    pairs = similarity.similar_vectors(left, right, min_similarity)
    matched_vectors = pairs.selectExpr(
        "stack(2, left_vector, right_vector) AS (vector)"
    ).distinct()
    reason_sql = "CASE WHEN norm = 0 THEN 'no_tokens' WHEN size(terms) = 0 THEN 'no_shared_token' ELSE 'low_score' END"
    records = space.records.selectExpr(
        "vector", "side", "id", f"{reason_sql} AS reason"
    )
    return records.join(
        materialize_lookup(matched_vectors), "vector", "left_anti"
    ).drop("vector")


def _compute_term_contributions(
    vector_pairs: DataFrame, left: VectorSet, right: VectorSet
) -> DataFrame:
    """Return one row per pair and shared ``term``, with the term's ``contribution`` to the score."""
    return (
        join_vector_arrays(vector_pairs, left, right, "vector")
        .selectExpr(
            *vector_pairs.columns,
            f"explode({merge_weights_sql('a * b')}) AS (term, contribution)",
        )
        .filter("contribution IS NOT NULL")
    )
