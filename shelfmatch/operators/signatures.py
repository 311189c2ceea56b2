"""Exact threshold join for flat weights, using two-term signatures as join keys.

Without IDF weighting, a prefix may need half of a vector's terms before the suffix norm falls below the threshold.
Such a prefix includes fairly common terms, which would match many unrelated vectors. However, the cosine of two
vectors is at most the product of their norms over the first shared term and all terms from the second shared term
onwards. They can therefore be joined on that term pair, which unrelated vectors rarely share (Wang, Xiao, Qin,
Wang, Zhang and Ishikawa, "Local Similarity Search for Unstructured Text", 2016).

Term pairs add rows, so a term is expanded into pairs only if there are fewer of them than the join rows it would
produce alone. Signatures are also banded by their bounds, so those that occur late in both vectors are not joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmatch.functions.scores import SCORE_SCALE, scale_threshold, meets_threshold
from shelfmatch.operators.scaling import (
    materialize_lookup,
    balanced_join,
    fits_broadcast,
)
from shelfmatch.operators.similarity import SLACK, VECTOR_PAIR_KEY, score_vectors
from shelfmatch.operators.vectors import SIDES, VectorSet
from shelfmatch.sources.scratch import stage

# Number of bands that the bounds between the threshold and 1 are divided into.
N_BANDS = 6

_SIGNATURE_KEY = ["term", "second"]
_FREQUENT_TERM_BYTES = 32


def similar_flat_vectors(
    left: VectorSet, right: VectorSet, min_similarity: float
) -> DataFrame:
    """Return the same vector pairs as ``similar_vectors``, using a signature join."""
    cutoff = (scale_threshold(min_similarity) - 0.5) / SCORE_SCALE / SLACK
    candidates = (
        join_on_signatures(left, right, cutoff)
        .filter(f"left_bound * right_bound >= {cutoff}D")
        .select(*VECTOR_PAIR_KEY)
    )
    return score_vectors(candidates.distinct(), left, right).filter(
        meets_threshold(min_similarity)
    )


def join_on_signatures(left: VectorSet, right: VectorSet, cutoff: float) -> DataFrame:
    """Return one row per signature shared by two vectors, with each side's upper ``bound`` on their cosine.

    A left signature probes only the bands in which the product of the bounds can reach ``cutoff``.
    """
    left_rows, right_rows = (
        vector_set.distinct.selectExpr(
            f"'{side}' AS side", "vector", "terms", "weights", "rests"
        )
        for side, vector_set in zip(SIDES, (left, right))
    )
    signatures = _build_signatures(left_rows.union(right_rows), cutoff)
    # The product of two bounds reaches the cutoff if their scaled logarithms sum to at most the number of bands.
    log_bound = f"least({N_BANDS} * log({cutoff}D, least(bound, 1)), {N_BANDS})"
    bands = (
        f"explode(sequence(0, least(int({N_BANDS} - {log_bound}), {N_BANDS - 1})))",
        f"least(int({log_bound}), {N_BANDS - 1})",
    )
    join_inputs = (
        signatures.filter(f"side = '{side}'").selectExpr(
            *_SIGNATURE_KEY,
            f"vector AS {side}_vector",
            f"bound AS {side}_bound",
            f"{band} AS band",
        )
        for side, band in zip(SIDES, bands)
    )
    return balanced_join(*join_inputs, [*_SIGNATURE_KEY, "band"])


def _build_signatures(vectors: DataFrame, cutoff: float) -> DataFrame:
    """Build ``(side, vector, term, second, bound)`` rows that are cheap to read twice.

    A single-term signature repeats its term in ``second``. Each vector has many signatures, so they are generated
    on read, and staged only when generating them requires a shuffle.
    """
    prefix_terms = _explode_prefix_terms(vectors, cutoff)
    saving = "double(count_if(side = 'left')) * count_if(side = 'right') - sum(n_couples) AS saving"
    savings = prefix_terms.groupBy("term").agg(expr(saving))
    frequent_terms = materialize_lookup(
        savings.filter("saving > 0").selectExpr("term", "true AS is_crowded")
    )
    if fits_broadcast(_FREQUENT_TERM_BYTES * frequent_terms.count()):
        return _expand_prefix_signatures(
            prefix_terms.join(frequent_terms, "term", "left"), cutoff
        )
    # Shuffling by term would move a vector's arrays once per term, so join the frequent-term positions by vector.
    positions = (
        prefix_terms.join(frequent_terms, "term", "left_semi")
        .groupBy("side", "vector")
        .agg(expr("collect_list(i) places"))
    )
    with_positions = _explode_prefix_terms(
        vectors.join(materialize_lookup(positions), ["side", "vector"], "left"), cutoff
    )
    flagged_terms = with_positions.selectExpr(
        "*", "array_contains(places, i) AS is_crowded"
    )
    return stage(_expand_prefix_signatures(flagged_terms, cutoff), "side")[0]


def _explode_prefix_terms(vectors: DataFrame, cutoff: float) -> DataFrame:
    """Return one row per vector and ``term`` whose norm from its position ``i`` onwards is at least ``cutoff``."""
    return (
        vectors.selectExpr(
            "*", f"size(filter(rests, rest -> rest >= {cutoff}D)) + 1 AS n_leading"
        )
        .selectExpr("*", "posexplode(terms) AS (i, term)")
        .selectExpr("*", "n_leading - i AS n_couples")
        .filter(f"hypot(weights[i], rests[i]) >= {cutoff}D")
    )


def _expand_prefix_signatures(prefix_terms: DataFrame, cutoff: float) -> DataFrame:
    """Generate one signature per prefix term, or one per term pair if the term is frequent (``is_crowded``)."""
    suffix_norm = (
        "CASE WHEN j > i THEN rests[j - 1] WHEN is_crowded THEN 0 ELSE rests[i] END"
    )
    return (
        prefix_terms.selectExpr(
            "*", "explode(sequence(i, if(is_crowded, size(terms) - 1, i))) AS j"
        )
        .selectExpr(
            "side",
            "vector",
            "term",
            "terms[j] AS second",
            f"hypot(weights[i], {suffix_norm}) AS bound",
        )
        .filter(f"bound >= {cutoff}D")
    )
