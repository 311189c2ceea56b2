"""Exact cosine similarity, for given pairs or for all pairs that meet a threshold.

Joining two catalogs on all their tokens is quadratic, because common tokens match most records. The
threshold join avoids this with prefix filtering, without missing any pair. With terms ordered from rare
to common, the contribution to a cosine from one term onwards is at most the product of the two vectors'
suffix norms (Cauchy-Schwarz). Postings are therefore joined only while that product is large enough,
and only pairs whose upper bound still meets the threshold are scored on their full vectors. See
Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search" (2007), and Anastasiu and Karypis,
"L2AP" (2014).

*Vector pairs* have the columns ``left_vector``, ``right_vector``, ``left_copies``, ``right_copies``,
``n_shared`` (the number of shared tokens), ``similarity`` and its rounded form ``billionths``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr

from shelfmatch.functions.scores import (
    SCORE_SCALE,
    billionths,
    dot_product,
    scale_threshold,
)
from shelfmatch.operators.scaling import (
    materialize_lookup,
    balanced_join,
    fits_broadcast,
)
from shelfmatch.operators.text import StopWords, create_corpus, tokenize
from shelfmatch.operators.vectors import SIDES, VectorSet, join_vector_arrays
from shelfmatch.operators.weighting import resolve_idf
from shelfmatch.sources.scratch import materialize

PAIR_KEY = ["left_id", "right_id"]
VECTOR_PAIR_KEY = ["left_vector", "right_vector"]

# A function that returns the vector pairs of two sets that meet a similarity threshold.
ThresholdJoin = Callable[[VectorSet, VectorSet, float], DataFrame]

# Postings are banded by suffix norm for the join. These set the minimum number of bands and the maximum
# ratio between the norms of consecutive bands.
MIN_BANDS = 4
BAND_RATIO = 4
# Bounds are widened by this factor because the suffix norms (``rests``) are stored in single precision.
SLACK = 1.00001
# Margin below the threshold within which postings are still joined.
OVERLAP = 0.1

_POSTING_BYTES = 96
_N_SHARED_SQL = "bigint(array_size(shared_terms)) AS n_shared"


def similarity_join(
    left: VectorSet, right: VectorSet, min_similarity: float
) -> DataFrame:
    """Return ``(left_id, right_id, similarity)`` for exactly the pairs that meet ``min_similarity``."""
    return expand_to_record_pairs(
        similar_vectors(left, right, min_similarity), left, right
    )


def self_similarity_join(vectors: VectorSet, min_similarity: float) -> DataFrame:
    """Return ``(id_a, id_b, similarity)`` for the unordered pairs of distinct, similar records in one catalog."""
    pairs = self_join_vectors(vectors, min_similarity)
    return (
        vectors.with_ids(vectors.with_ids(pairs, "left"), "right")
        .filter("left_vector != right_vector OR left_id < right_id")
        .selectExpr(
            "least(left_id, right_id) AS id_a",
            "greatest(left_id, right_id) AS id_b",
            "similarity",
        )
    )


def self_join_vectors(vectors: VectorSet, min_similarity: float) -> DataFrame:
    """Return the unordered vector pairs within one set that meet ``min_similarity``.

    A vector is paired with itself if it represents duplicate records.
    """
    candidates = generate_candidate_pairs(vectors, vectors, min_similarity).filter(
        "left_vector < right_vector OR (left_vector = right_vector AND has_copies)"
    )
    return _verify_candidates(candidates, vectors, vectors)


def similar_vectors(
    left: VectorSet, right: VectorSet, min_similarity: float
) -> DataFrame:
    """Return the vector pairs that meet ``min_similarity``."""
    return _verify_candidates(
        generate_candidate_pairs(left, right, min_similarity), left, right
    )


def generate_candidate_pairs(
    left: VectorSet, right: VectorSet, min_similarity: float
) -> DataFrame:
    """Return the unscored vector pairs that cannot be pruned by their upper bounds."""
    return _candidates(left, right, scale_threshold(min_similarity))


def join_with_vector_thresholds(
    left: VectorSet,
    right: VectorSet,
    thresholds: DataFrame,
    min_threshold: int,
    indexed: VectorSet | None = None,
) -> DataFrame:
    """Return the vector pairs that meet a separate threshold for each left vector.

    ``thresholds`` holds ``(vector, floor)`` in billionths, none below ``min_threshold``, which must be at least 1.
    Left vectors without a threshold produce no pairs. ``indexed`` may be ``right`` with some ``terms`` arrays
    truncated: those vectors are matched only on their remaining terms, but are still scored in full.
    """
    return _verify_candidates(
        _candidates(left, indexed or right, min_threshold, thresholds), left, right
    )


def build_prefix_postings(records: DataFrame, min_similarity: float) -> DataFrame:
    """Build ``(term, vector)`` prefix postings from the records of a ``VectorSet``.

    Any two vectors that meet ``min_similarity`` share at least one of these terms.
    """
    cutoff = (scale_threshold(min_similarity) - 0.5) / SCORE_SCALE / SLACK
    return _postings(records.filter("record = vector"), "own", f"{cutoff}D").selectExpr(
        "term", "own_vector AS vector"
    )


def expand_to_record_pairs(
    vector_pairs: DataFrame, left: VectorSet, right: VectorSet, *columns: str
) -> DataFrame:
    """Expand vector pairs into ``(left_id, right_id, *columns, similarity)`` record pairs."""
    return right.with_ids(left.with_ids(vector_pairs, "left"), "right").select(
        *PAIR_KEY, *columns, "similarity"
    )


def with_similarity(pairs: DataFrame) -> DataFrame:
    """Add ``shared_terms``, rarest first, and ``similarity`` to rows that contain both vectors' arrays."""
    # Filters cannot be pushed below a generator, so the score is computed once instead of once per reference.
    similarity_col = explode(array(dot_product())).alias("similarity")
    return pairs.selectExpr(
        "*", "array_intersect(left_terms, right_terms) AS shared_terms"
    ).select("*", similarity_col)


def score_vectors(
    vector_pairs: DataFrame, left: VectorSet, right: VectorSet
) -> DataFrame:
    """Score the given ``(left_vector, right_vector)`` rows on their full vectors."""
    scored = with_similarity(
        join_vector_arrays(vector_pairs, left, right, "vector", ["copies"])
    )
    columns = [
        *vector_pairs.columns,
        "left_copies",
        "right_copies",
        _N_SHARED_SQL,
        "similarity",
    ]
    return scored.selectExpr(*columns).withColumn("billionths", billionths())


def score_pairs(
    pairs: DataFrame, left: VectorSet, right: VectorSet, keep_unknown: bool = False
) -> DataFrame:
    """Add ``n_shared``, the number of shared tokens, and ``similarity`` to ``(left_id, right_id)`` rows.

    A row with an unknown id is dropped, or with ``keep_unknown`` gets nulls.
    """
    scored = with_similarity(
        join_vector_arrays(
            pairs, left, right, "id", how="left" if keep_unknown else "inner"
        )
    )
    return scored.selectExpr(*pairs.columns, _N_SHARED_SQL, "similarity")


def filter_known_pairs(
    pairs: DataFrame, left: VectorSet, right: VectorSet
) -> DataFrame:
    """Keep the rows whose ``left_id`` and ``right_id`` both refer to existing records."""
    return (
        pairs.join(left.record_lookup("left", "id"), "left_id", "left_semi")
        .join(right.record_lookup("right", "id"), "right_id", "left_semi")
        .select(*pairs.columns)
    )


def lookup_record_numbers(
    pairs: DataFrame, left: VectorSet, right: VectorSet
) -> DataFrame:
    """Map id pairs to ``(left_record, right_record)``, dropping pairs with an unknown id."""
    return (
        pairs.join(left.record_lookup("left", "id", "record"), "left_id")
        .join(right.record_lookup("right", "id", "record"), "right_id")
        .select("left_record", "right_record")
    )


def find_similarity(scores: DataFrame, left_id: object, right_id: object) -> DataFrame:
    """Filter a score table to one ordered pair. The result is empty if the pair is absent."""
    return scores.filter((col("left_id") == left_id) & (col("right_id") == right_id))


def vector_similarity(
    pairs: DataFrame, left_weights: DataFrame, right_weights: DataFrame
) -> DataFrame:
    """Compute ``dot``, ``left_norm``, ``right_norm`` and ``cosine`` for distinct pairs of arbitrary sparse vectors.

    Vectors are ``(id, token, weight)`` rows and may be of any length. An id without rows is the zero
    vector, whose cosine is 0. The weights are read several times, so they should be materialized.
    """
    weights = create_corpus(
        *(df.select("id", "token", "weight") for df in (left_weights, right_weights))
    )
    # Scale by the maximum absolute weight to keep the squares within the range of a double.
    norms = materialize_lookup(
        weights.filter("weight != 0")
        .selectExpr("*", "max(abs(weight)) OVER (PARTITION BY side, id) AS scale")
        .groupBy("side", "id", "scale")
        .agg(
            expr("count(*) AS size"),
            expr("sqrt(sum(pow(weight / scale, 2))) AS length"),
        )
    )
    pair_norms = pairs.select(*PAIR_KEY)
    for side in SIDES:
        side_norms = norms.filter(f"side = '{side}'").drop("side")
        pair_norms = pair_norms.join(
            side_norms.toDF(*(f"{side}_{name}" for name in side_norms.columns)),
            f"{side}_id",
            "left",
        )
    pair_norms = materialize(pair_norms)
    left_normalized, right_normalized = (
        f"{side}_weight / {side}_scale / {side}_length" for side in SIDES
    )
    return (
        pair_norms.unionByName(
            join_shared_weights(pair_norms.dropna(), weights), allowMissingColumns=True
        )
        .groupBy(*PAIR_KEY)
        .agg(
            expr("coalesce(sum(left_weight * right_weight), 0) AS dot"),
            *(
                expr(f"coalesce(max({side}_scale * {side}_length), 0) AS {side}_norm")
                for side in SIDES
            ),
            expr(
                f"coalesce(sum(({left_normalized}) * ({right_normalized})), 0) AS cosine"
            ),
        )
    )


def join_shared_weights(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per pair and shared token, with ``left_weight`` and ``right_weight``.

    ``weights`` holds ``(side, id, token, weight)``. The tokens of the shorter vector, according to the pair's
    ``left_size`` and ``right_size``, are looked up in the longer one. Both tables are read several times.
    """
    probes = pairs.selectExpr(
        "*",
        "if(left_size <= right_size, 'left', 'right') AS side",
        "if(side = 'left', left_id, right_id) AS id",
    )
    probe_tokens = balanced_join(probes, weights, ["side", "id"]).selectExpr(
        *pairs.columns,
        "if(side = 'left', 'right', 'left') AS side",
        "if(side = 'left', right_id, left_id) AS id",
        "token",
        "weight AS other",
    )
    weight_exprs = (
        f"if(side = '{side}', weight, other) AS {side}_weight" for side in SIDES
    )
    return probe_tokens.join(weights.hint("merge"), ["side", "id", "token"]).selectExpr(
        *pairs.columns, *weight_exprs
    )


def text_pair_similarity(
    pairs: DataFrame,
    idf: DataFrame,
    stopwords: StopWords = (),
    on_unknown: str = "fail",
) -> DataFrame:
    """Score ``(pair_id, left_text, right_text)`` rows using a previously fitted ``(token, idf)`` table.

    An out-of-vocabulary token fails the job. With ``on_unknown="drop"`` it is ignored and its
    occurrences are counted in ``n_unknown``.
    """
    texts = pairs.repartition("pair_id").selectExpr(
        "pair_id", "stack(2, true, left_text, false, right_text) AS (is_left, text)"
    )
    counts = (
        tokenize(texts, stopwords)
        .selectExpr("pair_id", "is_left", "explode_outer(tokens) AS token")
        .groupBy("pair_id", "token")
        .agg(
            expr("count_if(is_left) AS n_left"),
            expr("count_if(NOT is_left) AS n_right"),
        )
    )
    return (
        counts.join(idf, "token", "left")
        .withColumn("idf", resolve_idf(on_unknown))
        .selectExpr("*", "n_left * idf AS a", "n_right * idf AS b")
        .groupBy("pair_id")
        .agg(
            expr(
                "sum(if(idf IS NULL AND token IS NOT NULL, n_left + n_right, 0)) AS n_unknown"
            ),
            expr(
                "coalesce(try_divide(sum(a * b), sqrt(sum(a * a)) * sqrt(sum(b * b))), 0) AS similarity"
            ),
        )
    )


def _verify_candidates(
    candidates: DataFrame, left: VectorSet, right: VectorSet
) -> DataFrame:
    scored = score_vectors(candidates.select(*VECTOR_PAIR_KEY, "floor"), left, right)
    return scored.filter("billionths >= floor").drop("floor")


def _candidates(
    left: VectorSet,
    right: VectorSet,
    min_threshold: int,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Return the vector pairs whose upper bound meets their threshold (``floor``), with their ``partial`` score.

    Two postings are joined if the product of their suffix norms reaches a cutoff. Any cutoff up to the
    threshold finds all pairs. Lowering it by ``OVERLAP`` (at most half the threshold) joins more postings,
    but a pair must then accumulate that much partial score from them, which prunes most coincidental
    matches before the more expensive scoring of full vectors.
    """

    def build_cutoff_sql(threshold: str) -> str:
        score = f"({threshold} - 0.5D) / {SCORE_SCALE}"
        return f"({score} - least({score} / 2, {OVERLAP}D)) / {SLACK}D"

    if thresholds is None:
        probes = left.distinct.selectExpr("*", f"{min_threshold}L AS floor")
    else:
        probes = left.distinct.join(thresholds, "vector")
    probes = probes.selectExpr("*", f"{build_cutoff_sql('floor')} AS cut")

    # A left posting probes only the bands where a right posting's suffix norm can be large enough to match. Common
    # terms come last in a vector, so narrow bands keep most of their postings from being joined.
    min_score = (min_threshold - 0.5) / SCORE_SCALE
    norm_range = SLACK / max(min_score / 2, min_score - OVERLAP)
    band_ratio = min(norm_range ** (1 / MIN_BANDS), BAND_RATIO)
    probe_postings = _postings(
        probes, "left", cut="cut", carry=["floor", "cut"]
    ).selectExpr(
        "*", f"explode(sequence(0, int(log({band_ratio}D, left_reach / cut)))) AS band"
    )
    index_postings = _postings(
        right.distinct, "right", cut=build_cutoff_sql(f"{min_threshold}L")
    ).selectExpr("*", f"int(-log({band_ratio}D, right_reach)) AS band")
    max_bands = 1 + round(math.log(norm_range, band_ratio))
    joined = _join_postings(
        probe_postings, max_bands * left.n_postings, index_postings, right.n_postings
    )
    return (
        joined.filter("left_reach * right_reach >= cut")
        .groupBy(*VECTOR_PAIR_KEY)
        .agg(
            expr("sum(left_weight * right_weight) AS partial"),
            expr(
                "min(least(double(left_rest) * right_rest, if(right_is_whole, cut, 1))) AS unseen"
            ),
            expr("min(floor) AS floor"),
            expr("any(left_repeated OR right_repeated) AS has_copies"),
        )
        .filter(f"(partial + unseen) * {SLACK}D * {SCORE_SCALE} >= floor - 1")
    )


def _join_postings(
    left: DataFrame, max_left_rows: int, right: DataFrame, max_right_rows: int
) -> DataFrame:
    """Join postings on term and band, choosing the join strategy from upper bounds on the row counts.

    In a broadcast join the larger side stays partitioned by record, so frequent terms cannot cause skew.
    """
    join_key = ["term", "band"]
    if not fits_broadcast(_POSTING_BYTES * min(max_left_rows, max_right_rows)):
        return balanced_join(left, right, join_key)
    small, large = (left, right) if max_left_rows < max_right_rows else (right, left)
    return large.join(small.hint("broadcast"), join_key)


def _postings(
    vectors: DataFrame, side: str, cut: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the postings whose ``reach``, the vector's norm from their term onwards, is at least ``cut``."""
    return (
        vectors.selectExpr("*", "size(terms) = size(weights) AS is_whole")
        .selectExpr("*", "posexplode(terms) AS (i, term)")
        .selectExpr(
            "term",
            f"vector AS {side}_vector",
            f"copies > 1 AS {side}_repeated",
            f"is_whole AS {side}_is_whole",
            f"weights[i] AS {side}_weight",
            f"rests[i] AS {side}_rest",
            f"sqrt(weights[i] * weights[i] + double(rests[i]) * rests[i]) AS {side}_reach",
            *carry,
        )
        .filter(f"{side}_reach >= {cut}")
    )
