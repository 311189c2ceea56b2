"""Measuring scores against *gold*, a list of distinct ``(left_id, right_id)`` known to match.

Counts are taken from *labelled scores*: rows that say how many gold pairs (``n_gold``) and how many
other pairs (``n_non_gold``) have one ``similarity``. A gold pair that got no score counts as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr, lit

from shelfmatch.functions.scores import meets_threshold, score_bin
from shelfmatch.operators.reports import (
    explode_values,
    in_order,
    create_single_row_df,
    pad_missing_groups,
)
from shelfmatch.operators.scaling import (
    materialize_lookup,
    balanced_join,
    top_per_group,
)
from shelfmatch.operators.similarity import (
    PAIR_KEY,
    VECTOR_PAIR_KEY,
    ThresholdJoin,
    score_pairs,
    join_shared_weights,
    similar_vectors,
)
from shelfmatch.operators.text import token_counts
from shelfmatch.operators.vectors import SIDES, VectorSet
from shelfmatch.operators.weighting import Dictionary, inverted_index
from shelfmatch.sources.scratch import materialize


def filter_gold_matches(scores: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the scored pairs that are true matches."""
    return scores.join(gold, PAIR_KEY, "left_semi")


def filter_non_gold_pairs(scores: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the scored pairs that are not in the gold list."""
    return scores.join(gold, PAIR_KEY, "left_anti")


def flag_gold(pairs: DataFrame, gold: DataFrame) -> DataFrame:
    """Add ``is_gold`` to rows with a ``left_id`` and a ``right_id``."""
    flagged = pairs.join(
        gold.selectExpr(*PAIR_KEY, "true AS is_gold"), PAIR_KEY, "left"
    )
    return flagged.selectExpr(*pairs.columns, "is_gold IS NOT NULL AS is_gold")


def gold_scores(gold: DataFrame, scores: DataFrame) -> DataFrame:
    """Return every gold pair with its ``similarity``. Pairs absent from ``scores`` get 0 and are flagged ``missed``."""
    return gold.join(scores, PAIR_KEY, "left").selectExpr(
        *PAIR_KEY,
        "coalesce(similarity, 0) AS similarity",
        "similarity IS NULL AS missed",
    )


def score_gold(gold: DataFrame, left: VectorSet, right: VectorSet) -> DataFrame:
    """Score only the gold pairs. Equivalent to ``gold_scores`` over all pairs that share a token."""
    scored = score_pairs(gold, left, right, keep_unknown=True)
    return scored.selectExpr(
        *PAIR_KEY,
        "coalesce(similarity, 0) AS similarity",
        "coalesce(n_shared, 0) = 0 AS missed",
    )


def label_scores(scores: DataFrame, gold: DataFrame) -> DataFrame:
    """Build labelled scores from ``(left_id, right_id, similarity)`` rows."""
    return _label_pairs(
        scores.selectExpr(*PAIR_KEY, "similarity", "1L AS n_pairs"), gold, PAIR_KEY
    )


def label_matches(
    left: VectorSet,
    right: VectorSet,
    gold: DataFrame,
    min_similarity: float,
    join: ThresholdJoin = similar_vectors,
    **by: Sequence[str],
) -> DataFrame:
    """Build labelled scores covering all pairs at or above ``min_similarity``. See ``label_vector_pairs``."""
    return label_vector_pairs(
        join(left, right, min_similarity), left, right, gold, **by
    )


def label_vector_pairs(
    vector_pairs: DataFrame,
    left: VectorSet,
    right: VectorSet,
    gold: DataFrame,
    left_by: Sequence[str] = (),
    right_by: Sequence[str] = (),
) -> DataFrame:
    """Build labelled scores from vector pairs, counting the record pairs without expanding duplicates.

    Counts are grouped by the record columns in ``left_by`` and ``right_by``. These are null for a
    gold pair whose id is unknown.
    """
    for side, vectors, by in (("left", left, left_by), ("right", right, right_by)):
        vector_col = f"{side}_vector"
        copies_col = f"{side}_copies"
        record_vectors = vectors.record_lookup(side, "id", "vector", *by).toDF(
            f"{side}_id", vector_col, *by
        )
        gold = gold.join(record_vectors, f"{side}_id", "left")
        if by:
            group_counts = (
                vectors.records.groupBy("vector", *by)
                .count()
                .toDF(vector_col, *by, copies_col)
            )
            vector_pairs = balanced_join(
                materialize(vector_pairs.drop(copies_col)), group_counts, [vector_col]
            )
    keys = [*VECTOR_PAIR_KEY, *left_by, *right_by]
    return _label_pairs(
        vector_pairs.selectExpr(
            *keys, "similarity", "left_copies * right_copies AS n_pairs"
        ),
        gold,
        keys,
    )


def _label_pairs(scores: DataFrame, gold: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        scores.selectExpr("*", "0L AS n_gold")
        .union(gold.selectExpr(*keys, "double(NULL)", "0L", "1L"))
        .groupBy(*keys)
        .agg(
            expr("coalesce(max(similarity), 0) AS similarity"),
            expr("sum(n_gold) AS n_gold"),
            expr("greatest(sum(n_pairs) - sum(n_gold), 0) AS n_non_gold"),
        )
    )


def score_histogram(
    labelled: DataFrame, n_thresholds: int = 100, groups: DataFrame | None = None
) -> DataFrame:
    """Return ``n_gold`` and ``n_non_gold`` for each ``bin`` from 0 to ``n_thresholds``, including empty bins.

    If ``groups``, a small table of grouping keys, is given, return one histogram for each of its rows.
    """
    by = [] if groups is None else groups.columns
    all_groups = (
        create_single_row_df(labelled.sparkSession) if groups is None else groups
    )
    empty_bins = all_groups.selectExpr(
        *by, f"explode(sequence(0, {n_thresholds}))", "0L", "0L"
    )
    return (
        labelled.select(
            *by, score_bin(n_thresholds).alias("bin"), "n_gold", "n_non_gold"
        )
        .union(empty_bins)
        .groupBy(*by, "bin")
        .agg(expr("sum(n_gold) AS n_gold"), expr("sum(n_non_gold) AS n_non_gold"))
        .transform(in_order, *by, "bin")
    )


def confusion_counts(
    histogram: DataFrame, n_thresholds: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tp``, ``fp`` and ``fn`` at each ``threshold`` (``step / n_thresholds``) from a score histogram.

    The window functions run over the histogram's bins, not over pairs.
    """
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    cumulative_window = f"OVER ({partition_clause} ORDER BY bin DESC)"
    counts = histogram.selectExpr(
        *by,
        "bin AS step",
        f"bin / {n_thresholds} AS threshold",
        f"sum(n_gold) {cumulative_window} AS tp",
        f"sum(n_non_gold) {cumulative_window} AS fp",
        f"sum(n_gold) OVER ({partition_clause}) - sum(n_gold) {cumulative_window} AS fn",
    )
    return in_order(counts.filter("step > 0"), *by, "step")


def compute_confusion_at_threshold(
    labelled: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tp``, ``fp`` and ``fn`` at a single threshold in (0, 1]."""
    return (
        labelled.withColumn("predicted", meets_threshold(threshold))
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(if(predicted, n_gold, 0)), 0) AS tp"),
            expr("coalesce(sum(if(predicted, n_non_gold, 0)), 0) AS fp"),
            expr("coalesce(sum(if(predicted, 0, n_gold)), 0) AS fn"),
        )
    )


def compute_confusion_from_matches(matches: DataFrame, gold: DataFrame) -> DataFrame:
    """Compute ``tp``, ``fp`` and ``fn`` from distinct matches whose ``is_gold`` flag marks membership in ``gold``."""
    combined = matches.select("is_gold").union(gold.selectExpr("boolean(NULL)"))
    return combined.selectExpr(
        "count_if(is_gold) AS tp",
        "count_if(NOT is_gold) AS fp",
        "count_if(is_gold IS NULL) - count_if(is_gold) AS fn",
    )


def add_precision_recall(confusion: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and their harmonic mean ``f_measure``, each null where undefined."""
    return confusion.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "if(tp > 0, 2 * tp / (2 * tp + fp + fn), NULL) AS f_measure",
    )


def sweep_thresholds(
    left: VectorSet, right: VectorSet, gold: DataFrame, n_thresholds: int = 100
) -> DataFrame:
    """Compute confusion counts, precision, recall and F-measure at all thresholds, using one join at the lowest."""
    histogram = score_histogram(
        label_matches(left, right, gold, 1 / n_thresholds), n_thresholds
    )
    return add_precision_recall(confusion_counts(histogram, n_thresholds))


def best_operating_point(sweep: DataFrame) -> DataFrame:
    """Return the sweep row with the highest F-measure, along with the curve's ``average_precision``.

    Ties are broken by the highest threshold. The result is empty if no threshold has any true positives.
    """
    return (
        sweep.filter("tp > 0")
        .selectExpr(
            "*",
            "(tp - lag(tp, 1, 0) OVER (ORDER BY step DESC)) / (tp + fn) AS recall_gained",
        )
        .selectExpr("*", "sum(precision * recall_gained) OVER () AS average_precision")
        .orderBy(desc("f_measure"), desc("threshold"))
        .limit(1)
        .select("threshold", "tp", "fp", "fn", "f_measure", "average_precision")
    )


def cross_validate(confusion: DataFrame) -> DataFrame:
    """Evaluate each fold at the best threshold for the other folds, given ``confusion_counts`` grouped by ``fold``."""
    train_tp, train_total = (
        f"(sum({name}) OVER (PARTITION BY step) - {name})" for name in ("tp", "total")
    )
    scored = confusion.selectExpr("*", "2 * tp + fp + fn AS total").selectExpr(
        "*",
        "coalesce(try_divide(2 * tp, total), 0) AS f_measure",
        f"coalesce(try_divide(2 * {train_tp}, {train_total}), 0) AS f_on_others",
    )
    best_per_fold = top_per_group(scored, "fold", "f_on_others DESC, step DESC", 1)
    return best_per_fold.select("fold", "threshold", "tp", "fp", "fn", "f_measure")


def ranking_metrics(
    ranked: DataFrame, gold: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """For each cutoff ``k``, compute the number of gold pairs in the top ``k``, recall and mean reciprocal rank."""
    per_record = (
        gold.join(ranked, PAIR_KEY, "left")
        .select("left_id", "rank", explode_values("k", k_values))
        .groupBy("left_id", "k")
        .agg(
            expr("count(*) AS n_gold"),
            expr("count_if(rank <= k) AS n_found"),
            expr("max(if(rank <= k, 1 / rank, 0)) AS reciprocal_rank"),
        )
    )
    return (
        pad_missing_groups(per_record, "k", k_values)
        .groupBy("k")
        .agg(
            expr("coalesce(sum(n_gold), 0) AS n_gold"),
            expr("coalesce(sum(n_found), 0) AS n_found"),
            expr("sum(n_found) / sum(n_gold) AS recall"),
            expr("avg(reciprocal_rank) AS mrr"),
        )
    )


def evaluate_model(corpus: DataFrame, gold: DataFrame) -> DataFrame:
    """Return one row with the left-right pair counts ``n_gold`` and ``n_other`` and their mean scores, including zeros.

    ``corpus`` contains ``(side, id, tokens)`` and may have duplicate ids. No pairs are generated: the sum of all
    cosine similarities between two sets of unit vectors equals the dot product of the two sets' sums. This applies
    both to the full catalogs and to the records that share each id of a gold pair.
    """
    corpus = materialize(
        corpus.selectExpr(
            "monotonically_increasing_id() AS record", "side", "id", "tokens"
        )
    )
    # Replace ids and tokens with numeric surrogate keys to keep the large weights table narrow.
    agg_exprs = ("min(record) AS owner", "count(*) AS n", "sum(size(tokens)) AS size")
    id_lookup = materialize_lookup(
        corpus.groupBy("side", "id").agg(*map(expr, agg_exprs))
    )
    keys = ["record", "side", "owner"]
    weights = (
        token_counts(corpus.join(id_lookup, ["side", "id"]), keys)
        .join(Dictionary.fit(corpus).lookup("token", "term", "idf"), "token")
        .selectExpr(*keys, "term AS token", "occurrences * idf AS weight")
    )
    weight_sums = materialize(
        inverted_index(weights, keys)
        .groupBy("side", expr("owner AS id"), "token")
        .agg(expr("sum(unit_weight) AS weight"))
    )
    for side in SIDES:
        side_lookup = id_lookup.filter(f"side = '{side}'").drop("side")
        gold = gold.join(
            side_lookup.toDF(*(f"{side}_{name}" for name in side_lookup.columns)),
            f"{side}_id",
        )
    gold_cols = (
        "left_owner AS left_id",
        "right_owner AS right_id",
        "left_size",
        "right_size",
    )
    gold = materialize(gold.selectExpr(*gold_cols, "left_n * right_n AS n"))

    def product_of_sums_sql(column: str) -> str:
        return " * ".join(f"sum(if(side = '{side}', {column}, 0))" for side in SIDES)

    totals = {
        "n_pairs": corpus.selectExpr(product_of_sums_sql("1")),
        "n_gold": gold.selectExpr("sum(n)"),
        "all_scores": weight_sums.groupBy("token")
        .agg(expr(f"{product_of_sums_sql('weight')} AS dot"))
        .selectExpr("sum(dot)"),
        "gold_scores": join_shared_weights(gold, weight_sums).selectExpr(
            "sum(left_weight * right_weight)"
        ),
    }
    return (
        create_single_row_df(corpus.sparkSession)
        .select(
            *(
                coalesce(total.scalar(), lit(0)).alias(name)
                for name, total in totals.items()
            )
        )
        .selectExpr(
            "n_gold",
            "n_pairs - n_gold AS n_other",
            "try_divide(gold_scores, n_gold) AS mean_gold",
            "try_divide(greatest(all_scores - gold_scores, 0), n_pairs - n_gold) AS mean_other",
        )
    )
