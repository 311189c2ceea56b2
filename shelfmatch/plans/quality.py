"""Jobs that measure the matcher against the known matches, and that check the known matches themselves."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shelfmatch.functions.scores import meets_threshold
from shelfmatch.functions.text import normalize_manufacturer
from shelfmatch.operators import evaluation
from shelfmatch.operators.blocking import compute_blocking_curve
from shelfmatch.operators.entities import compare_clusterings
from shelfmatch.operators.evaluation import (
    compute_confusion_at_threshold,
    confusion_counts,
    label_matches,
    add_precision_recall,
)
from shelfmatch.operators.explanations import explain_missed_pairs
from shelfmatch.operators.graph import find_implied_pairs
from shelfmatch.operators.neighbours import nearest_records
from shelfmatch.operators.reports import explode_values, create_single_row_df
from shelfmatch.operators.scaling import materialize_lookup, run_concurrently
from shelfmatch.operators.sharing import count_sharing_pairs
from shelfmatch.operators.signatures import similar_flat_vectors
from shelfmatch.operators.similarity import (
    PAIR_KEY,
    ThresholdJoin,
    filter_known_pairs,
    score_pairs,
    similar_vectors,
    similarity_join,
)
from shelfmatch.operators.text import TEXT_FIELDS, to_records, tokenize
from shelfmatch.operators.vectors import (
    ANY_TERM,
    IN_BOTH_CATALOGS,
    SIDES,
    VectorSpace,
    apply_dictionary,
    fit_vectors,
)
from shelfmatch.operators.weighting import Dictionary
from shelfmatch.plans.catalogs import Catalogs
from shelfmatch.sources.scratch import (
    materialize,
    resolve_output_folder,
    quarantine_rows,
)

FIELD_CHOICES = {
    "title": ("title",),
    "description": ("description",),
    "title_manufacturer": ("title", "manufacturer"),
    "all": TEXT_FIELDS,
}
# Weight per token occurrence, as SQL expressions over the dictionary columns.
WEIGHTINGS = {"ratio": "idf", "log": "ln(idf)", "none": "1D"}

LOWEST_THRESHOLD = 0.01


def gold_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the known matches: repeated pairs, unknown ids, and ids with several partners.

    Rows that lack an id are stored as the table ``incomplete``.
    """
    catalogs = Catalogs(spark, data_dir)
    raw_gold_df = catalogs.table("gold_pairs")
    incomplete_path = (
        f"{resolve_output_folder(spark, output_dir, 'gold_audit')}/incomplete"
    )
    quarantine_rows(
        raw_gold_df.filter("left_id IS NULL OR right_id IS NULL"),
        incomplete_path,
        "known matches lack an id",
    )
    pairs_df = materialize(
        raw_gold_df.dropna().groupBy(*PAIR_KEY).agg(expr("count(*) AS n_copies"))
    )
    id_stats_df = materialize_lookup(
        pairs_df.selectExpr(
            "stack(2, 'left', left_id, 'right', right_id) AS (side, id)",
            "true AS in_gold",
        )
        .union(catalogs.rows.selectExpr("side", "id", "false"))
        .groupBy("side", "id")
        .agg(expr("any(NOT in_gold) AS known"), expr("count_if(in_gold) AS n_partners"))
        .filter("n_partners > 0")
    )
    for side, other_side in (SIDES, SIDES[::-1]):
        side_stats_df = (
            id_stats_df.filter(f"side = '{side}'")
            .drop("side")
            .toDF(f"{side}_id", f"{side}_known", f"n_{other_side}_partners")
        )
        pairs_df = pairs_df.join(side_stats_df, f"{side}_id")
    return pairs_df.select(
        *PAIR_KEY,
        "n_copies",
        "left_known",
        "right_known",
        "n_right_partners",
        "n_left_partners",
    )


def gold_implied_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the matches that chains of known matches imply but that the list does not state."""
    return find_implied_pairs(Catalogs(spark, data_dir).gold)


def gold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every gold pair, flagging those that token matching cannot find as ``missed``."""
    catalogs = Catalogs(spark, data_dir)
    left, right, _ = catalogs.vectors()
    return evaluation.score_gold(catalogs.gold, left, right)


def false_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return false positives: predicted matches absent from the gold pairs, due to errors or missing labels."""
    catalogs = Catalogs(spark, data_dir)
    left, right, _ = catalogs.vectors()
    pairs_df = evaluation.filter_non_gold_pairs(
        similarity_join(left, right, threshold), catalogs.gold
    )
    for side in SIDES:
        gold_ids_df = catalogs.gold.selectExpr(
            f"{side}_id", f"true AS {side}_in_gold"
        ).distinct()
        pairs_df = pairs_df.join(materialize_lookup(gold_ids_df), f"{side}_id", "left")
    return pairs_df.select(
        *PAIR_KEY, "similarity", "left_in_gold", "right_in_gold"
    ).fillna(False)


def true_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return true positives: predicted matches that are also gold pairs."""
    catalogs = Catalogs(spark, data_dir)
    left, right, _ = catalogs.vectors()
    return (
        score_pairs(catalogs.gold, left, right)
        .filter(meets_threshold(threshold))
        .drop("n_shared")
    )


def missed_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """List the known matches that stay below the threshold, with the reason and the token most in the way."""
    catalogs = Catalogs(spark, data_dir)
    return explain_missed_pairs(
        catalogs.vectors(keep=ANY_TERM), catalogs.gold, threshold
    )


def mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score of the known matches with the mean score of all other pairs."""
    catalogs = Catalogs(spark, data_dir)
    return evaluation.evaluate_model(catalogs.corpus(), catalogs.gold)


def confusion_at_threshold(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return confusion counts, precision, recall and F-measure at a single threshold in (0, 1]."""
    catalogs = Catalogs(spark, data_dir)
    left, right, _ = catalogs.vectors()
    n_non_gold = (
        left.n_records * right.n_records
        - filter_known_pairs(catalogs.gold, left, right).count()
    )
    counts_df = compute_confusion_at_threshold(
        label_matches(left, right, catalogs.gold, threshold), threshold
    )
    return add_precision_recall(
        counts_df.selectExpr(
            f"{threshold}D AS threshold", "*", f"{n_non_gold}L - fp AS tn"
        )
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, n_thresholds: int = 100
) -> DataFrame:
    """Return confusion counts, precision, recall and F-measure at evenly spaced thresholds up to 1."""
    catalogs = Catalogs(spark, data_dir)
    left, right, _ = catalogs.vectors()
    return evaluation.sweep_thresholds(left, right, catalogs.gold, n_thresholds)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold with the highest F-measure, along with the average precision over the full curve."""
    return evaluation.best_operating_point(threshold_sweep(spark, data_dir))


def cross_validated_threshold(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """For each fold of products, tune the threshold on the other folds and evaluate it on the held-out fold."""
    catalogs = Catalogs(spark, data_dir)
    left, right, _ = catalogs.vectors(expr(f"int(pmod(row_no, {n_folds})) AS fold"))
    labelled_df = label_matches(
        left, right, catalogs.gold, LOWEST_THRESHOLD, left_by=["fold"]
    ).dropna(subset="fold")
    histograms_df = evaluation.score_histogram(
        labelled_df,
        groups=create_single_row_df(spark).select(
            explode_values("fold", range(n_folds))
        ),
    )
    return evaluation.cross_validate(confusion_counts(histograms_df, by=["fold"]))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known matches and the other token-sharing pairs in 101 score bins.

    Nearly all pairs lie in bin 0. They are not scored: that bin gets what the others leave of the
    number of token-sharing pairs.
    """
    catalogs = Catalogs(spark, data_dir)
    left, right, _ = catalogs.vectors()
    overlapping_gold_df = evaluation.score_gold(catalogs.gold, left, right).filter(
        "NOT missed"
    )
    n_non_gold = count_sharing_pairs(left, right) - overlapping_gold_df.count()
    histogram_df = evaluation.score_histogram(
        label_matches(left, right, catalogs.gold, LOWEST_THRESHOLD)
    )
    remainder_sql = f"{n_non_gold}L - sum(n_non_gold) OVER ()"
    return histogram_df.withColumn(
        "n_non_gold", expr(f"if(bin = 0, {remainder_sql}, n_non_gold)")
    )


def quality_by_manufacturer(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute precision and recall per listing manufacturer to show where the matcher fails."""
    catalogs = Catalogs(spark, data_dir)
    left, right, _ = catalogs.vectors(normalize_manufacturer().alias("manufacturer"))
    labelled_df = label_matches(
        left, right, catalogs.gold, threshold, right_by=["manufacturer"]
    )
    manufacturers_df = right.records.groupBy("manufacturer").agg(
        expr("count(*) AS n_listings")
    )
    counts_df = manufacturers_df.join(
        compute_confusion_at_threshold(labelled_df, threshold, ["manufacturer"]),
        "manufacturer",
        "left",
    )
    return add_precision_recall(counts_df.fillna(0)).drop("f_measure")


def field_choice_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compare match quality across different combinations of text fields."""
    catalogs = Catalogs(spark, data_dir)
    records_df = materialize(catalogs.records.select("side", "id", *TEXT_FIELDS))

    def fit_variant(variant: str) -> VectorSpace:
        corpus_df = tokenize(
            to_records(records_df, FIELD_CHOICES[variant]), catalogs.stopwords
        )
        return fit_vectors(corpus_df.select("side", "id", "tokens"))

    return _compare_variants(
        "fields", FIELD_CHOICES, fit_variant, catalogs.gold, threshold
    )


def weighting_choice_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Compare match quality with raw IDF, log IDF and no IDF weighting."""
    catalogs = Catalogs(spark, data_dir)
    corpus_df = materialize(catalogs.corpus())
    dictionary = Dictionary.fit(corpus_df)

    def fit_variant(variant: str) -> VectorSpace:
        return apply_dictionary(
            corpus_df, dictionary.with_idf(WEIGHTINGS[variant]), IN_BOTH_CATALOGS
        )

    return _compare_variants(
        "weighting",
        WEIGHTINGS,
        fit_variant,
        catalogs.gold,
        threshold,
        similar_flat_vectors,
    )


def ranking_quality(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = (1, 3, 5, 10)
) -> DataFrame:
    """Measure how high known matches rank among a product's listings: recall and mean reciprocal rank."""
    catalogs = Catalogs(spark, data_dir)
    left, right, _ = catalogs.vectors()
    gold_df = materialize(filter_known_pairs(catalogs.gold, left, right))
    labelled_products = left.restrict(gold_df.selectExpr("left_id AS id"))
    ranked_df = nearest_records(labelled_products, right, max(depths), down_to=gold_df)
    return evaluation.ranking_metrics(ranked_df, gold_df, depths)


def blocking_quality(
    spark: SparkSession,
    data_dir: str,
    max_dfs: Sequence[int] = (2, 5, 10, 20, 50, 100, 200),
) -> DataFrame:
    """Report comparisons saved and matches lost when blocking on tokens with document frequency up to ``max_df``."""
    catalogs = Catalogs(spark, data_dir)
    return compute_blocking_curve(catalogs.vectors(), catalogs.gold, max_dfs)


def cluster_quality(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (30, 50, 70, 90)
) -> DataFrame:
    """Compare predicted and gold clusters at several thresholds to detect transitive over-merging."""
    catalogs = Catalogs(spark, data_dir)
    return compare_clusterings(catalogs.vectors(), catalogs.gold, percents)


def _compare_variants(
    label: str,
    variants: Collection[str],
    fit_variant: Callable[[str], VectorSpace],
    gold: DataFrame,
    threshold: float,
    join: ThresholdJoin = similar_vectors,
) -> DataFrame:
    """Return one row of confusion counts and F-measure per vectorization variant."""

    def evaluate_variant(variant: str) -> DataFrame:
        left, right, _ = fit_variant(variant)
        counts_df = compute_confusion_at_threshold(
            label_matches(left, right, gold, threshold, join=join), threshold
        )
        return materialize(counts_df.select(lit(variant).alias(label), "*"))

    result_dfs = run_concurrently(
        gold.sparkSession, *(partial(evaluate_variant, variant) for variant in variants)
    )
    return add_precision_recall(reduce(DataFrame.union, result_dfs)).drop(
        "precision", "recall"
    )
