from __future__ import annotations

import pytest

from shelfmatch.operators import evaluation
from tests.compare import collect_sorted_rows
from tests.samples import (
    SHOP_GOLD,
    SHOP_LEFT,
    SHOP_RIGHT,
    SHOP_SCORES,
    SHOP_STOP_WORDS,
    make_corpus,
    create_df,
)

# Threshold: tp, fp, fn, precision, recall, F-measure.
EXPECTED_METRICS_BY_THRESHOLD = {
    0.1: (2, 1, 2, 2 / 3, 1 / 2, 4 / 7),
    0.3: (1, 1, 3, 1 / 2, 1 / 4, 1 / 3),
    0.5: (1, 0, 3, 1, 1 / 4, 2 / 5),
    1.0: (1, 0, 3, 1, 1 / 4, 2 / 5),
}


@pytest.fixture(scope="module")
def gold(spark):
    return create_df(spark, SHOP_GOLD, "left_id string, right_id string")


@pytest.fixture(scope="module")
def scores(spark):
    rows = [(*pair, score) for pair, score in SHOP_SCORES.items()]
    return create_df(spark, rows, "left_id string, right_id string, similarity double")


def test_scores_split_by_gold(scores, gold):
    assert collect_sorted_rows(
        evaluation.filter_gold_matches(scores, gold), "left_id", "right_id"
    ) == [("a1", "b1"), ("a2", "b2")]
    assert collect_sorted_rows(
        evaluation.filter_non_gold_pairs(scores, gold), "left_id", "right_id"
    ) == [("a2", "b1")]
    assert [
        row[-1] for row in collect_sorted_rows(evaluation.flag_gold(scores, gold))
    ] == [True, False, True]
    assert collect_sorted_rows(
        evaluation.gold_scores(gold, scores), "left_id", "similarity", "missed"
    ) == [
        ("a1", 1, False),
        ("a2", 0.268328157, False),
        ("a3", 0, True),
        ("a9", 0, True),
    ]


def test_sweep_and_single_thresholds_match_expected_metrics(scores, gold):
    labelled_df = evaluation.label_scores(scores, gold)
    sweep_rows = collect_sorted_rows(
        evaluation.add_precision_recall(
            evaluation.confusion_counts(evaluation.score_histogram(labelled_df))
        )
    )
    assert [row[:2] for row in sweep_rows] == [
        (step, step / 100) for step in range(1, 101)
    ]
    assert {row[2] + row[4] for row in sweep_rows} == {len(SHOP_GOLD)}
    for threshold, expected in EXPECTED_METRICS_BY_THRESHOLD.items():
        assert sweep_rows[round(threshold * 100) - 1][2:] == expected
        assert collect_sorted_rows(
            evaluation.add_precision_recall(
                evaluation.compute_confusion_at_threshold(labelled_df, threshold)
            )
        ) == [expected]


def test_supports_thresholds_between_sweep_steps(scores, gold):
    labelled_df = evaluation.label_scores(scores, gold)
    assert collect_sorted_rows(
        evaluation.compute_confusion_at_threshold(labelled_df, 0.268328157)
    ) == [(2, 1, 2)]
    assert collect_sorted_rows(
        evaluation.compute_confusion_at_threshold(labelled_df, 0.2683281571)
    ) == [(1, 1, 3)]


def test_binning_tolerates_floating_point_error(spark):
    values = [0.29, 0.57, 0.58, 1 - 1e-15, 1 + 1e-15, 0.009999998]
    labelled_df = create_df(
        spark,
        [(value, 0, 1) for value in values],
        "similarity double, n_gold long, n_non_gold long",
    )
    histogram_df = evaluation.score_histogram(labelled_df).filter("n_non_gold > 0")
    assert dict(collect_sorted_rows(histogram_df, "bin", "n_non_gold")) == {
        0: 1,
        29: 1,
        57: 1,
        58: 1,
        100: 2,
    }


def test_undefined_ratios_are_null(spark):
    confusion_df = create_df(spark, [(0, 0, 0), (0, 2, 3)], "tp long, fp long, fn long")
    assert [
        row[3:]
        for row in collect_sorted_rows(evaluation.add_precision_recall(confusion_df))
    ] == [(None, None, None), (0, 0, None)]


def test_mean_scores_include_zeros_and_ignore_unknown_ids(spark, gold):
    corpus_df = make_corpus(spark, SHOP_LEFT, SHOP_RIGHT, SHOP_STOP_WORDS)
    assert collect_sorted_rows(evaluation.evaluate_model(corpus_df, gold)) == [
        pytest.approx((3, 9, 0.422776052, 0.037902350))
    ]
