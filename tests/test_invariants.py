"""Invariants that must hold regardless of input order, partitioning, labelling or task retries."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from shelfmatch.operators import evaluation, text
from shelfmatch.operators.similarity import similarity_join
from shelfmatch.operators.vectors import fit_vectors
from tests import brute_force
from tests.compare import collect_sorted_rows, collect_scores
from tests.samples import make_corpus, make_skewed_catalogs

LEFT, RIGHT = make_skewed_catalogs(seed=15)
EXPECTED_MATCHES = brute_force.filter_by_threshold(brute_force.scores(LEFT, RIGHT), 0.3)


def matches(corpus_df):
    left, right, _ = fit_vectors(corpus_df)
    return collect_scores(similarity_join(left, right, 0.3))


def test_matches_are_invariant_to_side_case_word_order_and_partitioning(spark):
    def uppercase_and_reverse_words(texts):
        return {
            key: ", ".join(reversed(value.upper().split()))
            for key, value in texts.items()
        }

    swapped_matches = matches(
        make_corpus(
            spark, uppercase_and_reverse_words(RIGHT), uppercase_and_reverse_words(LEFT)
        ).repartition(13)
    )
    assert {
        (b, a): score for (a, b), score in swapped_matches.items()
    } == pytest.approx(EXPECTED_MATCHES)


def test_task_retries_do_not_change_counts_or_matches(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    corpus_df = make_corpus(spark, LEFT, RIGHT).repartition(3)
    left, right, dictionary = fit_vectors(
        corpus_df.mapInArrow(fail_at_end_of_first_attempt, corpus_df.schema)
    )
    assert (left.n_records, right.n_records, dictionary.n_records) == (
        len(LEFT),
        len(RIGHT),
        len(LEFT) + len(RIGHT),
    )
    assert collect_scores(similarity_join(left, right, 0.3)) == pytest.approx(
        EXPECTED_MATCHES
    )


def test_matches_arbitrary_texts_with_numeric_ids(spark, data_root):
    """Match overlapping substrings of prose documents. Expected values were computed independently in SQL."""
    documents_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    prefixes_df = documents_df.filter("doc_id % 3 = 0").selectExpr(
        "doc_id AS id", "substring(text, 1, 400) AS text"
    )
    shifted_df = documents_df.selectExpr(
        "doc_id AS id", "substring(text, int(1 + doc_id % 8 * 50), 400) AS text"
    )
    gold_df = prefixes_df.selectExpr("id AS left_id", "id AS right_id")
    corpus_df = text.tokenize(
        text.create_corpus(prefixes_df, shifted_df), text.default_stopwords()
    ).drop("text")

    left, right, dictionary = fit_vectors(corpus_df)
    sweep_df = evaluation.sweep_thresholds(left, right, gold_df).filter(
        "step IN (1, 10, 50, 90, 100)"
    )
    assert dictionary.table.count() == 17_816
    assert collect_sorted_rows(sweep_df, "step", "tp", "fp", "fn") == [
        (1, 320, 1709, 14),
        (10, 252, 93, 82),
        (50, 106, 34, 228),
        (90, 50, 11, 284),
        (100, 42, 5, 292),
    ]
    mean_scores = collect_sorted_rows(
        evaluation.evaluate_model(corpus_df, gold_df), "mean_gold", "mean_other"
    )
    assert mean_scores == [pytest.approx((0.385611300, 0.000374987), abs=1e-9)]
