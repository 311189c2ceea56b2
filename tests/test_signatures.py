from __future__ import annotations

import numpy as np
import pytest

from shelfmatch.operators import signatures
from shelfmatch.operators.similarity import expand_to_record_pairs
from shelfmatch.operators.vectors import IN_BOTH_CATALOGS, apply_dictionary
from shelfmatch.operators.weighting import Dictionary
from tests.samples import make_corpus


def build_count_vectors(spark, left: list[np.ndarray], right: list[np.ndarray]):
    """Build term-count vectors (IDF of 1) from records given as arrays of token IDs."""
    texts = (
        {str(i): " ".join(map(str, token_ids)) for i, token_ids in enumerate(side)}
        for side in (left, right)
    )
    corpus = make_corpus(spark, *texts)
    return apply_dictionary(
        corpus, Dictionary.fit(corpus).with_idf("1D"), IN_BOTH_CATALOGS
    )[:2]


def test_unrelated_records_rarely_share_a_signature(spark):
    rng = np.random.default_rng(2)
    sides = [
        [rng.choice(1_000, 10, replace=False) for _ in range(5_000)] for _ in range(2)
    ]
    candidates = signatures.join_on_signatures(*build_count_vectors(spark, *sides), 0.7)
    # Each record's prefix has six of its ten terms, so a single-term join would produce at least this many rows.
    single_term_join_rows = 1_000 * (6 * 5_000 / 1_000) ** 2
    assert candidates.count() < single_term_join_rows / 10


def test_signatures_are_derived_from_vectors_without_staging(spark):
    rng = np.random.default_rng(3)
    left, right = build_count_vectors(
        spark,
        *([rng.choice(20, 6, replace=False) for _ in range(100)] for _ in range(2)),
    )
    candidates = signatures.join_on_signatures(left, right, 0.7)
    assert candidates.filter("term != second").count() > 0
    assert set(candidates.inputFiles()) <= {
        *left.records.inputFiles(),
        *right.records.inputFiles(),
    }
