from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from shelfmatch.llm import counting
from shelfmatch.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpus import create_df

SCHEMA = "doc_id long, text string, block boolean"


def brute_force(rows, order, min_count, prior_weight):
    """Yield leave-one-out scores by refitting the target and background n-gram models for each row."""
    texts = [(text or "").lower().split() for _, text, _ in rows]
    target_counts = Counter(
        word for text, (*_, is_target) in zip(texts, rows) if is_target for word in text
    )
    vocabulary = {word for word, n in target_counts.items() if n >= min_count}
    padded = [
        ["<s>"] * (order - 1)
        + [w if w in vocabulary else "<unk>" for w in text]
        + ["</s>"]
        for text in texts
    ]
    ngrams = [
        [tuple(text[i : i + order]) for i in range(len(text) - order + 1)]
        for text in padded
    ]

    def compute_loss(held_out, train_indices):
        ngram_counts = Counter(
            ngram[n:]
            for i in train_indices
            if i != held_out
            for ngram in ngrams[i]
            for n in range(order)
        )
        context_counts = Counter()
        for gram, n in ngram_counts.items():
            context_counts[gram[:-1]] += n
        total = 0.0
        for ngram in ngrams[held_out]:
            prob = (ngram_counts[ngram[-1:]] + 1) / (
                context_counts[()] + len(vocabulary) + 2
            )
            for gram in (ngram[-n:] for n in range(2, order + 1)):
                prob = (ngram_counts[gram] + prior_weight * prob) / (
                    context_counts[gram[:-1]] + prior_weight
                )
            total -= math.log2(prob)
        return total / len(ngrams[held_out])

    target_indices = [n for n, row in enumerate(rows) if row[2]]
    for n, (doc_id, *_) in enumerate(rows):
        target_loss = compute_loss(n, target_indices)
        background_loss = compute_loss(n, range(len(rows)))
        yield doc_id, len(
            ngrams[n]
        ), target_loss, background_loss, target_loss - background_loss


def assert_matches_brute_force(spark, rows, order):
    actual = cross_entropy_difference(
        create_df(spark, rows, SCHEMA), col("block"), order, 2, 3.0, block_bytes=2000
    )
    actual, expected = (
        sorted(
            map(tuple, result), key=lambda row: (str(row[0]), row[1], round(row[2], 6))
        )
        for result in (actual.collect(), brute_force(rows, order, 2, 3.0))
    )
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]


@pytest.mark.parametrize("order, fan_out", [(1, 128), (2, 128), (3, 128), (2, 4)])
def test_losses_match_leave_one_out_models(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(counting, "FAN_OUT", fan_out)
    rng = random.Random(order)
    rows = [
        (n, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(n)), n % 3 == 0)
        for n in range(50)
    ]
    rows += [
        (None, "W1\tÉ é\nw2", True),
        (60, None, True),
        (61, " \n", None),
        rows[9],
        (9, "w1", False),
    ]
    rows += [(62, "w1 w2 " * 3000, False)]
    assert_matches_brute_force(spark, rows, order)


def test_multi_megabyte_text_is_scored_without_truncation(spark):
    text = " ".join(f"a-rather-long-word-{n % 7}" for n in range(150_000))
    assert_matches_brute_force(
        spark,
        [(1, f"{text} the end", False), (2, f"{text[:400]} the end the end", True)],
        2,
    )


def test_all_words_are_out_of_vocabulary_without_target_rows(spark):
    assert_matches_brute_force(spark, [(1, "a b a", False), (2, "b", None)], 2)


def test_handles_single_row_and_empty_input(spark):
    assert_matches_brute_force(spark, [(1, "a a", True)], 2)
    assert_matches_brute_force(spark, [], 2)


def test_non_target_texts_with_target_word_order_score_lower(spark):
    rng = random.Random(5)

    def make_sequence(step):
        start = rng.randrange(30)
        return " ".join(f"w{(start + step * n) % 30}" for n in range(60))

    rows = [(n, make_sequence(1 if n % 2 else 7), n % 4 == 1) for n in range(200)]
    scores = dict(
        cross_entropy_difference(create_df(spark, rows, SCHEMA), col("block"))
        .select("doc_id", "score")
        .collect()
    )
    assert max(scores[n] for n in range(3, 200, 4)) < min(
        scores[n] for n in range(0, 200, 2)
    )
