from __future__ import annotations

import random

import numpy as np
import pytest

from shelfmatch.llm import quality
from shelfmatch.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.corpus import create_df, sort_rows, generate_prose, words

LABELS_SCHEMA = "doc_id long, label int"


def make_labelled_examples(seed: int, n: int) -> list[tuple[int, str, int]]:
    """Generate synthetic examples: prose (label 1) and four kinds of low-quality text (label 0)."""
    rng = random.Random(seed)
    formatters = [
        lambda tokens: " | ".join(tokens),
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(
            word for word in tokens[:8] for _ in range(len(tokens) // 8)
        ),
        lambda tokens: " ".join(tokens[:8] * (len(tokens) // 8)),
        *[" ".join] * 6,
    ]
    return [
        (i, formatters[i % 10](words(rng, rng.randint(30, 200))), int(i % 10 > 3))
        for i in range(n)
    ]


def tables(spark, rows):
    return create_df(spark, [row[:2] for row in rows]), create_df(
        spark, [row[::2] for row in rows], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(*tables(spark, make_labelled_examples(1, 600)))


def test_classifies_held_out_texts_accurately(spark, model):
    rows = make_labelled_examples(2, 400)
    retained_ids = {
        row.doc_id
        for row in filter_by_quality(tables(spark, rows)[0], model, 0.5).collect()
    }
    assert (
        np.mean([(doc_id in retained_ids) == label for doc_id, _, label in rows]) > 0.98
    )


def plain_buckets(text: str) -> list[int]:
    """Return the 20-bit hash bucket of every word, word bigram and character n-gram (unvectorized reference)."""
    golden_gamma = 0x9E3779B97F4A7C15

    def splitmix64(value: int) -> int:
        value = (value + golden_gamma) % 2**64
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    def hash_word(word: bytes) -> int:
        suffixes = [word[i:] for i in range(0, len(word), 8)]
        return (
            sum(
                splitmix64(
                    int.from_bytes(suffix[:8], "little") + len(suffix) * golden_gamma
                )
                for suffix in suffixes
            )
            % 2**64
        )

    def hash_char_ngram(ngram: str) -> int:
        value = 1
        for char in ngram:
            value = ((value ^ value >> 15) + ord(char)) * 0x9E3779B1 % 2**32
        return value >> 12

    hashes = [hash_word(word) for word in text.encode().split()]
    buckets = [word_hash >> 44 for word_hash in hashes]
    seen = set()
    for a, b in zip(hashes, hashes[1:]):
        buckets.append(
            0
            if a == b
            else 1 if (a, b) in seen else splitmix64(a * golden_gamma + b) >> 44
        )
        seen.add((a, b))
    return buckets + [
        hash_char_ngram(text[i : i + n])
        for n in (3, 4, 5)
        for i in range(len(text) - n + 1)
    ]


def test_score_matches_softmax_over_mean_embedding(spark, model):
    texts = [text for _, text, _ in make_labelled_examples(3, 10)] + [
        "é",
        "😀 ab",
        "incomprehensibilities",
        " ",
        "",
    ]
    means = [
        model.vectors[buckets].sum(0, dtype=float) / max(len(buckets), 1)
        for buckets in map(plain_buckets, texts)
    ]
    logits = [mean @ model.weights + model.biases for mean in means]
    scored = score_quality(
        create_df(spark, list(enumerate(texts))).coalesce(1), model
    ).collect()
    assert [row.score for row in scored] == pytest.approx(
        [np.exp(row_logits[1]) / np.exp(row_logits).sum() for row_logits in logits],
        abs=1e-5,
    )


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    prose = generate_prose(random.Random(4), 40_000)
    rows = [
        (1, None),
        (2, ""),
        (None, prose),
        (None, prose),
        (3, prose + " | ".join(prose.split() * 5)),
    ]
    scored = score_quality(
        create_df(spark, rows).selectExpr("*", "'mine' AS score", "0 AS label"), model
    ).collect()
    scores = [row.score for row in scored]
    assert sort_rows(row[:2] for row in scored) == sort_rows(rows)
    assert 0 < scores[0] == scores[1] < 1
    assert scores[2] == scores[3] > 0.5 > scores[4]


def test_training_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, model
):
    docs, labels = tables(spark, make_labelled_examples(1, 600))
    docs = docs.union(docs).union(
        create_df(spark, [(None, "no id"), (900, "odd label"), (901, None)])
    )
    labels = labels.union(labels).union(
        create_df(spark, [(None, 1), (900, 7), (901, None), (902, 1)], LABELS_SCHEMA)
    )
    retrained = fit_quality_model(
        docs.repartition(5).selectExpr("*", "1 AS label", "1 AS draw"), labels
    )
    assert np.array_equal(retrained.vectors, model.vectors)


def test_sampling_respects_row_and_byte_limits_without_truncating_texts(spark):
    rows = make_labelled_examples(5, 200)
    assert len(quality._sample_training_data(*tables(spark, rows), 50, 10**6)) == 50
    texts = quality._sample_training_data(*tables(spark, rows), 200, 20_000)[
        "text"
    ].to_pylist()
    assert 15_000 < sum(len(text.encode()) for text in texts) <= 20_000
    assert set(texts) <= {text for _, text, _ in rows}


def test_handles_empty_and_single_class_training_sets(spark):
    def fit_and_score(rows):
        return (
            score_quality(
                create_df(spark, [(1, "text")]), fit_quality_model(*tables(spark, rows))
            )
            .first()
            .score
        )

    assert fit_and_score([]) == 0.5
    assert (
        fit_and_score([(1, None, 0), (2, "", 0)])
        < 0.5
        < fit_and_score([(1, "text", 1)])
    )
