from __future__ import annotations

import random

import pytest
from pyspark.errors import SparkRuntimeException

from shelfmatch.operators import scaling, similarity
from shelfmatch.operators.vectors import (
    ANY_TERM,
    fit_vectors,
    normalize_supplied_vectors,
    vectorize,
)
from shelfmatch.plans import corpus
from tests import brute_force
from tests.compare import collect_sorted_rows, collect_scores
from tests.samples import (
    SHOP_LEFT,
    SHOP_RIGHT,
    SHOP_SCORES,
    SHOP_STOP_WORDS,
    make_corpus,
    create_df,
)

PAIRS_SCHEMA = "left_id string, right_id string"


@pytest.fixture(scope="module")
def shop(spark):
    return fit_vectors(
        make_corpus(spark, SHOP_LEFT, SHOP_RIGHT, SHOP_STOP_WORDS), keep=ANY_TERM
    )


def test_scores_match_hand_computed_values(shop):
    scores = similarity.similarity_join(shop.left, shop.right, 0.01)
    assert collect_scores(scores) == pytest.approx(SHOP_SCORES)
    assert similarity.find_similarity(
        scores, "a2", "b2"
    ).first().similarity == pytest.approx(0.268328157)
    assert similarity.find_similarity(scores, "b2", "a2").isEmpty()


@pytest.mark.parametrize("threshold", [0, -0.1, 1.01, float("nan")])
def test_rejects_out_of_range_threshold(shop, threshold):
    with pytest.raises(ValueError, match="threshold"):
        similarity.similarity_join(shop.left, shop.right, threshold)


def test_common_token_generates_no_candidate_pairs(spark):
    texts = {f"p{i}": f"new model{i}" for i in range(200)}
    left, right, _ = fit_vectors(make_corpus(spark, texts, texts))
    assert similarity.generate_candidate_pairs(left, right, 0.1).count() == 200


def test_long_text_is_not_truncated(spark):
    words = [f"t{i}" for i in range(20_000)]
    texts = {"a": " ".join(words)}, {
        "whole": " ".join(words),
        "end": " ".join(words[-5000:]),
    }
    left, right, _ = fit_vectors(make_corpus(spark, *texts))
    assert collect_scores(
        similarity.similarity_join(left, right, 0.3)
    ) == pytest.approx(brute_force.scores(*texts))


def test_join_handles_signed_vectors_of_any_magnitude(spark):
    rng = random.Random(4)
    vectors = {
        (side, f"v{i}"): {
            token: rng.uniform(-1, 2)
            for token in rng.sample("abcdefgh", rng.randrange(6))
        }
        for side in ("left", "right")
        for i in range(40)
    }
    rows = [
        (
            *key,
            [
                {"token": token, "weight": weight * scale}
                for token, weight in vector.items()
            ],
        )
        for (key, vector), scale in zip(
            vectors.items(), rng.choices([1, 1e200, 1e-200], k=len(vectors))
        )
    ]
    schema = "side string, id string, terms array<struct<token string, weight double>>"
    left, right, _ = normalize_supplied_vectors(create_df(spark, rows, schema))
    ids = [f"v{i}" for i in range(40)]
    cosines = {
        (a, b): brute_force.cosine(vectors["left", a], vectors["right", b])
        for a in ids
        for b in ids
    }
    assert collect_scores(
        similarity.similarity_join(left, right, 0.3)
    ) == pytest.approx(brute_force.filter_by_threshold(cosines, 0.3))


def test_vectorize_drops_out_of_vocabulary_tokens(spark, shop):
    query_vectors = vectorize(
        make_corpus(spark, {"s": "tax planner unheard"}, {}).drop("side"),
        shop.dictionary,
    )
    assert collect_scores(
        similarity.similarity_join(shop.left, query_vectors, 1)
    ) == pytest.approx({("a3", "s"): 1})


def test_small_batch_against_a_catalog_too_large_to_broadcast(spark, monkeypatch):
    products = {f"p{i}": f"model{i} line{i // 3} new" for i in range(300)}
    space = fit_vectors(make_corpus(spark, products, {}), keep=ANY_TERM)
    batch = make_corpus(
        spark, {"s": "model7 line2", "t": "line5 new unheard"}, {}
    ).drop("side")

    def collect_matches():
        return collect_scores(
            similarity.similarity_join(
                space.left, vectorize(batch, space.dictionary), 0.3
            )
        )

    expected = collect_matches()
    assert set(expected) == {("p7", "s"), ("p15", "t"), ("p16", "t"), ("p17", "t")}
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 5000)
    assert collect_matches() == pytest.approx(expected)


def test_vector_similarity_computes_dot_product_norms_and_cosine(spark):
    def create_weights_df(**vectors):
        rows = [
            (key, token, float(weight))
            for key, vector in vectors.items()
            for token, weight in vector.items()
        ]
        return create_df(spark, rows, "id string, token string, weight double")

    left = create_weights_df(u={"a": 4, "c": 5, "b": 7})
    right = create_weights_df(
        v={"a": 2, "b": 50, "d": 100}, w={"a": 5, "c": 2, "e": 7}, x={"b": -1}
    )
    result = similarity.vector_similarity(
        create_df(spark, [("u", key) for key in "vwxy"], PAIRS_SCHEMA), left, right
    )
    v, w, x, y = result.orderBy("right_id").collect()
    assert (v.dot, v.left_norm, w.cosine) == pytest.approx(
        (358, 9.486832980505, 0.35805743701971)
    )
    assert (x.dot, y.dot, y.right_norm, y.cosine) == (-7, 0, 0, 0)


def test_text_pair_similarity_with_precomputed_idf(spark):
    doc_freqs = {"adobe": 24, "photoshop": 9, "illustrator": 4}
    idf = create_df(
        spark,
        [(token, 400 / n) for token, n in doc_freqs.items()],
        "token string, idf double",
    )
    rows = [
        (1, "Adobe Photoshop", "Adobe Illustrator"),
        (2, None, "the adobe"),
        (3, "adobe new new", "adobe"),
    ]
    pairs = create_df(spark, rows, "pair_id long, left_text string, right_text string")
    lenient_rows = collect_sorted_rows(
        similarity.text_pair_similarity(pairs, idf, ["the"], on_unknown="drop")
    )
    assert lenient_rows == [
        (1, 0, pytest.approx(0.0577243382163)),
        (2, 0, 0),
        (3, 2, pytest.approx(1)),
    ]
    assert (
        collect_sorted_rows(
            similarity.text_pair_similarity(pairs.filter("pair_id < 3"), idf, ["the"])
        )
        == lenient_rows[:2]
    )
    with pytest.raises(SparkRuntimeException, match="not in the dictionary: new"):
        similarity.text_pair_similarity(pairs, idf, ["the"]).collect()
