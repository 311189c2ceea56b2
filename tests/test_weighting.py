from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from shelfmatch.operators import weighting
from tests.compare import collect_sorted_rows
from tests.samples import SHOP_LEFT, SHOP_RIGHT, SHOP_STOP_WORDS, make_corpus, create_df


@pytest.fixture(scope="module")
def corpus(spark):
    return make_corpus(spark, SHOP_LEFT, SHOP_RIGHT, SHOP_STOP_WORDS)


@pytest.fixture(scope="module")
def idf(corpus):
    return weighting.inverse_document_frequencies(corpus)


def test_term_frequencies(spark):
    record = make_corpus(
        spark, {"a": "This is test Test and this is another test test.", "b": ""}, {}
    )
    frequencies = dict(
        collect_sorted_rows(weighting.term_frequencies(record), "token", "tf")
    )
    assert frequencies == {
        "test": 0.4,
        "this": 0.2,
        "is": 0.2,
        "another": 0.1,
        "and": 0.1,
    }


def test_idf_is_a_raw_ratio_and_counts_records_without_tokens(idf):
    singleton_idfs = dict.fromkeys(["tax", "planner", "maker", "chess", "trainer"], 7.0)
    assert dict(collect_sorted_rows(idf, "token", "idf")) == {
        "photo": 7 / 3,
        "album": 3.5,
        "editor": 3.5,
        "pro": 3.5,
        **singleton_idfs,
    }
    assert weighting.Dictionary.load(idf).n_records == 7


def test_weights_exactly_equal_tf_times_idf(spark):
    # A 12-token record in a 400-record corpus: token -> (term count, document frequency, expected weight).
    expected = {
        "autocad": (2, 2, 33.33333333333333),
        "autodesk": (1, 4, 8.333333333333332),
        "courseware": (2, 1, 66.66666666666666),
        "psg": (1, 1, 33.33333333333333),
        "2007": (2, 19, 3.5087719298245617),
        "customizing": (2, 4, 16.666666666666664),
        "interface": (2, 22, 3.0303030303030303),
    }
    record = make_corpus(
        spark,
        {"a": "".join(f"{token} " * n for token, (n, _, _) in expected.items())},
        {},
    )
    idf = create_df(
        spark,
        [(token, 400 / doc_freq) for token, (_, doc_freq, _) in expected.items()],
        "token string, idf double",
    )
    weights = (
        weighting.collect_weight_maps(weighting.tfidf(record, idf)).first().weights
    )
    assert weights == {token: weight for token, (_, _, weight) in expected.items()}


def test_unknown_token_fails_unless_dropped(spark, idf):
    record = make_corpus(spark, {"a": "tax unheard"}, {})
    with pytest.raises(SparkRuntimeException, match="not in the dictionary: unheard"):
        weighting.tfidf(record, idf).collect()
    assert collect_sorted_rows(
        weighting.tfidf(record, idf, on_unknown="drop"), "token", "weight"
    ) == [("tax", 3.5)]
    with pytest.raises(ValueError, match="on_unknown"):
        weighting.tfidf(record, idf, on_unknown="guess")


def test_vector_norms_and_inverted_index(corpus, idf):
    weights = weighting.tfidf(corpus, idf)
    norms = dict(collect_sorted_rows(weighting.vector_norms(weights), "id", "norm"))
    assert norms == pytest.approx(
        {
            "a1": 1.824050573,
            "b1": 1.824050573,
            "a2": 1.944444444,
            "b2": 3.913118961,
            "a3": 4.949747,
            "b3": 4.949747,
        }
    )
    postings = dict(
        collect_sorted_rows(
            weighting.inverted_index(weights).filter("token = 'album'"),
            "id",
            "unit_weight",
        )
    )
    assert postings == pytest.approx({"a2": 0.6, "b2": 0.2**0.5})


def test_idf_histogram(idf):
    bins = collect_sorted_rows(weighting.idf_histogram(idf))
    assert [row[0] for row in bins] == list(range(50))
    assert {row[0]: row[3] for row in bins if row[3]} == {0: 1, 12: 3, 49: 5}
    assert (bins[0][1], bins[-1][2], sum(row[4] for row in bins)) == pytest.approx(
        (7 / 3, 7, 1)
    )


def test_idf_histogram_handles_constant_and_empty_input(idf):
    histogram = weighting.idf_histogram(idf.filter("df = 1"), bins=3)
    assert collect_sorted_rows(histogram, "bin", "n_tokens") == [(0, 5), (1, 0), (2, 0)]
    assert weighting.idf_histogram(idf.filter("df = 0")).isEmpty()
