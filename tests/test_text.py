from __future__ import annotations

import pytest

from shelfmatch.functions.text import UNICODE_WORD, strip_accents
from shelfmatch.operators import text
from tests.compare import collect_sorted_rows
from tests.samples import SHOP_LEFT, SHOP_RIGHT, SHOP_STOP_WORDS, make_corpus, create_df


def tokens(spark, value, *args, **kwargs):
    return (
        text.tokenize(create_df(spark, [(value,)], "text string"), *args, **kwargs)
        .first()
        .tokens
    )


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (None, ""),
        ("", ""),
        (
            "This 88 is! a,Test! The result !!!should be: 8 Words",
            "this 88 is a test the result should be 8 words",
        ),
        ("!!123A!/456_B_12/987C.123d", "123a 456_b_12 987c 123d"),
        ("Größe café", "gr e caf"),
        ("one\ttwo\nthree\N{NO-BREAK SPACE}one", "one two three one"),
    ],
)
def test_tokens_are_lowercase_ascii_words(spark, value, expected):
    assert tokens(spark, value) == expected.split()


def test_unicode_pattern_preserves_non_ascii_words(spark):
    assert tokens(spark, "Größe café, ТРУБА_2", pattern=UNICODE_WORD) == [
        "größe",
        "café",
        "труба_2",
    ]


def test_strips_precomposed_and_combining_accents(spark):
    df = create_df(
        spark, [("Café cafe\N{COMBINING ACUTE ACCENT} ØL Łódź Труба",)], "text string"
    )
    assert df.select(strip_accents("text")).first()[0] == "cafe cafe ol lodz труба"


def test_default_stopwords(spark):
    assert len(set(text.default_stopwords())) == 127
    assert tokens(spark, "Being at the top of the pops!", text.default_stopwords()) == [
        "top",
        "pops",
    ]


def test_stopword_removal_matches_exactly_and_preserves_duplicate_tokens(spark):
    stopwords = ["The", "of ", "a", "it's", "\\", "${x}", "café"]
    assert tokens(spark, "a The lamp of a lamp café", stopwords, UNICODE_WORD) == [
        "the",
        "lamp",
        "of",
        "lamp",
    ]


def test_large_stopword_list_join_matches_inline_filter(spark, monkeypatch):
    stopwords_df = create_df(
        spark, [("the",), ("of",), ("of",), ("unused",)], "word string"
    )
    assert text.collect_stopwords_if_small(stopwords_df) == {"the", "of", "unused"}
    monkeypatch.setattr(text, "MAX_INLINE_WORDS", 3)
    assert text.collect_stopwords_if_small(stopwords_df) is stopwords_df

    corpus = make_corpus(spark, {**SHOP_LEFT, "a5": "", "a6": "of the"}, SHOP_RIGHT)
    assert collect_sorted_rows(
        text.remove_stopwords(corpus, stopwords_df)
    ) == collect_sorted_rows(text.remove_stopwords(corpus, SHOP_STOP_WORDS))


def test_deduplication_keeps_latest_row_including_null_values(spark):
    rows = [(1, "a", "old"), (3, "a", None), (2, "A", "other"), (4, None, "no id")]
    latest_df = text.latest_rows(
        create_df(spark, rows, "row_no long, id string, title string")
    )
    assert collect_sorted_rows(latest_df) == [("A", 2, "other"), ("a", 3, None)]


def test_text_concatenates_fields_without_trimming(spark):
    products = create_df(
        spark,
        [(" Lamp", None, "Acme")],
        "title string, description string, manufacturer string",
    )
    assert text.to_records(products).first().text == " Lamp  Acme"


def test_token_counts_and_longest_record(spark):
    corpus = make_corpus(spark, SHOP_LEFT, SHOP_RIGHT, SHOP_STOP_WORDS)
    assert collect_sorted_rows(text.count_tokens(corpus)) == [(7, 1, 15, 14)]
    assert collect_sorted_rows(text.count_tokens(corpus.limit(0))) == [(0, 0, 0, 0)]
    assert collect_sorted_rows(text.get_longest_record(corpus), "id", "n_tokens") == [
        ("a1", 3)
    ]
