from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from shelfmatch.llm.words import (
    tokenize_alphanumeric,
    iter_text_slices,
    tokenize_whitespace,
)


def assert_same_words(actual, expected: list[list[str]]):
    """Assert that word counts match and that hashes map one-to-one to the expected words."""
    assert np.diff(actual.offsets).tolist() == [len(words) for words in expected]
    pairs = set(
        zip(actual.hashes.tolist(), (word for words in expected for word in words))
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab\0é😀\u00a0 \t\n\x0b\x0c\r", max_size=40), max_size=6
    )
)
def test_tokenize_whitespace_splits_on_ascii_whitespace(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    assert_same_words(
        tokenize_whitespace(sliced),
        [re.findall(r"[^ \t-\r]+", text or "") for text in texts],
    )


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = [
        "a" * 40,
        "a" * 41,
        *("a" * n + "b" + "a" * (39 - n) for n in range(40)),
    ]
    assert_same_words(
        tokenize_whitespace(pa.array([" ".join(variants * 2)])), [variants * 2]
    )


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    texts = ["Été—ÉTÉ, don’t 😀x2\u00a0ж", None, "abc漢字 été"]
    tokens = tokenize_alphanumeric(pa.array(texts))
    assert_same_words(
        tokens, [["été", "été", "don", "t", "x2", "ж"], [], ["abc", "漢", "字", "été"]]
    )
    assert texts[0][slice(*tokens.span(0, 1, 5))] == "ÉTÉ, don’t 😀x2"
    assert texts[2][slice(*tokens.span(2, 2, 4))] == "字 été"


def test_iter_text_slices_does_not_split_individual_texts():
    texts = pa.array(
        ["x" * n if n else None for n in (0, 5000, 10, 0, 300, 300, 300, 300, 1)]
    )
    slices = list(iter_text_slices(texts, 1000))
    assert len(slices) > 2
    assert pa.concat_arrays(slices).equals(texts)
