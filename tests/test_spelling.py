"""Tests for spelling correction. All misspellings are synthetic."""

from __future__ import annotations

import random

from shelfmatch.operators.spelling import propose_corrections
from shelfmatch.operators.weighting import Dictionary
from tests.compare import collect_sorted_rows
from tests.samples import make_corpus


def collect_corrections(spark, left: list[str], right: list[str]) -> list[tuple]:
    texts = ({str(i): text for i, text in enumerate(side)} for side in (left, right))
    return collect_sorted_rows(
        propose_corrections(Dictionary.fit(make_corpus(spark, *texts)))
    )


def generate_single_edits(word: str, alphabet: str) -> set[str]:
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        prefix + char + suffix[n:]
        for prefix, suffix in splits
        for char in ["", *alphabet]
        for n in (0, 1)
    }
    return edits | {prefix + suffix[1::-1] + suffix[2:] for prefix, suffix in splits}


def test_corrects_each_edit_type_and_skips_ineligible_tokens(spark):
    left = [
        "camera lamp lamb pen rare",
        "camera lamp lamb pen",
        "camera limp limo",
        "limp",
        "limp",
    ]
    right = [
        "acmera camerra camra kamera",
        "lamx lomp",
        "cmaear amerac camer4 lam pens rate",
    ]
    assert collect_corrections(spark, left, right) == [
        ("acmera", 1, 1, "camera", 3),
        ("camerra", 1, 1, "camera", 3),
        ("camra", 1, 1, "camera", 3),
        ("kamera", 1, 1, "camera", 3),
        ("lamx", 1, 2, "lamb", 2),
        ("lomp", 1, 2, "limp", 3),
    ]


def test_corrects_edit_at_end_of_very_long_word(spark):
    prefix = "".join(random.Random(6).choices("abcdef", k=50_000))
    corrections = collect_corrections(
        spark, [prefix + "xy"] * 2, [prefix + "yx", prefix + "x", prefix + "zz"]
    )
    assert corrections == [
        (prefix + suffix, 1, 1, prefix + "xy", 2) for suffix in ("x", "yx")
    ]
