from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from shelfmatch.llm.pieces import PieceModel, decode_ids
from tests.llm.corpus import create_df, sort_rows

# Synthetic vocabulary in which many segmentations have the same score.
SMALL_VOCAB = {
    "<s>": 0,
    **{f"<0x{byte:02X}>": -9 for byte in range(256)},
    "▁": -2,
    "▁▁": -3,
    "a": -1,
    "b": -2,
    "é": -3,
}
SMALL_VOCAB |= {
    "▁a": -2,
    "aa": -2,
    "ab": -3,
    "ba": -1.5,
    "aba": -4,
    "▁éa": -5,
    "bé": -5,
    "b▁a": -4,
}
SMALL_MODEL = PieceModel(list(SMALL_VOCAB), list(SMALL_VOCAB.values()), special_ids=[0])


def enumerate_segmentations(
    text: str, piece_to_id: dict[str, int]
) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    prefixes = [
        (n, (piece_to_id[text[:n]],))
        for n in range(1, len(text) + 1)
        if text[:n] in piece_to_id
    ]
    if text[0] not in piece_to_id:
        prefixes.append(
            (1, tuple(piece_to_id[f"<0x{byte:02X}>"] for byte in text[0].encode()))
        )
    return [
        prefix + suffix
        for n, prefix in prefixes
        for suffix in enumerate_segmentations(text[n:], piece_to_id)
    ]


def expand_encoding(encoding: dict) -> list[tuple[float, tuple[int, ...]]]:
    segmentations = [(encoding["score"], tuple(encoding["ids"]))]
    for alternative in encoding["alternatives"]:
        ids = list(encoding["ids"])
        for splice in reversed(alternative["splices"]):
            ids[splice["start"] : splice["end"]] = splice["ids"]
        segmentations.append((alternative["score"], tuple(ids)))
    return segmentations


def test_decode_handles_special_invalid_and_null_ids(spark):
    a_id = list(SMALL_VOCAB).index("▁a")
    lead_byte_id = list(SMALL_VOCAB).index("<0xC3>")
    df = create_df(
        spark,
        [([0, a_id, None, -1, 10**6, a_id],), ([lead_byte_id],), ([],), (None,)],
        "ids array<int>",
    )
    assert [row.text for row in decode_ids(df, SMALL_MODEL).collect()] == [
        "a a",
        "\ufffd",
        "",
        None,
    ]


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel(["a"], [0])
