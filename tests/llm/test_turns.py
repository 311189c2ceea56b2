"""Tests for chat turn ordering. All chat data is synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from shelfmatch.llm import turns
from shelfmatch.llm.turns import NON_WHITESPACE_PATTERN, clean_turns, number_turns
from shelfmatch.operators import scaling
from tests.llm.corpus import TURNS_SCHEMA, group_conversations, create_df, sort_rows

ROWS = [
    *[(1, 1, "user", "again")] * 40,
    (1, 0, "user", "before"),
    (1, 2, "user", "after"),
    *[(2, None, "user", "b"), (2, None, "user", "a"), (2, None, "assistant", "z")] * 2,
    (2, -5, None, None),
    (3, 7, "ab", "c"),
    (3, 7, "a", "bc"),
    (None, 0, "user", "lost"),
]


def test_text_tiebreak_applies_only_to_tied_rows_with_different_content(spark):
    tied_df = turns._mark_ties(clean_turns(create_df(spark, ROWS, TURNS_SCHEMA))).where(
        "is_tied"
    )
    assert {(row.conv_id, row.turn) for row in tied_df.collect()} == {(2, None), (3, 7)}


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark, monkeypatch):
    materialize_spy = Mock(wraps=scaling.materialize)
    monkeypatch.setattr(scaling, "materialize", materialize_spy)
    monkeypatch.setattr(scaling, "GROUP_ROWS", 10)
    numbered_df = number_turns(
        clean_turns(create_df(spark, [(1, 0, "user", "again")] * 1_000, TURNS_SCHEMA))
    )
    assert sorted(numbered_df.toPandas().position) == list(range(1, 1_001))
    assert materialize_spy.call_args.args[0].toPandas().part.value_counts().max() < 500


def test_non_whitespace_pattern_excludes_only_ascii_whitespace(spark):
    characters_df = create_df(
        spark, [(chr(code),) for code in range(0x3100)], "text string"
    )
    assert {
        row.text
        for row in characters_df.where(
            ~col("text").rlike(NON_WHITESPACE_PATTERN)
        ).collect()
    } == set(" \t\n\v\f\r")
