from __future__ import annotations

from collections import Counter
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from shelfmatch.llm import counting
from shelfmatch.llm.arrays import mix64
from shelfmatch.llm.counting import TextBlocks
from shelfmatch.llm.words import ROW_BYTES
from tests.llm.corpus import create_df


@pytest.mark.parametrize("n_ids, fan_out", [(900, 128), (1, 128), (900, 4), (900, 3)])
def test_blocks_receive_global_counts_and_duplicates_do_not_cause_skew(
    spark, monkeypatch, n_ids, fan_out
):
    monkeypatch.setattr(counting, "FAN_OUT", fan_out)
    texts = ["7 7 1000" if n % 3 == 0 else f"{n % 50} {n}" for n in range(900)]
    expected = Counter(int(word) for text in texts for word in text.split())

    def compute_local_counts(block):
        values = np.array(
            [int(word) for text in block["text"].to_pylist() for word in text.split()],
            np.uint64,
        )
        keys, counts = np.unique(values << 54 | values, return_counts=True)
        return keys, np.column_stack([counts, counts * 10**9])

    def build_totals_table(block, totals):
        values = (compute_local_counts(block)[0] & 1023).astype(np.int64)
        totals = totals.reshape(-1, 3)
        return pa.table(
            [values, *totals.T, np.full(len(values), len(block))],
            ["value", "n", "big", "first", "size"],
        )

    blocks = TextBlocks(
        create_df(spark, [(n % n_ids, text) for n, text in enumerate(texts)]),
        block_bytes=5000,
    )
    counts_df = blocks.count(compute_local_counts, key_bytes=2, mark_first=True)
    rows = blocks.map(
        build_totals_table,
        "value long, n long, big long, first long, size long",
        counts_df,
    ).collect()
    assert all(
        (row.n, row.big) == (expected[row.value], expected[row.value] * 10**9)
        for row in rows
    )
    assert all(
        a < b for a, b in pairwise(sorted(row.value for row in rows if row.first))
    )
    assert sum(row.first for row in rows) == len(expected)
    assert max(row.size for row in rows) < len(texts) / 6


def test_message_count_scales_roughly_linearly_with_block_count(spark, monkeypatch):
    sent, deliver = [], TextBlocks._deliver
    monkeypatch.setattr(
        TextBlocks,
        "_deliver",
        lambda self, messages: sent.append(messages) or deliver(self, messages),
    )

    def compute_local_counts(block):
        return np.sort(mix64(np.arange(5000, dtype=np.uint64))), np.ones(
            (5000, 1), np.int64
        )

    def count_messages(n_blocks: int) -> int:
        sent.clear()
        docs = spark.range(20 * n_blocks).selectExpr("id", "'' AS text")
        counts_df = TextBlocks(docs, block_bytes=20 * ROW_BYTES).count(
            compute_local_counts, key_bytes=4
        )
        return reduce(DataFrame.union, sent, counts_df).count()

    assert count_messages(256) <= 2 * 16 * count_messages(16)


@pytest.mark.parametrize("n_blocks", [1, 128, 129, 16_700, 20_000_000])
def test_fan_out_is_bounded_for_any_block_count(n_blocks):
    levels = counting._levels(n_blocks, key_bytes=6)
    assert len(levels) <= 4 and levels[0].fan <= counting.FAN_OUT
    assert n_blocks <= levels[0].n_buckets < 1.2 * n_blocks
