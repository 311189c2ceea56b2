"""Test that results stay correct when tasks fail partway and are retried. All chat turns are synthetic."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from shelfmatch.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import group_conversations, create_df, sort_rows


def inject_task_failures(df):
    """Return the same rows, but make each task's first attempt emit half a batch in reverse order and then fail."""

    def fail_first_attempt(batches):
        for batch in batches:
            if not TaskContext.get().attemptNumber():
                yield batch[::-1][: len(batch) // 2]
                raise RuntimeError("made-up loss of a task")
            yield batch

    return df.repartition(2).mapInArrow(fail_first_attempt, df.schema)


def test_fingerprint_collisions_do_not_merge_distinct_chunks(spark):
    docs = inject_task_failures(
        create_df(spark, [(n, f"text {n % 20}") for n in range(60)])
    )
    result = find_exact_duplicates(docs, fingerprint_bits=2).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert sort_rows(result.collect()) == sort_rows(
        (n, 40 + n % 20, 3, n >= 40) for n in range(60)
    )
