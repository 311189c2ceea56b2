"""Shared helpers for conversation operators: turn ordering, turn digests and checksums of long sequences."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmatch.llm.arrays import flatten_bytes
from shelfmatch.operators import scaling
from shelfmatch.operators.scaling import materialize_lookup, add_group_row_number
from shelfmatch.sources.scratch import materialize

# Matches any character except ASCII whitespace, the only whitespace that Java regexes recognize by default.
NON_WHITESPACE_PATTERN = r"\S"


def clean_turns(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, turn, role, text, digest)``, dropping rows with a null ``conv_id``.

    A null role or text becomes an empty string. ``digest`` is the first 128 bits of the SHA-256 of role and text.
    """
    filled_df = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    return filled_df.selectExpr(
        "*",
        "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32)) AS digest",
    )


def get_conversation_ids(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return the distinct non-null ``conv_id`` values of ``turns`` and of ``conversations``, which may have no turns."""
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.selectExpr("bigint(conv_id)"))
    return ids.dropna().distinct()


def number_turns(
    turns: DataFrame, *columns: Column | str, from_end: bool = False
) -> DataFrame:
    """Return ``conv_id``, ``columns`` and the 1-based ``position`` of each cleaned turn in its conversation.

    Turns are ordered by ``turn`` (nulls first), then by role and text. Text is part of the sort key only where it
    is needed to break a tie between different rows with the same ``turn``. A conversation too large for one task
    is numbered across several tasks, even if it consists of duplicates of a single row.
    """
    turn_counts = turns.groupBy("conv_id", "turn").count()
    conv_stats = turn_counts.groupBy("conv_id").agg(
        F.sum("count").alias("n_turns"), F.max("count").alias("n_repeats")
    )
    max_turns, max_repeats = (
        n or 0 for n in conv_stats.selectExpr("max(n_turns)", "max(n_repeats)").first()
    )
    sort_keys = ["turn"]
    if max_repeats > 1:
        turns = _mark_ties(turns)
        sort_keys = [*sort_keys, "if(is_tied, role, NULL)", "if(is_tied, text, NULL)"]
    projected_df = turns.select(
        "conv_id", *columns, expr(f"struct({', '.join(sort_keys)}) AS order")
    )
    if max_repeats > scaling.GROUP_ROWS:
        # Range partitioning cannot split equal keys, so add row IDs. Materialize them to keep them stable on task retry.
        projected_df = materialize(
            projected_df.withColumn(
                "order", struct("order", monotonically_increasing_id())
            )
        )
    direction = desc if from_end else asc
    numbered_df = add_group_row_number(
        projected_df, "conv_id", [direction("order")], "position", max_turns
    )
    return numbered_df.drop("order").withColumn(
        "position", col("position").cast("long")
    )


def _mark_ties(turns: DataFrame) -> DataFrame:
    """Add ``is_tied``, which is true where a conversation has different rows with the same ``turn``."""
    # A struct join key is null-safe: structs with null fields compare equal, unlike bare nulls.
    keyed_df = turns.withColumn("slot", struct("conv_id", "turn"))
    content_hash = xxhash64("role", "text")
    tie_flags = keyed_df.groupBy("slot").agg(
        (F.min(content_hash) != F.max(content_hash)).alias("is_tied")
    )
    return keyed_df.join(materialize_lookup(tie_flags.where("is_tied")), "slot", "left")


def hash_ordered_groups(
    df: DataFrame, keys: Sequence[str], order: str, value: Column, separator: str
) -> DataFrame:
    """Return the hex ``sha256`` of each group's values, sorted by ``order`` and joined with ``separator``.

    The ``keys`` columns must be of type long. SHA-256 is inherently sequential, so each group is streamed
    through a single task, but it is never held in memory in full.
    """
    n_separator_bytes = len(separator.encode())
    schema = pa.schema({**dict.fromkeys(keys, pa.int64()), "sha256": pa.string()})

    def to_record_batch(hashers: list[tuple]) -> pa.RecordBatch:
        records = (
            dict(zip(schema.names, [*key, hasher.hexdigest()]))
            for key, hasher in hashers
        )
        return pa.RecordBatch.from_pylist(list(records), schema)

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers: list[tuple] = []
        for batch in filter(len, batches):
            group_keys = np.column_stack([batch[key].to_numpy() for key in keys])
            data, offsets = flatten_bytes(batch["value"])
            boundaries = np.flatnonzero((group_keys[1:] != group_keys[:-1]).any(1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                key, values = (
                    group_keys[start].tolist(),
                    data[offsets[start] : offsets[end]],
                )
                if hashers and hashers[-1][0] == key:
                    hashers[-1][1].update(values)
                else:
                    hashers.append((key, hashlib.sha256(values[n_separator_bytes:])))
            yield to_record_batch(hashers[:-1])
            del hashers[:-1]
        yield to_record_batch(hashers)

    values_df = df.select(
        *keys, col(order).alias("order"), concat(lit(separator), value).alias("value")
    )
    return (
        values_df.repartition(*keys)
        .sortWithinPartitions(*keys, "order")
        .mapInArrow(hash_partition, from_arrow_schema(schema))
    )
