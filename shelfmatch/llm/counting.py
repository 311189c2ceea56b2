"""Count n-grams across a corpus and return the totals to the texts that contain them.

A corpus has too many n-grams to broadcast, and shuffling one row per n-gram would move many times the size
of the texts. Instead, texts are hash-partitioned into blocks of bounded size. Each block pre-aggregates its
n-gram counts and sends them as packed requests to buckets, each of which owns a hash range. A bucket sums
the counts and responds with only the totals, in request order.

If every block wrote to every bucket, the message count would grow quadratically with the corpus. Messages are
therefore routed through relays, each of which merges counts from a subset of senders for one hash range and later
routes the totals back. No sender writes to more than ``FAN_OUT`` receivers, which requires one relay level for up
to ``FAN_OUT ** 2`` blocks and one more for each additional factor of ``FAN_OUT``. Every relay and bucket receives
about as many keys as one block contains, regardless of n-gram skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, lit, xxhash64

from shelfmatch.llm.words import ROW_BYTES
from shelfmatch.operators.scaling import MAX_TASKS, materialize_lookup, repeat_rows
from shelfmatch.sources.scratch import measure

# A task needs roughly 30x the block size in memory and processes several blocks sequentially.
BLOCK_BYTES = 5 * 2**20
BLOCKS_PER_TASK = 8
# Maximum number of messages sent by one block or relay.
FAN_OUT = 128
# Approximate minimum number of senders per relay, so that a hot key is forwarded once for all of them.
MIN_FANOUT = 16

_MESSAGE_SCHEMA = "sender int, receiver int, payload binary"


def group_round_robin(df: DataFrame, group_col: str, n_tasks: int) -> GroupedData:
    """Group by an int column, assigning groups to tasks round-robin so that they are evenly distributed."""
    return df.repartitionById(min(n_tasks, MAX_TASKS), col(group_col)).groupBy(
        group_col
    )


class TextBlocks:
    """Rows with a ``text`` column, partitioned into blocks. All passes within a query reuse the same shuffle.

    Blocks are assigned by hashing the entire row, so task retries are deterministic and identical texts
    with different IDs are distributed like any others. Heavily duplicated rows are salted to avoid
    skew.
    """

    def __init__(self, df: DataFrame, block_bytes: int = BLOCK_BYTES):
        df = df.withColumn("place", xxhash64(*df.columns))
        n_bytes = expr(
            f"sum(coalesce(octet_length(text), 0) + {ROW_BYTES}L) AS n_bytes"
        )
        is_skewed = f"n_repeats > 1 AND n_bytes > {block_bytes // 2}"
        hash_stats_df, metrics = measure(
            df.groupBy("place").agg(n_bytes, expr("count(*) AS n_repeats")),
            n_bytes="sum(n_bytes)",
            most_repeats=f"max(if({is_skewed}, n_repeats, 0))",
        )
        if metrics["most_repeats"]:
            df = _salt_duplicate_rows(
                df,
                materialize_lookup(hash_stats_df.filter(is_skewed).select("place")),
                metrics["most_repeats"],
            )
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        self._n = max(math.ceil(metrics["n_bytes"] / block_bytes), n_cores)
        self._n_tasks = n_cores * math.ceil(self._n / n_cores / BLOCKS_PER_TASK)
        blocks_df = df.selectExpr(
            "* EXCEPT (place)", f"int(pmod(place, {self._n})) AS block"
        )
        self._blocks = group_round_robin(blocks_df, "block", self._n_tasks)

    def map(
        self, func: Callable[..., pa.Table], schema: str, *count_dfs: DataFrame
    ) -> DataFrame:
        """Apply ``func(block, *totals)`` to each block, passing that block's totals from each ``count`` result.

        Each set of totals is a flat array with one row of counts per key in the block, in key order.
        """
        if not count_dfs:
            return self._blocks.applyInArrow(lambda block: func(block), schema)
        sources = range(len(count_dfs))

        def apply_with_totals(block, responses):
            responses_by_source = (
                responses.filter(pc.field("source") == source) for source in sources
            )
            return func(
                block,
                *(
                    _deserialize_messages(messages)[0].T.ravel()
                    for messages in responses_by_source
                ),
            )

        responses_df = reduce(
            DataFrame.union,
            (df.withColumn("source", lit(i)) for i, df in enumerate(count_dfs)),
        )
        return self._blocks.cogroup(self._deliver(responses_df)).applyInArrow(
            apply_with_totals, schema
        )

    def count(
        self,
        count_block: Callable[..., tuple[np.ndarray, np.ndarray]],
        *count_dfs: DataFrame,
        key_bytes: int,
        mark_first: bool = False,
    ) -> DataFrame:
        """Sum counts by key across all blocks, for use in ``map`` or another ``count``.

        ``count_block`` is called like ``func`` in ``map``. It returns the block's distinct 64-bit hashes in
        ascending order and a matrix with one row of counts per hash. Within a bucket, which receives about as
        many keys as one block contains, keys are distinguished by their next ``key_bytes`` bytes. ``mark_first``
        adds a column that is 1 in exactly one of the blocks containing each key.
        """
        first_level, *relay_levels = _levels(self._n, key_bytes)

        def build_requests(block, *totals):
            keys, counts = count_block(block, *totals)
            return first_level.ask(
                block["block"][0].as_py(), keys >> first_level.unused_bits, counts.T
            )

        def resolve_requests(
            grouped_requests: GroupedData, levels: list[_RoutingLevel]
        ) -> DataFrame:
            if not levels:
                return grouped_requests.applyInArrow(
                    lambda requests: _build_responses(requests, None, mark_first),
                    _MESSAGE_SCHEMA,
                )
            forwarded_df = grouped_requests.applyInArrow(
                lambda requests: levels[0].pass_on(requests), _MESSAGE_SCHEMA
            )
            cogrouped = grouped_requests.cogroup(
                self._deliver(resolve_requests(self._deliver(forwarded_df), levels[1:]))
            )
            return cogrouped.applyInArrow(
                lambda requests, responses: _build_responses(
                    requests, responses, mark_first
                ),
                _MESSAGE_SCHEMA,
            )

        return resolve_requests(
            self._deliver(self.map(build_requests, _MESSAGE_SCHEMA, *count_dfs)),
            relay_levels,
        )

    def _deliver(self, messages_df: DataFrame) -> GroupedData:
        return group_round_robin(messages_df, "receiver", self._n_tasks)


def _salt_duplicate_rows(
    df: DataFrame, skewed_keys_df: DataFrame, most_repeats: int
) -> DataFrame:
    """Salt the ``place`` hash of heavily duplicated rows so that their copies are spread across blocks."""
    duplicate_counts_df = (
        df.join(skewed_keys_df, "place", "left_semi").groupBy(*df.columns).count()
    )
    salted_df = repeat_rows(
        duplicate_counts_df, "count", "repeat", most_repeats
    ).withColumn("place", xxhash64("place", "repeat"))
    return df.join(skewed_keys_df, "place", "left_anti").unionByName(
        salted_df.select(*df.columns)
    )


class _RoutingLevel(NamedTuple):
    """One routing hop. Replaces the sender ID's digit at place value ``place`` with that digit of the key's bucket ID."""

    fan: int
    place: int
    n_buckets: int
    unused_bits: int

    def ask(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build request messages from ascending ``keys`` and their ``counts`` columns."""
        buckets = ((keys << self.unused_bits >> 32) * self.n_buckets >> 32).view(
            np.int64
        )
        place_value = self.place
        digits = np.arange(self.fan + 1)
        offsets = np.searchsorted(
            buckets, sender - sender % (place_value * self.fan) + digits * place_value
        )
        receivers = (
            sender + (digits[:-1] - sender // place_value % self.fan) * place_value
        )
        return _serialize_messages(
            sender,
            receivers,
            offsets,
            {"key": keys.view(np.int64), **_to_numbered_columns(counts)},
        )

    def pass_on(self, requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(requests)
        return self.ask(requests["receiver"][0].as_py(), merged.keys, merged.sums())


def _levels(n_blocks: int, key_bytes: int) -> list[_RoutingLevel]:
    """Plan the routing levels for about one bucket per block, omitting no-op relay levels with a single receiver."""
    n_levels = next(n for n in count(2) if FAN_OUT**n >= n_blocks)
    base_fanout = next(
        n for n in count(min(MIN_FANOUT, FAN_OUT)) if n**n_levels >= n_blocks
    )
    relay_fanouts = [
        *[base_fanout] * (n_levels - 2),
        math.ceil(n_blocks / base_fanout ** (n_levels - 1)),
    ]
    fanouts = [
        math.ceil(n_blocks / math.prod(relay_fanouts)),
        *(fanout for fanout in relay_fanouts if fanout > 1),
    ]
    unused_bits = max(64 - 8 * key_bytes - n_blocks.bit_length(), 0)
    return [
        _RoutingLevel(
            fanout, math.prod(fanouts[i + 1 :]), math.prod(fanouts), unused_bits
        )
        for i, fanout in enumerate(fanouts)
    ]


class _MergedRequests:
    """The requests received by one relay or bucket, merged into distinct ``keys``."""

    def __init__(self, requests: pa.Table):
        columns, self.senders, self.offsets = _deserialize_messages(requests)
        keys = columns[0].view(np.uint64)
        self._counts = columns[1:]
        self.order = np.argsort(keys, kind="stable")
        keys = keys[self.order]
        self.is_first = np.append(True, keys[1:] != keys[:-1])
        self.keys = keys[self.is_first]

    def sums(self) -> np.ndarray:
        running_totals = np.cumsum(self._counts.take(self.order, axis=1), axis=1)
        return np.diff(
            running_totals.compress(np.roll(self.is_first, -1), axis=1), prepend=0
        )


def _build_responses(
    requests: pa.Table, responses: pa.Table | None, mark_first: bool
) -> pa.Table:
    """Return the totals for each sender's keys. Buckets compute them; relays read them from the next level's ``responses``."""
    merged = _MergedRequests(requests)
    if responses is None:
        totals = np.pad(
            merged.sums(), [(0, int(mark_first)), (0, 0)], constant_values=1
        )
    else:
        totals = _deserialize_messages(responses)[0]
    key_indices = np.empty(len(merged.order), np.int64)
    key_indices[merged.order] = np.cumsum(merged.is_first) - 1
    totals = totals.take(key_indices, axis=1)
    if mark_first:
        totals[-1, merged.order[~merged.is_first]] = 0
    return _serialize_messages(
        requests["receiver"][0].as_py(),
        merged.senders,
        merged.offsets,
        _to_numbered_columns(totals),
    )


def _to_numbered_columns(columns: np.ndarray) -> dict[str, np.ndarray]:
    return {
        str(i): np.ascontiguousarray(column, np.int64)
        for i, column in enumerate(columns)
    }


def _serialize_messages(
    sender: int,
    receivers: np.ndarray,
    offsets: np.ndarray,
    columns: dict[str, np.ndarray],
) -> pa.Table:
    """Serialize one message for each receiver that has rows.

    Payloads are Parquet, so sorted keys are delta-encoded and counts compress to only their significant bytes.
    """
    table = pa.table(columns)
    count_cols = [name for name in columns if name != "key"]

    def encode_payload(start: int, end: int) -> bytes:
        sink = pa.BufferOutputStream()
        pq.write_table(
            table[start:end],
            sink,
            column_encoding={"key": "DELTA_BINARY_PACKED"}
            | dict.fromkeys(count_cols, "BYTE_STREAM_SPLIT"),
            use_dictionary=False,
            compression=dict.fromkeys(count_cols, "zstd"),
            write_statistics=False,
            store_schema=False,
        )
        return sink.getvalue().to_pybytes()

    receivers = receivers[np.diff(offsets) > 0].astype(np.int32)
    payloads = pa.array(
        [encode_payload(start, end) for start, end in pairwise(offsets) if start < end],
        pa.binary(),
    )
    return pa.table(
        {
            "sender": np.full_like(receivers, sender),
            "receiver": receivers,
            "payload": payloads,
        }
    )


def _deserialize_messages(
    messages: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the payload columns concatenated in sender order, the sender IDs, and each sender's row offset."""
    messages = messages.sort_by("sender")
    tables = [
        pq.ParquetFile(payload.as_buffer()).read(use_threads=False)
        for payload in messages["payload"]
    ]
    columns = (
        [column.to_numpy() for column in pa.concat_tables(tables).columns]
        if tables
        else []
    )
    return (
        np.array(columns, np.int64),
        messages["sender"].to_numpy(),
        np.cumsum([0, *map(len, tables)]),
    )
