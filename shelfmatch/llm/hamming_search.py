"""Exact nearest neighbour search over binary codes by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into ``m`` segments, with one hash table per segment. Two codes at Hamming distance ``d``
differ by at most ``d // m`` bits in some segment. The search therefore increases the radius one table at a
time, and after step ``d`` it has found every code within distance ``d``. It stops as soon as ``d`` reaches
the ``k``-th smallest verified distance.

Each table is partitioned by the leading bits of its segment, the *prefix*. All tasks use the same radius in
each round. A query probes only the prefixes within that radius, and uses the ``k``-th smallest distance
verified so far across all tasks as an upper bound.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_length,
    conv,
    explode_outer,
    expr,
    isnan,
    lit,
    lpad,
    regexp_extract_all,
    rpad,
    size,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmatch.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from shelfmatch.operators.scaling import MAX_TASKS, broadcast_if_small, top_per_group
from shelfmatch.sources.scratch import materialize, measure, delete_staged, stage

log = logging.getLogger(__name__)

# Approximate number of codes indexed and queries processed per task.
CODES_PER_BLOCK = 500_000
QUERIES_PER_BLOCK = 200_000
# Approximate number of buckets probed, or codes verified, per batch of queries.
PAIRS_PER_BATCH = 500_000

_QUERY = ["query_id", "query_code"]
_TILE = ["part", "tile"]
_HIT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query_code": pa.binary(),
        "neighbour_id": pa.int64(),
        "distance": pa.int32(),
    }
)
_PROBE_RESULT_SCHEMA = _HIT_SCHEMA.append(pa.field("n_verified", pa.int64()))


def binarize_vector(vector: Column | str) -> Column:
    """Encode a vector as one bit per component, set if the component is positive. Null or empty vectors give null."""
    bits = transform(
        vector, lambda value: when((value > 0) & ~isnan(value), "1").otherwise("0")
    )
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    hex_digits = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return when(size(vector) > 0, unhex(array_join(hex_digits, "")))


class SegmentLayout(NamedTuple):
    """Segment layout for codes of one length. The partition key ``part`` is the table index followed by the prefix bits."""

    n_bits: int
    n_tables: int
    prefix_bits: int

    @classmethod
    def for_codes(cls, n_codes: int, n_bits: int) -> SegmentLayout:
        """Choose a layout with about one bucket per code and, on average, at most ``CODES_PER_BLOCK`` codes per partition."""
        n_tables = math.ceil(n_bits / n_codes.bit_length())
        return cls(
            n_bits,
            n_tables,
            min(((n_codes - 1) // CODES_PER_BLOCK).bit_length(), n_bits // n_tables),
        )

    def bits(self, table_index: int) -> tuple[range, range]:
        """Return the bit positions of a segment's prefix and suffix."""
        positions = range(
            table_index * self.n_bits // self.n_tables,
            (table_index + 1) * self.n_bits // self.n_tables,
        )
        return positions[: self.prefix_bits], positions[self.prefix_bits :]

    def parts_near(self, radius: int) -> Column:
        """Explode ``code`` into the partition keys, across all tables, whose prefix is within ``radius`` bits of its own."""

        def compute_partition_keys(codes: pa.Array) -> pa.Array:
            matrix = _to_byte_matrix(codes, self.n_bits)
            exact_keys = [
                i << self.prefix_bits | _extract_bit_values(matrix, self.bits(i)[0])
                for i in range(self.n_tables)
            ]
            flip_masks = np.concatenate(
                [_get_flip_masks(self.prefix_bits, n) for n in range(radius + 1)]
            )
            nearby_keys = np.column_stack(exact_keys)[:, :, None] ^ flip_masks
            return to_list_array(
                nearby_keys.ravel(),
                np.arange(len(codes) + 1) * self.n_tables * len(flip_masks),
            )

        return explode_outer(
            arrow_udf(compute_partition_keys, "array<long>")("code")
        ).alias("part")


def find_nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(query_id, rank, neighbour_id, distance)`` for the ``k`` codes nearest to each query.

    Both inputs have an integer ``id`` and a binary ``code``; other columns are ignored. Ties are broken by
    smallest id. A query that also appears in ``codes`` matches itself. Only codes of the same length are
    compared, so a query may get fewer than ``k`` rows. Rows with a null id or a null or empty code are
    dropped, identical rows are deduplicated, and an id with several codes counts once per code. If either
    input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Among rows with the same code, only the k smallest ids can appear in a result.
    codes = materialize(
        top_per_group(_clean_codes(codes), "code", "id", k).drop("rank")
    )
    results = [
        codes.sparkSession.createDataFrame(
            [], "query_id long, rank int, neighbour_id long, distance int"
        )
    ]
    for n_bits, n_codes in codes.groupBy(bit_length("code")).count().collect():
        index_df, query_df = (
            df.where(bit_length("code") == n_bits)
            for df in (codes, _clean_codes(queries))
        )
        neighbours = _search(
            index_df,
            query_df,
            SegmentLayout.for_codes(n_codes, n_bits),
            min(k, n_codes),
        )
        results.append(neighbours.select(*results[0].columns))
    return reduce(DataFrame.union, results)


def _clean_codes(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("bigint(id) AS id", "code")
        .where("id IS NOT NULL AND length(code) > 0")
        .distinct()
    )


def _search(
    codes: DataFrame, queries: DataFrame, layout: SegmentLayout, k: int
) -> DataFrame:
    """Return each query's ranked neighbours. Requires at least ``k`` codes, all of the same length."""
    index_entries, _ = stage(
        codes.select(
            "id", "code", lit(None).cast("int").alias("bound"), layout.parts_near(0)
        )
    )
    # Initialize each query's top k with sentinel rows whose distance exceeds any real distance.
    top_k, _ = stage(
        queries.selectExpr(
            "id AS query_id", "code AS query_code", f"explode(sequence(1, {k})) AS rank"
        ).selectExpr(
            *_QUERY,
            "bigint(rank) AS neighbour_id",
            f"{layout.n_bits + 1} AS distance",
            "rank",
        )
    )
    for radius in count():
        first_step = radius * layout.n_tables
        probes = (
            top_k.where(f"rank = {k} AND distance >= {first_step}")
            .selectExpr("query_id AS id", "query_code AS code", "distance AS bound")
            .select("*", layout.parts_near(radius))
            .where(f"{first_step} + shiftright(part, {layout.prefix_bits}) <= bound")
        )
        hits = _probe_at_radius(
            index_entries.union(materialize(probes)), layout, radius, k
        )
        merged, stats = stage(
            top_per_group(
                top_k.drop("rank").union(hits).distinct(),
                ", ".join(_QUERY),
                "distance, neighbour_id",
                k,
            ),
            farthest="max(distance)",
        )
        delete_staged(top_k)
        top_k = merged
        if stats["farthest"] < first_step + layout.n_tables:
            delete_staged(index_entries)
            return top_k


def _probe_at_radius(
    df: DataFrame, layout: SegmentLayout, radius: int, k: int
) -> DataFrame:
    """Return the hits at one radius for the queries (rows with a ``bound``). Skewed partitions are split into a tile grid."""
    grids, grid_stats = measure(
        df.groupBy("part")
        .agg(
            expr(f"ceil(count_if(bound IS NULL) / {CODES_PER_BLOCK}) AS height"),
            expr(f"ceil(count(bound) / {QUERIES_PER_BLOCK}) AS width"),
        )
        .where("height > 0 AND width > 0"),
        n_tiles="sum(height * width)",
    )
    grid_row = "pmod(xxhash64(id, code), height)"
    grid_col = "pmod(xxhash64(id, code), width)"
    results, probe_stats = measure(
        df.join(broadcast_if_small(grids, 48 * grid_stats["n_rows"]), "part")
        .selectExpr(
            "*", "explode(sequence(0, if(bound IS NULL, width, height) - 1)) AS other"
        )
        .selectExpr(
            *df.columns,
            f"if(bound IS NULL, {grid_row} * width + other, other * width + {grid_col}) AS tile",
        )
        .repartition(
            min(
                max(
                    grid_stats["n_tiles"],
                    df.sparkSession.sparkContext.defaultParallelism,
                ),
                MAX_TASKS,
            ),
            *_TILE,
        )
        .groupBy(*_TILE)
        .applyInArrow(
            lambda tile: _probe_tile(tile, layout, radius, k),
            from_arrow_schema(_PROBE_RESULT_SCHEMA),
        ),
        n_verified="sum(n_verified)",
    )
    log.info("verified %d codes at radius %d", probe_stats["n_verified"], radius)
    return results.where("n_verified IS NULL").drop("n_verified")


def _probe_tile(tile: pa.Table, layout: SegmentLayout, radius: int, k: int) -> pa.Table:
    """Return each query's top hits within its bound, plus one metrics row with the number of codes verified."""
    codes = tile.filter(pc.field("bound").is_null()).sort_by("id")
    queries = tile.filter(pc.field("bound").is_valid())
    table_index, prefix = divmod(tile["part"][0].as_py(), 2**layout.prefix_bits)
    prefix_positions, suffix_positions = layout.bits(table_index)
    table = SegmentTable(
        _to_byte_matrix(codes["code"], layout.n_bits), suffix_positions
    )
    query_codes = _to_byte_matrix(queries["code"], layout.n_bits)
    bounds = queries["bound"].to_numpy()
    prefix_distances = np.bitwise_count(
        _extract_bit_values(query_codes, prefix_positions) ^ prefix
    )
    results = []
    for prefix_distance in np.unique(prefix_distances).tolist():
        group = np.flatnonzero(prefix_distances == prefix_distance)
        for query_indices, code_indices, distances in table.probe(
            query_codes[group], radius - prefix_distance, bounds[group], k
        ):
            columns = [
                queries["id"].take(group[query_indices]),
                queries["code"].take(group[query_indices]),
                codes["id"].take(code_indices),
            ]
            results.append(pa.table([*columns, distances], _HIT_SCHEMA))
    results += [pa.table({"n_verified": [table.n_verified]})]
    return pa.concat_tables(
        [_PROBE_RESULT_SCHEMA.empty_table(), *results], promote_options="default"
    ).combine_chunks()


class SegmentTable:
    """A hash table that buckets the rows of a byte matrix by their values at the given bit positions."""

    def __init__(self, codes: np.ndarray, bits: range):
        bucket_keys = _extract_bit_values(codes, bits)
        self._bits = bits
        self._rows = np.argsort(bucket_keys)
        self._offsets = lengths_to_offsets(
            np.bincount(bucket_keys, minlength=2 ** len(bits))
        )
        self._words = _to_uint64_words(codes)[self._rows]
        self.n_verified = 0

    def probe(
        self, queries: np.ndarray, radius: int, bounds: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(query, row, distance)`` arrays for rows whose bucket key differs from a query's in exactly ``radius`` bits.

        Each query gets the ``k`` nearest rows within its bound. Ties are broken by row index.
        """
        flip_masks = _get_flip_masks(len(self._bits), radius)
        query_keys = _extract_bit_values(queries, self._bits)
        query_words = _to_uint64_words(queries)
        for probe_batch in _split_into_batches(np.full(len(queries), len(flip_masks))):
            buckets = query_keys[probe_batch, None] ^ flip_masks
            starts = self._offsets[buckets]
            sizes = self._offsets[buckets + 1] - starts
            n_candidates = sizes.sum(1)
            for verify_batch in _split_into_batches(
                n_candidates * query_words.shape[1]
            ):
                query_indices = np.repeat(
                    probe_batch[verify_batch], n_candidates[verify_batch]
                )
                slots = concat_ranges(
                    starts[verify_batch].ravel(), sizes[verify_batch].ravel()
                )
                distances = np.bitwise_count(
                    query_words[query_indices] ^ self._words[slots]
                ).sum(1, dtype=np.int32)
                self.n_verified += len(slots)
                hits = np.flatnonzero(distances <= bounds[query_indices])
                hits = hits[
                    np.lexsort(
                        (self._rows[slots[hits]], distances[hits], query_indices[hits])
                    )
                ]
                hits = hits[
                    np.arange(len(hits))
                    - np.searchsorted(query_indices[hits], query_indices[hits])
                    < k
                ]
                yield query_indices[hits], self._rows[slots[hits]], distances[hits]


def _split_into_batches(costs: np.ndarray) -> list[np.ndarray]:
    return np.split(
        np.arange(len(costs)),
        np.flatnonzero(np.diff(np.cumsum(costs) // PAIRS_PER_BATCH)) + 1,
    )


def _get_flip_masks(n_bits: int, n_flips: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(2**n_bits)) == n_flips)


def _extract_bit_values(codes: np.ndarray, bits: range) -> np.ndarray:
    values = np.zeros(len(codes), np.int64)
    for position in bits:
        values = values << 1 | codes[:, position // 8] >> position % 8 & 1
    return values


def _to_byte_matrix(codes: pa.Array | pa.ChunkedArray, n_bits: int) -> np.ndarray:
    return flatten_bytes(codes)[0].reshape(-1, n_bits // 8)


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)
