"""Partition a similarity self-join of sorted sets into tasks of bounded size.

Similar sets are grouped into *blocks*. Two blocks that share a prefix shingle form a *tile*, so every
candidate pair belongs to exactly one tile. Each tile is joined using a prefix tree. Instead of emitting all
matching pairs (links), it emits each set's link count and one edge that preserves connectivity.

Counting all links in a group requires a tile for every pair of its blocks. Computing connected components
needs fewer, because sets that are already connected do not have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmatch.llm.arrays import flatten_bytes
from shelfmatch.llm.prefix_tree import SortedSets, match_similar_sets
from shelfmatch.operators.graph import connected_components
from shelfmatch.operators.scaling import materialize_lookup, balanced_join, tasks_for
from shelfmatch.sources.scratch import stage

# Approximate upper limits on the number of sets and shingles per block.
BLOCK_SETS = 1024
SHINGLES_PER_BLOCK = 1_000_000
# When counting links, a group is split into at most this many blocks purely to increase parallelism.
SHARED_BLOCKS = 17
# When computing components, the number of blocks probed grows by this factor each round.
WIDENING = 4

_LINK_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "root_id": pa.int64(), "n_links": pa.int64()}
)


def link_sets(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``(set_id, root_id, n_links)`` per set and tile with a match at Jaccard similarity >= ``ratio``.

    Each input row has ``set_id``, ``n_copies`` and ``n_shingles``. ``shared`` packs, in ascending order, the
    ``n_shared`` shingles that also occur in other sets. ``prefix`` lists the shingles used for prefix filtering:
    the prefixes of two similar sets must overlap.
    """
    blocked_sets = _blocks(_assign_anchors(sets, ratio), SHARED_BLOCKS)
    return _find_all_links(sets, blocked_sets, ratio)


def connect_sets(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return links with the same schema and connected components as ``link_sets``, but inexact ``n_links``.

    A set is *settled* once its component exceeds the block size. In each round, the unsettled blocks of a large
    group probe a few more blocks of that group, which quickly settles most near-duplicates with linear work.
    A final pass compares all remaining candidates, skipping pairs of blocks in the same component.
    """
    blocked_sets = _blocks(_assign_anchors(sets, ratio), WIDENING)
    link_dfs = []
    fanout = 1
    while (trial_assignments := _plan_trial_tiles(blocked_sets, fanout)) is not None:
        link_dfs.append(stage(_find_links_in_tiles(sets, trial_assignments, ratio))[0])
        components, _ = stage(find_set_components(reduce(DataFrame.union, link_dfs)))
        large_components = (
            components.groupBy("component").count().where(f"count > {BLOCK_SETS}")
        )
        settled_sets = materialize_lookup(
            components.join(
                materialize_lookup(large_components), "component", "left_semi"
            )
        )
        blocked_sets = _blocks(
            blocked_sets.drop("component", "block").join(settled_sets, "set_id", "left")
        )
        fanout *= WIDENING
    if not link_dfs:
        return _find_all_links(sets, blocked_sets, ratio)
    assignments = _assign_diagonal_tiles(blocked_sets.where("component IS NULL")).union(
        _assign_cross_block_tiles(
            blocked_sets, _find_unconnected_neighbours(blocked_sets)
        )
    )
    return reduce(
        DataFrame.union, link_dfs, _find_links_in_tiles(sets, assignments, ratio)
    )


def find_set_components(links: DataFrame) -> DataFrame:
    """Return ``(set_id, component)`` for each set with at least one link."""
    edges = links.where("set_id != root_id").selectExpr("set_id AS a", "root_id AS b")
    return connected_components(edges).toDF("set_id", "component")


def _assign_anchors(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the sets that pass prefix filtering, with an ``anchor`` blocking key that similar sets usually share.

    Applies a positional filter: the overlap of two sets is bounded by the suffix of each that starts at their
    first common shingle. A shingle is dropped from a prefix if that suffix is too short to match even the smallest
    set containing it. A set's ``leader`` is the minimum set id over its remaining shingles, and its ``anchor`` is
    the leader's leader, falling back to the leader itself.
    """
    postings = sets.selectExpr(
        "set_id", "n_shingles", "n_shared", "posexplode(prefix) AS (place, shingle)"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("set_id").alias("least"),
        F.min("n_shingles").alias("least_size"),
        count("*").alias("n_sets"),
    )
    suffix_length = col("n_shared") - col("place")
    combined_size = col("n_shingles") + col("least_size")
    candidate_sets, _ = stage(
        postings.join(
            materialize_lookup(shingle_stats.where("n_sets > 1").drop("n_sets")),
            "shingle",
        )
        .where(
            suffix_length * (ratio.numerator + ratio.denominator)
            >= combined_size * ratio.numerator
        )
        .groupBy("set_id", "n_shared")
        .agg(F.min("least").alias("leader"), collect_list("shingle").alias("prefix"))
    )
    anchors = materialize_lookup(
        candidate_sets.selectExpr("leader AS anchor", "set_id AS leader")
    )
    return candidate_sets.join(anchors, "leader", "left").selectExpr(
        "set_id",
        "n_shared",
        "prefix",
        "coalesce(anchor, leader) AS anchor",
        "bigint(NULL) AS component",
    )


def _blocks(anchored_sets: DataFrame, max_parallel_blocks: int = 1) -> DataFrame:
    """Add a ``block`` column that subdivides each group of sets with the same ``anchor`` and ``component``.

    Any partitioning yields the same links, but co-locating similar sets minimizes the number of tiles. A set is
    replicated to one tile per block, so a group exceeds ``max_parallel_blocks`` only when its blocks are full.
    """
    block_counts_sql = f"least(sqrt(count(*)) / 3, {max_parallel_blocks}), count(*) / {BLOCK_SETS}, sum(n_shared) / {SHINGLES_PER_BLOCK}"
    keyed_sets = anchored_sets.selectExpr("*", "xxhash64(anchor, component) AS kin")
    blocks_per_group = keyed_sets.groupBy("kin").agg(
        expr(f"ceil(greatest({block_counts_sql})) AS n_blocks")
    )
    block_expr = "xxhash64(kin, pmod(xxhash64(set_id), n_blocks)) AS block"
    return stage(
        keyed_sets.join(materialize_lookup(blocks_per_group), "kin").selectExpr(
            *anchored_sets.columns, block_expr
        )
    )[0]


def _plan_trial_tiles(blocked_sets: DataFrame, fanout: int) -> DataFrame | None:
    """Return tile assignments pairing each unsettled block with itself and the next ``fanout`` in its anchor's ring.

    A group is skipped once comparing all its blocks would cost little more. Returns None if all groups are skipped.
    """
    anchor_window = "OVER (PARTITION BY anchor)"
    ring, stats = stage(
        blocked_sets.select("anchor", "component", "block")
        .distinct()
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY anchor ORDER BY xxhash64(block, {fanout})) - 1 AS seat",
            f"count(*) {anchor_window} AS n_blocks",
            f"count_if(component IS NULL) {anchor_window} AS n_unsettled",
        )
        .where(f"n_blocks > {WIDENING * fanout} AND n_unsettled > 1")
    )
    if not stats["n_rows"]:
        return None
    tiles = (
        ring.where("component IS NULL")
        .selectExpr(
            "anchor",
            "block",
            f"explode(sequence(seat, seat + {fanout})) AS tried",
            "n_blocks",
        )
        .selectExpr("anchor", "block", "tried % n_blocks AS seat")
        .join(
            ring.selectExpr("anchor", "seat", "block AS other").hint("merge"),
            ["anchor", "seat"],
        )
        .selectExpr("stack(2, block, other, other, block) AS (block, other)")
        .distinct()
    )
    return blocked_sets.join(materialize_lookup(tiles), "block").select(
        "set_id", "n_shared", "block", "other"
    )


def _find_all_links(
    sets: DataFrame, blocked_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    postings, _ = stage(
        blocked_sets.selectExpr("explode(prefix) AS shingle", "block").distinct()
    )
    neighbours = balanced_join(
        postings, postings.toDF("shingle", "other"), ["shingle"]
    ).where("block != other")
    return _find_links_in_tiles(
        sets,
        _assign_diagonal_tiles(blocked_sets).union(
            _assign_cross_block_tiles(blocked_sets, neighbours)
        ),
        ratio,
    )


def _find_unconnected_neighbours(blocked_sets: DataFrame) -> DataFrame:
    """Return each prefix ``shingle`` shared by a ``block`` and an ``other`` block not settled in the same component.

    ``family`` is the component of a settled block, or else the block itself. Joining against distinct families
    first avoids generating the block pairs within a component.
    """
    exploded = blocked_sets.selectExpr(
        "explode(prefix) AS shingle", "coalesce(component, block) AS family", "block"
    )
    postings, _ = stage(exploded.distinct())
    other_postings = postings.toDF("shingle", "other_family", "other")
    family_postings, _ = stage(other_postings.drop("other").distinct())
    cross_family_pairs, _ = stage(
        balanced_join(postings, family_postings, ["shingle"]).where(
            "family != other_family"
        )
    )
    return balanced_join(
        cross_family_pairs, other_postings, ["shingle", "other_family"]
    )


def _assign_diagonal_tiles(blocked_sets: DataFrame) -> DataFrame:
    return blocked_sets.selectExpr("set_id", "n_shared", "block", "block AS other")


def _assign_cross_block_tiles(
    blocked_sets: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return one row per set and neighbouring block (``other``) that contains one of the set's prefix shingles."""
    # The collected list is bounded by the block size.
    common_shingles = materialize_lookup(
        neighbours.groupBy("block", "other").agg(
            collect_list("shingle").alias("border")
        )
    )
    assignments = blocked_sets.join(common_shingles, "block").where(
        "arrays_overlap(prefix, border)"
    )
    return assignments.select("set_id", "n_shared", "block", "other")


def _find_links_in_tiles(
    sets: DataFrame, places: DataFrame, ratio: Fraction
) -> DataFrame:
    return _tiles(sets, places).mapInArrow(
        partial(_join_tiles, ratio=ratio), from_arrow_schema(_LINK_SCHEMA)
    )


def _tiles(sets: DataFrame, places: DataFrame) -> DataFrame:
    """Replicate each set to its ``(block, other)`` tile assignments in ``places``, partitioned and sorted by tile.

    Tile sizes are skewed, so range partitioning is used instead of hash partitioning to balance rows across tasks.
    """
    places, stats = stage(places, n_shingles="sum(n_shared)")
    return (
        sets.select("set_id", "n_copies", "n_shingles", "shared")
        .join(materialize_lookup(places.drop("n_shared")), "set_id")
        .selectExpr(
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "* EXCEPT (other)",
        )
        .repartitionByRange(
            tasks_for(sets.sparkSession, stats["n_shingles"]), "low", "high"
        )
        .sortWithinPartitions("low", "high", "block")
    )


def _join_tiles(
    batches: Iterable[pa.RecordBatch], ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    for tile in _iter_complete_tiles(batches):
        blocks = tile["block"].to_numpy()
        n_build_rows = np.count_nonzero(blocks == blocks[0])
        sides = (
            (tile, tile)
            if n_build_rows == len(tile)
            else (tile[:n_build_rows], tile[n_build_rows:])
        )
        yield from _join_tile(*sides, ratio)


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile. The input batches must be sorted by tile."""
    buffer, current_key = [], None
    for batch in filter(len, batches):
        tile_keys = np.column_stack([batch["low"], batch["high"]])
        for start, end in pairwise(
            [
                0,
                *np.flatnonzero((tile_keys[1:] != tile_keys[:-1]).any(1)) + 1,
                len(batch),
            ]
        ):
            if buffer and tile_keys[start].tolist() != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_key = tile_keys[start].tolist()
    if buffer:
        yield pa.concat_batches(buffer)


def _join_tile(
    build_side: pa.RecordBatch, probe_side: pa.RecordBatch, ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    """Join two blocks, or self-join one, and yield each linked set's minimum reachable id and link count."""

    def get_column(side: pa.RecordBatch, name: str) -> np.ndarray:
        return side[name].to_numpy()

    def decode_sets(side: pa.RecordBatch) -> SortedSets:
        data, offsets = flatten_bytes(side["shared"])
        return SortedSets(
            np.split(data.view(np.int64), offsets[1:-1] // 8),
            get_column(side, "n_shingles"),
        )

    def to_link_batch(
        side: pa.RecordBatch, roots: np.ndarray, n_links: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [
                values[n_links > 0]
                for values in (get_column(side, "set_id"), roots, n_links)
            ],
            _LINK_SCHEMA,
        )

    adjacency = match_similar_sets(
        decode_sets(build_side), decode_sets(probe_side), ratio
    )
    if build_side is probe_side:
        np.fill_diagonal(adjacency, True)
    build_roots, probe_roots = _propagate_min_ids(
        adjacency, get_column(build_side, "set_id"), get_column(probe_side, "set_id")
    )
    if build_side is probe_side:
        np.fill_diagonal(adjacency, False)
    else:
        yield to_link_batch(
            probe_side, probe_roots, get_column(build_side, "n_copies") @ adjacency
        )
    yield to_link_batch(
        build_side, build_roots, adjacency @ get_column(probe_side, "n_copies")
    )


def _propagate_min_ids(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum row and column ids along the edges of an adjacency matrix until convergence."""
    while True:
        columns = np.minimum(
            columns, np.where(adjacency, rows[:, None], columns).min(0)
        )
        updated_rows = np.minimum(
            rows, np.where(adjacency, columns, rows[:, None]).min(1)
        )
        if np.array_equal(updated_rows, rows):
            return rows, columns
        rows = updated_rows
