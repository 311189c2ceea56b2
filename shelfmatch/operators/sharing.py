"""Count the record pairs that share a term exactly, without enumerating the pairs.

With terms ordered from rare to common, every such pair has one last shared term. The pairs whose last shared term
is ``t`` are all pairs of records containing ``t``, minus those that also share a later term. The first count is a
product of two counts. The second is the same problem on a smaller *cell*: the term sets containing ``t``, each
reduced to its suffix after ``t``. Splitting cells recursively is inclusion-exclusion over subsets of terms.

Each level leaves fewer pairs and identical suffixes are deduplicated, so the most frequent terms cost very little.
However, a split copies a set once per term, while comparing two sets directly takes only one bit per term. A cell
is therefore split only while that is cheaper, and the remainder is compared using bitmaps. Larger catalogs lead
to deeper splits and a smaller fraction of pairs being compared. A large cell is stored once, in blocks, so
comparing it needs no more scratch space than its sets occupy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmatch.operators.blocks import Blocks, map_block_pairs
from shelfmatch.operators.scaling import broadcast_if_small, tasks_for
from shelfmatch.operators.vectors import SIDES, VectorSet
from shelfmatch.sources.scratch import measure, delete_staged, stage

# A set is worth splitting if it would otherwise be compared with at least this many sets per term.
# A split writes the set once per term, whereas a comparison writes nothing.
PARTNERS_PER_TERM = 200_000
# Approximate limits on the number of sets and total terms per side of a tile.
TILE_SETS = 8_192
TILE_TERMS = 250_000
# Small cells are batched into packs of about this many sets.
SETS_PER_PACK = 2_048
# Maximum number of tiles a set is replicated to in a shuffle. Larger grids are stored in blocks.
MAX_COPIES = 2
# Maximum number of tile rows or columns whose sets are stored in one block.
TILES_PER_BLOCK = 16

# Number of bitmaps per batch, chosen so that they stay in the CPU cache while their unions are computed.
_CACHED_ROWS = 128
# A cell is keyed by the id of its parent cell and the term it was split on.
_PARENT_KEY = ["parent", "term"]


class LevelStats(NamedTuple):
    """Counts for all cells at one recursion depth.

    ``n_pairs`` counts record pairs and overcounts by the result of the next level. ``n_sets`` is the number of
    distinct sets in the cells, and ``n_compared`` is the number of set pairs compared using bitmaps.
    """

    n_pairs: int
    n_sets: int
    n_compared: int


class _InvertedIndex(NamedTuple):
    """Postings as parallel arrays of term codes and ascending set indices, plus the record count of each set."""

    codes: np.ndarray
    owners: np.ndarray
    weights: np.ndarray


def count_sharing_pairs(left: VectorSet, right: VectorSet) -> int:
    """Count the left-right record pairs that share a term. Duplicate records add no work."""
    return sum(
        (-1) ** depth * level.n_pairs for depth, level in enumerate(levels(left, right))
    )


def levels(left: VectorSet, right: VectorSet) -> Iterator[LevelStats]:
    """Yield each level of the inclusion-exclusion sum, starting from one cell that contains both catalogs."""
    left_rows, right_rows = (
        vector_set.distinct.selectExpr(
            "0L AS parent", "0L AS term", f"'{side}' AS side", "terms", "copies AS n"
        )
        for side, vector_set in zip(SIDES, (left, right))
    )
    rows = left_rows.union(right_rows).filter("size(terms) > 0")
    previous_staged = []
    while True:
        sets, stats = stage(
            rows.groupBy(*_PARENT_KEY, "side", "terms").agg(expr("sum(n) AS n"))
        )
        delete_staged(*previous_staged)
        flagged_sets, n_split_pairs = _mark_splits(sets)
        n_unsplit_pairs, n_compared = _count_unsplit_pairs(flagged_sets)
        yield LevelStats(n_split_pairs + n_unsplit_pairs, stats["n_rows"], n_compared)
        if not n_split_pairs:
            delete_staged(sets)
            return
        rows = _explode_suffixes(flagged_sets.filter("is_split"))
        previous_staged = [sets]


def _explode_suffixes(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per term except the last, with the suffix that follows that term."""
    return (
        sets.selectExpr("*", "posexplode(terms) AS (i, term)")
        .filter("i + 1 < size(terms)")
        .selectExpr(
            "cell AS parent",
            "term",
            "side",
            "slice(terms, i + 2, size(terms)) AS terms",
            "n",
        )
    )


def _aggregate_by_side(rows: DataFrame, keys: list[str], **values: str) -> DataFrame:
    """Compute row counts ``<side>_sets`` and sums ``<side>_<value>`` for each key present on both sides."""
    sums = (
        expr(f"sum(if(side = '{side}', {value}, 0)) AS {side}_{name}")
        for side in SIDES
        for name, value in {"sets": "1", **values}.items()
    )
    return rows.groupBy(*keys).agg(*sums).filter("left_sets > 0 AND right_sets > 0")


def _mark_splits(sets: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(cell, side, terms, n, is_split)`` and the record pair count of split sets, summed over shared terms.

    The short sets of a cell are split if the cell's average set is short and splitting at least halves the
    number of bits needed to compare them.
    """
    is_large = f"greatest(left_terms, right_terms) * {PARTNERS_PER_TERM}D <= double(left_sets) * right_sets AS is_large"
    cells, stats = measure(
        _aggregate_by_side(sets, _PARENT_KEY, terms="size(terms)").selectExpr(
            "*", is_large, "monotonically_increasing_id() AS cell"
        ),
        n_large="count_if(is_large)",
    )
    n_partners = "if(side = 'left', right_sets, left_sets)"
    is_short = (
        f"is_large AND size(terms) * {PARTNERS_PER_TERM}L <= {n_partners} AS is_short"
    )
    cell_sets = sets.join(
        broadcast_if_small(cells, 128 * stats["n_rows"]), _PARENT_KEY
    ).selectExpr("cell", "side", "terms", "n", is_short)
    if not stats["n_large"]:
        return cell_sets.selectExpr("* EXCEPT (is_short)", "false AS is_split"), 0

    short_sets = cell_sets.filter("is_short")
    unsplit_costs = _aggregate_by_side(
        short_sets, ["cell"], terms="size(terms)"
    ).selectExpr(
        "cell",
        "(double(left_terms) * right_sets + double(right_terms) * left_sets) / 2 AS saving",
        "0 AS n_pairs",
    )
    postings = short_sets.selectExpr(
        "cell", "side", "n", "size(terms) - 1 AS last", "posexplode(terms) AS (i, term)"
    )
    split_costs = _aggregate_by_side(
        postings, ["cell", "term"], records="n", terms="last - i", rests="int(i < last)"
    ).selectExpr(
        "cell",
        "-double(left_terms) * right_rests - double(right_terms) * left_rests",
        "left_records::decimal(19) * right_records",
    )
    net_savings = (
        unsplit_costs.union(split_costs)
        .groupBy("cell")
        .agg(expr("sum(saving) AS saving"), expr("sum(n_pairs) AS n"))
    )
    split_cells, stats = measure(net_savings.filter("saving > 0"), n_pairs="sum(n)")
    sets_with_savings = cell_sets.join(
        broadcast_if_small(split_cells.drop("n"), 32 * stats["n_rows"]), "cell", "left"
    )
    is_split = "is_short AND saving IS NOT NULL AS is_split"
    return sets_with_savings.selectExpr("* EXCEPT (is_short, saving)", is_split), int(
        stats["n_pairs"]
    )


def _count_unsplit_pairs(sets: DataFrame) -> tuple[int, int]:
    """Count the term-sharing record pairs within cells where at least one set is unsplit, and the set pairs compared.

    Part 0 of a cell pairs the unsplit left sets with all right sets. Part 1 pairs the split left sets with the
    unsplit right sets. A part that is too large for one tile is partitioned into a grid of tiles.
    """
    part = "explode(if(side = 'left', array(int(is_split)), sequence(0, int(NOT is_split)))) AS part"
    grid_sets = sets.selectExpr("*", part).selectExpr(
        "2 * cell + part AS grid", "side", "terms", "n"
    )
    height, width = (
        f"ceil(greatest({side}_sets / {TILE_SETS}, {side}_terms / {TILE_TERMS}))"
        for side in SIDES
    )
    fill_ratio = f"(left_sets + right_sets) / {SETS_PER_PACK} + (left_terms + right_terms) / {TILE_TERMS}"
    is_stored = f"greatest(height, width) > {MAX_COPIES} AS is_stored"
    grids, stats = measure(
        _aggregate_by_side(grid_sets, ["grid"], terms="size(terms)").selectExpr(
            "*",
            f"{height} AS height",
            f"{width} AS width",
            is_stored,
            f"NOT is_stored AND {fill_ratio} < 1 AS is_small",
        ),
        n_compared="sum(left_sets::decimal(19) * right_sets)",
        n_terms="sum(if(is_stored, 0, double(left_terms) * width + double(right_terms) * height))",
        n_packs=f"sum(if(is_small, {fill_ratio}, 0))",
        n_stored_tiles="sum(if(is_stored, height * width, 0))",
    )
    grid_shapes = grids.select("grid", "height", "width", "is_small", "is_stored")
    grid_sets = grid_sets.join(
        broadcast_if_small(grid_shapes, 80 * stats["n_rows"]), "grid"
    )
    n_pairs = 0
    if stats["n_terms"]:
        n_pairs += _count_pairs_via_shuffle(
            grid_sets.filter("NOT is_stored"),
            stats["n_terms"],
            math.ceil(stats["n_packs"]) or 1,
        )
    if stats["n_stored_tiles"]:
        n_pairs += _count_pairs_via_storage(
            grid_sets.filter("is_stored"),
            grid_shapes.filter("is_stored"),
            stats["n_stored_tiles"],
        )
    return n_pairs, int(stats["n_compared"])


def _count_pairs_via_storage(
    grid_sets: DataFrame, grid_shapes: DataFrame, n_tiles: int
) -> int:
    """Count the term-sharing record pairs in large grids, writing each set once however many tasks read it."""
    n_cores = grid_sets.sparkSession.sparkContext.defaultParallelism
    tiles_per_block = min(max(math.isqrt(n_tiles // (2 * n_cores)), 1), TILES_PER_BLOCK)
    block_counts = [
        f"ceil({dimension} / {tiles_per_block})" for dimension in ("height", "width")
    ]
    totals = grid_shapes.selectExpr(*(f"sum({n})" for n in block_counts)).first()
    left, right = (
        Blocks(
            grid_sets.filter(f"side = '{side}'").selectExpr(
                "grid", "terms", "n", f"pmod(xxhash64(terms), {n}) AS block"
            ),
            total,
        )
        for side, n, total in zip(SIDES, block_counts, totals)
    )
    return _sum_pair_counts(
        map_block_pairs(left, right, _count_in_blocks, "n_pairs bigint")
    )


def _count_pairs_via_shuffle(grid_sets: DataFrame, n_terms: float, n_packs: int) -> int:
    """Count the term-sharing record pairs in small grids, replicating each set to the few tiles that need it."""
    n_tasks = tasks_for(grid_sets.sparkSession, n_terms)
    row = "pmod(xxhash64(terms), height)"
    column = "pmod(xxhash64(terms), width)"
    pack = f"if(is_small, pmod(xxhash64(grid, tile), {n_packs}), xxhash64(grid, tile)) AS pack"
    return _sum_pair_counts(
        grid_sets.selectExpr(
            "*", "explode(sequence(0, if(side = 'left', width, height) - 1)) AS other"
        )
        .selectExpr(
            "*",
            f"if(side = 'left', {row} * width + other, other * width + {column}) AS tile",
        )
        .selectExpr(
            "grid",
            "side",
            "terms",
            "n",
            "tile",
            pack,
            f"int(pmod(pack, {n_tasks})) AS task",
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "pack")
        .applyInArrow(_count_in_tiles, "n_pairs bigint")
    )


def _sum_pair_counts(counts: DataFrame) -> int:
    return int(counts.selectExpr("sum(n_pairs::decimal(19))").first()[0])


def _count_in_blocks(
    left: pa.RecordBatch, right: pa.RecordBatch
) -> Iterator[dict[str, pa.Array]]:
    """Yield the number of term-sharing record pairs between two blocks, one tile of left sets at a time."""
    # Sets with high record counts are more expensive to count, so sort to keep them together.
    left = left.sort_by("n")
    encoded = left["terms"].flatten().dictionary_encode()
    left_set_ids = left["terms"].value_parent_indices().to_numpy()
    right_codes = pc.index_in(right["terms"].flatten(), encoded.dictionary)
    right_set_ids = (
        right["terms"].value_parent_indices().filter(right_codes.is_valid()).to_numpy()
    )
    left_codes = encoded.indices.to_numpy()
    right_codes = right_codes.drop_null().to_numpy().astype(np.intp)
    is_shared = (
        np.bincount(right_codes, minlength=len(encoded.dictionary))[left_codes] > 0
    )
    left_codes = left_codes[is_shared]
    left_set_ids = left_set_ids[is_shared]
    tile_start = 0
    while tile_start < len(left):
        offset = np.searchsorted(left_set_ids, tile_start)
        last_set_id = (
            left_set_ids[offset + TILE_TERMS]
            if offset + TILE_TERMS < len(left_set_ids)
            else len(left)
        )
        tile_end = min(tile_start + TILE_SETS, last_set_id + 1)
        tile_slice = slice(offset, np.searchsorted(left_set_ids, tile_end))
        is_in_tile = (
            np.bincount(left_codes[tile_slice], minlength=len(encoded.dictionary)) > 0
        )
        tile_codes = np.cumsum(is_in_tile) - 1
        right_matches = np.flatnonzero(is_in_tile[right_codes])
        n_pairs = _count_overlapping_pairs(
            _InvertedIndex(
                tile_codes[right_codes[right_matches]],
                right_set_ids[right_matches],
                right["n"].to_numpy(),
            ),
            _InvertedIndex(
                tile_codes[left_codes[tile_slice]],
                left_set_ids[tile_slice] - tile_start,
                left["n"].to_numpy()[tile_start:tile_end],
            ),
        )
        yield {"n_pairs": pa.array([n_pairs], pa.int64())}
        tile_start = tile_end


def _count_in_tiles(rows: pa.Table) -> pa.Table:
    """Count the record pairs that are in the same tile and share a term."""
    term_lists = rows["terms"].combine_chunks()
    row_ids = term_lists.value_parent_indices().to_numpy()
    tile_ids = _factorize(
        _factorize(rows["grid"].to_numpy()) * len(rows)
        + _factorize(rows["tile"].to_numpy())
    )
    codes = _factorize(_factorize(term_lists.flatten()) * len(rows) + tile_ids[row_ids])
    is_left = pc.equal(rows["side"], "left").to_numpy()
    weights = rows["n"].to_numpy()
    set_ids = np.where(is_left, np.cumsum(is_left), np.cumsum(~is_left))[row_ids] - 1
    is_left_term = is_left[row_ids]
    is_shared = np.logical_and(
        *(
            np.bincount(codes[mask], minlength=len(codes))
            for mask in (is_left_term, ~is_left_term)
        )
    )
    left_mask = is_left_term & is_shared[codes]
    right_mask = ~is_left_term & is_shared[codes]
    codes = (np.cumsum(is_shared) - 1)[codes]
    n_pairs = _count_overlapping_pairs(
        _InvertedIndex(codes[left_mask], set_ids[left_mask], weights[is_left]),
        _InvertedIndex(codes[right_mask], set_ids[right_mask], weights[~is_left]),
    )
    return pa.table({"n_pairs": pa.array([n_pairs], pa.int64())})


def _count_overlapping_pairs(probes: _InvertedIndex, indexed: _InvertedIndex) -> int:
    """Count the record pairs that share a term. Every probe term must occur in at least one indexed set."""
    weights = np.pad(indexed.weights, (0, 64 - len(indexed.weights) % 64))
    term_bitmaps = np.zeros(
        (indexed.codes.max(initial=0) + 1, len(weights) // 64), np.uint64
    )
    words, bits = np.divmod(indexed.owners, 64)
    np.bitwise_or.at(
        term_bitmaps, (indexed.codes, words), np.uint64(1) << bits.astype(np.uint64)
    )

    # An indexed set can represent several records, so sum the record counts one bit plane at a time.
    powers_of_two = 1 << np.arange(int(weights.max()).bit_length())
    bit_planes = np.packbits(
        weights & powers_of_two[:, None] > 0, axis=1, bitorder="little"
    ).view(np.uint64)
    return sum(
        int(
            powers_of_two
            @ np.bitwise_count(matches & bit_planes[:, None]).sum(2, np.int64)
            @ probes.weights[probe_ids]
        )
        for probe_ids, matches in _iter_bitmap_unions(
            term_bitmaps, probes.codes, np.bincount(probes.owners)
        )
    )


def _iter_bitmap_unions(
    bitmaps: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split ``indices`` into runs of ``lengths`` and yield batches of run ids with the union of each run's bitmaps."""
    starts = np.cumsum(lengths) - lengths
    by_length = np.argsort(lengths)
    for batch_start in range(0, len(lengths), _CACHED_ROWS):
        runs = by_length[batch_start : batch_start + _CACHED_ROWS]
        unions = np.zeros((len(runs), bitmaps.shape[1]), np.uint64)
        for step, n_finished in enumerate(
            np.searchsorted(lengths[runs], np.arange(lengths[runs[-1]]), "right")
        ):
            unions[n_finished:] |= bitmaps[indices[starts[runs[n_finished:]] + step]]
        yield runs, unions


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode the values as integer codes starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
