"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

1. Compute each shingle's document frequency and sort every set rarest first. Two similar sets must
   share a shingle among their first few, the *prefix*. Most documents have only unique shingles in
   their prefix and are pruned.
2. Collapse sets that are equal, or differ only in a few unique shingles, into one set with a copy count.
3. Join the remaining sets using prefix trees, in the size-bounded tasks of ``jaccard_tiles``.
4. Compute the connected components of the resulting links.

The result is exact up to collisions of 56-bit shingle hashes within a pair of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from shelfmatch.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sort_and_flag_distinct,
    sums,
)
from shelfmatch.llm.counting import BLOCK_BYTES, TextBlocks
from shelfmatch.llm.jaccard_tiles import find_set_components, connect_sets, link_sets
from shelfmatch.llm.words import tokenize_whitespace
from shelfmatch.operators.scaling import materialize_lookup, top_per_group
from shelfmatch.sources.scratch import stage

_JoinFunction = Callable[[DataFrame, Fraction], DataFrame]
_SHINGLE_SET_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_id long, digest binary, "
    "n_shared long, prefix array<long>, shared binary"
)


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    count_links: bool = True,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)`` row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    shingles of ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two rows
    are linked if the Jaccard similarity of their sets is at least ``threshold``, using integer arithmetic.
    ``n_links`` is the number of other rows linked to a row, and ``component_id`` is the smallest id in its
    connected component, including its own. Counting the links among ``m`` distinct near duplicates takes
    ``m * m / 2`` comparisons. If ``count_links`` is false, ``n_links`` is omitted and near duplicates are
    compared only until they are connected.

    Null texts and texts without words have no links. Identical rows are duplicates of each other. A row
    with a null id is linked like any other, but is skipped when choosing the component id. Texts are never
    truncated and need about thirty times their size in memory. Empty input gives an empty result, and other
    columns are ignored.
    """
    components = _assign_components(
        docs,
        shingle_words,
        threshold,
        block_bytes,
        link_sets if count_links else connect_sets,
    )
    return components.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one row per component of ``find_jaccard_components``, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties on id are broken by row content,
    so the result is deterministic. Rows without words are not considered duplicates and are all kept.

    Links are not counted, so near duplicates in a large cluster are compared only until they are connected.
    """
    linked_docs = _assign_components(
        docs, shingle_words, threshold, block_bytes, connect_sets
    ).filter("n_links > 0")
    row_counts = linked_docs.groupBy("doc_id", "text_hash", "is_first").count()
    duplicates, stats = stage(
        row_counts.filter("NOT is_first OR count > 1"), n_repeated="count_if(is_first)"
    )
    rows = docs.select(struct("*").alias("row"))
    join_condition = expr("row.doc_id <=> doc_id AND xxhash64(row.text) = text_hash")
    deduped_rows = rows.join(
        materialize_lookup(duplicates.select("doc_id", "text_hash")),
        join_condition,
        "left_anti",
    )
    if stats["n_repeated"]:
        tied_rows = rows.join(
            materialize_lookup(duplicates.filter("is_first")), join_condition
        )
        deduped_rows = deduped_rows.union(
            top_per_group(tied_rows, "doc_id, text_hash", "string(row)", 1).select(
                "row"
            )
        )
    return deduped_rows.select("row.*")


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_bytes: int,
    join_fn: _JoinFunction,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive and threshold in (0, 1]")
    ratio = Fraction(threshold).limit_denominator(10**6)
    blocks = TextBlocks(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS text_hash"
        ),
        block_bytes,
    )
    # Collisions between truncated keys can only inflate a count, which weakens pruning slightly but never loses a link.
    frequencies = blocks.count(
        partial(_count_shingles, shingle_words=shingle_words), key_bytes=4
    )
    shingle_sets, _ = stage(
        blocks.map(
            partial(_build_ordered_sets, shingle_words=shingle_words, ratio=ratio),
            _SHINGLE_SET_SCHEMA,
            frequencies,
        )
    )

    candidates = shingle_sets.filter("digest IS NOT NULL")
    digest_groups, _ = stage(
        candidates.groupBy("digest").agg(
            expr("min(set_id) AS set_id"),
            expr("count(*) AS n_copies"),
            expr(
                "min(struct(doc_id IS NULL AS has_no_id, doc_id, text_hash)) AS first"
            ),
        )
    )
    distinct_sets = candidates.filter("n_shared > 0").join(
        materialize_lookup(digest_groups.select("set_id", "n_copies")), "set_id"
    )
    links, _ = stage(join_fn(distinct_sets, ratio))

    doc_cols = ["doc_id", "text_hash", "n_shingles"]
    singletons = shingle_sets.filter("digest IS NULL").selectExpr(
        *doc_cols, "doc_id AS component_id", "0L AS n_links", "true AS is_first"
    )
    return singletons.union(
        candidates.join(
            materialize_lookup(_summarize_components(digest_groups, links)), "digest"
        ).selectExpr(
            *doc_cols,
            "first.doc_id",
            "n_links",
            "first.doc_id <=> doc_id AND first.text_hash = text_hash",
        )
    )


def _build_shingle_sets(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as a flat array with offsets."""
    shingles, offsets = tokenize_whitespace(pc.ascii_lower(block["text"])).shingles(
        shingle_words
    )
    is_distinct = sort_and_flag_distinct(shingles, offsets)
    return shingles[is_distinct], lengths_to_offsets(
        sums(is_distinct, offsets, np.int64)
    )


def _count_shingles(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, counts = np.unique(
        _build_shingle_sets(block, shingle_words)[0], return_counts=True
    )
    return shingles, counts[:, None]


def _build_ordered_sets(
    block: pa.Table, totals: np.ndarray, shingle_words: int, ratio: Fraction
) -> pa.Table:
    """Return one row per text. The set's ``digest`` is null unless the text passes the prefix filter.

    The first candidate per digest in a block is its representative. Only that row stores the shingles
    shared with other texts, sorted rarest first, and the subset of them that falls in its prefix.
    """
    shingles, offsets = _build_shingle_sets(block, shingle_words)
    sizes = np.diff(offsets)
    frequencies = totals[np.unique(shingles, return_inverse=True)[1]]
    n_shared = sums(frequencies > 1, offsets, np.int64)
    min_overlap = np.maximum(-(-sizes * ratio.numerator // ratio.denominator), 1)
    is_candidate = n_shared >= min_overlap

    # Sets with the same size and shared shingles have the same similarity to every other set. If they also
    # meet the threshold with each other, they can be collapsed like exact duplicates.
    is_collapsible = (
        n_shared * (ratio.numerator + ratio.denominator) >= 2 * sizes * ratio.numerator
    )
    masked_shingles = np.where(
        (frequencies == 1) & np.repeat(is_collapsible, sizes), 0, shingles
    )
    digests = np.column_stack(
        [sums(masked_shingles, offsets), sums(mix64(masked_shingles), offsets)]
    )
    is_representative = np.zeros(len(sizes), bool)
    is_representative[np.unique(digests, axis=0, return_index=True)[1]] = True
    is_representative &= is_candidate
    n_shared, n_prefix = (
        n_shared * is_representative,
        (n_shared - min_overlap + 1) * is_representative,
    )
    shared_mask = np.repeat(is_representative, sizes) & (frequencies > 1)
    # Encode the log frequency in the top byte, so that an ascending sort puts the rarest shingles first.
    shared_shingles = (3 * np.log2(frequencies[shared_mask] + 0.5)).astype(
        np.int64
    ) << 56 | (shingles[shared_mask] >> 8).view(np.int64)
    shared_offsets = lengths_to_offsets(n_shared)
    sort_and_flag_distinct(shared_shingles, shared_offsets)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_shingles": sizes,
            "set_id": block["block"][0].as_py() << 32 | np.arange(len(sizes)),
            "digest": pc.if_else(
                is_candidate,
                to_binary_array(digests.ravel(), 2 * np.arange(len(offsets))),
                None,
            ),
            "n_shared": n_shared,
            "prefix": to_list_array(
                shared_shingles[concat_ranges(shared_offsets[:-1], n_prefix)],
                lengths_to_offsets(n_prefix),
            ),
            "shared": to_binary_array(shared_shingles, shared_offsets),
        }
    )


def _summarize_components(digest_groups: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(digest, first, n_links)`` per distinct set: its component's first row and the link count per copy."""
    linked_sets = (
        links.groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(find_set_components(links), "set_id")
    )
    digest_groups = digest_groups.join(
        materialize_lookup(linked_sets), "set_id", "left"
    ).selectExpr(
        "digest",
        "first",
        "coalesce(component, set_id) AS component",
        "coalesce(n_links, 0) + n_copies - 1 AS n_links",
    )
    first_rows = materialize_lookup(
        digest_groups.groupBy("component").agg(F.min("first").alias("first"))
    )
    return digest_groups.drop("first").join(first_rows, "component").drop("component")
