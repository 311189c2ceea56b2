"""Detect benchmark items in documents, including copies with substituted, inserted or deleted words.

Items and document windows of the same size are embedded and hashed as in ``cgk`` and ``leak_index``. A hash
key collision between a window and an item yields a candidate, which is verified by exact edit distance.

The item keys are computed on the executors and staged as a table. A small table is broadcast, and the
documents are searched without a shuffle. Otherwise it is joined with the window keys, and the documents are
scanned twice, regardless of the number of items. Both strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from shelfmatch.llm.arrays import to_list_array, mix64, lengths_to_offsets
from shelfmatch.llm.leak_index import (
    LEAKS_TYPE,
    PIECE_SCHEMA,
    STRETCH_WORDS,
    ItemIndex,
    ItemPatterns,
    WindowPrefilter,
    SizeClass,
    matrix_to_list_array,
    embed_pieces,
    compute_piece_sizes,
    compute_prefilter_size,
    build_size_classes,
)
from shelfmatch.llm.words import (
    ROW_BYTES,
    TokenizedTexts,
    map_texts,
    tokenize_alphanumeric,
    iter_text_slices,
)
from shelfmatch.operators.scaling import (
    materialize_lookup,
    balanced_join,
    fits_broadcast,
    tasks_for,
)
from shelfmatch.sources.scratch import delete_staged, stage

# Maximum item text size for the index, which is broadcast to every executor. Larger benchmarks fall back to a join.
INDEX_BYTES = 10 * 2**20

_ITEM_BATCH_SIZE = 4096
_KEY_BYTES = 12
_MAX_BLOOM_CELLS = 2**22


def find_leaks(
    docs: DataFrame, items: DataFrame, max_edit_share: float = 0.2, recall: float = 0.99
) -> DataFrame:
    """Return ``(doc_id, item_id, start, end, n_edits)`` for each benchmark item found in a document.

    ``docs`` has ``(doc_id, text)`` and ``items`` has ``(item_id, text)``. Texts are compared as word
    sequences, ignoring case, punctuation and whitespace. An item of ``n`` words has leaked if some
    passage is within ``floor(max_edit_share * n)`` word insertions, deletions and substitutions. The
    closest such passage is reported as code point offsets, with ``end`` exclusive.

    Every reported leak is verified, and exact copies are always found. Enough hash tables are used to
    find a fraction ``recall`` of the copies at the maximum edit distance, whether the edits are scattered
    or contiguous, and at any position in the text. Recall is higher for copies with fewer edits.

    Null texts and texts without words match nothing. Null ids are passed through. Duplicate documents
    are reported once per occurrence, while items are deduplicated. If either input is empty, so is the
    result. Texts are never truncated and need about fifteen times their size in memory. Other
    columns are ignored.
    """
    return _match_benchmark_items(docs, items, max_edit_share, recall).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, max_edit_share: float = 0.2, recall: float = 0.99
) -> DataFrame:
    """Drop the rows whose text has a match in ``find_leaks``, even if ids are null or repeated. Keeps all columns."""
    contaminated = materialize_lookup(
        _match_benchmark_items(docs, items, max_edit_share, recall)
        .select("doc_id", "text_hash")
        .distinct()
    )
    join_condition = expr("row.doc_id <=> doc_id AND xxhash64(row.text) = text_hash")
    return (
        docs.select(struct("*").alias("row"))
        .join(contaminated, join_condition, "left_anti")
        .select("row.*")
    )


def _match_benchmark_items(
    docs: DataFrame, items: DataFrame, max_edit_share: float, recall: float
) -> DataFrame:
    if not 0 <= max_edit_share < 0.5 or not 0 < recall < 1:
        raise ValueError("max_edit_share must be in [0, 0.5) and recall in (0, 1)")
    items, item_stats = stage(
        items.selectExpr("bigint(item_id) AS item_id", "make_valid_utf8(text) AS text")
        .where("text != ''")
        .distinct()
        .withColumn("item", monotonically_increasing_id()),
        n_bytes=f"sum(octet_length(text) + {ROW_BYTES})",
    )

    def get_piece_sizes(texts: pa.Array) -> pa.Array:
        return pa.array(
            compute_piece_sizes(
                np.diff(tokenize_alphanumeric(texts).offsets), max_edit_share
            )[1]
        )

    piece_sizes = items.select(
        map_texts("text", get_piece_sizes, pa.int64()).alias("size")
    ).distinct()
    classes = build_size_classes(
        [row.size for row in piece_sizes.collect() if row.size], max_edit_share, recall
    )

    def embed_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item_keys, tokens in _iter_tokenized_slices(batches, "item"):
            yield from embed_pieces(item_keys, tokens, classes, max_edit_share)

    partitioned_items = items.repartition(
        tasks_for(items.sparkSession, item_stats["n_bytes"]), "item"
    )
    pieces, piece_stats = stage(
        partitioned_items.mapInArrow(embed_items, from_arrow_schema(PIECE_SCHEMA)),
        n_keys="sum(size(keys))",
        n_runs="sum(size(runs))",
    )
    docs = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    if item_stats["n_bytes"] <= INDEX_BYTES and fits_broadcast(
        _KEY_BYTES * piece_stats["n_keys"]
        + compute_prefilter_size(piece_stats["n_runs"])
    ):
        index = ItemIndex(
            items.toArrow().sort_by("item"), max_edit_share, recall, pieces.toArrow()
        )
        matches, _ = stage(
            docs.select(
                "doc_id",
                "text_hash",
                inline(map_texts("text", index.search, LEAKS_TYPE)),
            )
        )
    else:
        windows, _ = stage(
            _build_candidate_windows(
                docs, pieces, classes, piece_stats["n_keys"], piece_stats["n_runs"]
            ).distinct()
        )
        matches, _ = stage(
            _verify_candidates(
                docs, items, _join_candidates(windows, pieces, classes), max_edit_share
            )
        )
        delete_staged(windows)
    delete_staged(items, pieces)
    return matches


def _build_candidate_windows(
    docs: DataFrame,
    pieces: DataFrame,
    classes: dict[int, SizeClass],
    n_keys: int,
    n_runs: int,
) -> DataFrame:
    """Return ``(text_hash, start, size, runs, keys)`` for prefiltered windows that may share a key with an item piece.

    A Bloom filter drops non-matching keys before the shuffle. It and the prefilter scale with the number of
    pieces, up to 32 MB each.
    """
    n_bloom_cells = min(n_keys // 4 + 1, _MAX_BLOOM_CELLS)
    n_prefilter_cells = compute_prefilter_size(n_runs)

    def compute_key_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, bits = _compute_bloom_bits(
                batch["keys"].flatten().to_numpy().view(np.uint64), n_bloom_cells
            )
            yield pa.record_batch({"cell": cells, "bits": bits.view(np.int64)})

    bloom_filter = _merge_bloom_bits(
        pieces.select("keys").mapInArrow(compute_key_bits, "cell long, bits long"),
        n_bloom_cells,
    )
    prefilter_bits = pieces.select(
        explode("runs").alias("run"), _get_size_class_field(classes, "bit").alias("bit")
    ).selectExpr(
        f"run % {n_prefilter_cells} DIV 8 AS cell",
        "shiftleft(1L, run % 8 * 8 + bit) AS bits",
    )
    prefilter = WindowPrefilter(
        classes,
        _merge_bloom_bits(prefilter_bits, n_prefilter_cells // 8).view(np.uint8),
    )

    def embed_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_hashes, tokens in _iter_tokenized_slices(batches, "text_hash"):
            for size_class, text_indices, starts, ngrams, keys in prefilter.windows(
                tokens
            ):
                cells, bits = _compute_bloom_bits(keys, n_bloom_cells)
                might_match = bloom_filter[cells] & bits == bits
                columns = {
                    "text_hash": text_hashes[text_indices],
                    "start": starts,
                    "size": np.full(len(starts), size_class.size),
                    "runs": matrix_to_list_array(ngrams),
                    "keys": to_list_array(
                        keys[might_match].view(np.int64),
                        lengths_to_offsets(might_match.sum(1)),
                    ),
                }
                yield pa.record_batch(columns).filter(might_match.any(1))

    texts = docs.selectExpr("text_hash", "make_valid_utf8(text) AS text")
    return texts.mapInArrow(
        embed_windows,
        "text_hash long, start long, size long, runs array<int>, keys array<long>",
    )


def _join_candidates(
    windows: DataFrame, pieces: DataFrame, classes: dict[int, SizeClass]
) -> DataFrame:
    """Return ``(text_hash, item, stretch)`` for windows that share a key and enough word n-grams with an item piece."""
    window_cols = ["text_hash", "start", "size"]
    piece_cols = ["item", "place"]
    join_key = explode("keys").alias("key")
    collisions = balanced_join(
        windows.select(*window_cols, join_key),
        pieces.select(*piece_cols, "size", join_key),
        ["size", "key"],
    )
    return (
        collisions.select(*window_cols, *piece_cols)
        .distinct()
        .join(windows.drop("keys").hint("merge"), window_cols)
        .join(
            materialize_lookup(pieces.selectExpr(*piece_cols, "runs AS own_runs")),
            piece_cols,
        )
        .where(
            expr("size(filter(runs, run -> array_contains(own_runs, run)))")
            >= _get_size_class_field(classes, "n_needed")
        )
        .selectExpr(
            "text_hash", "item", f"floor((start - place) / {STRETCH_WORDS}) AS stretch"
        )
        .distinct()
    )


def _verify_candidates(
    docs: DataFrame, items: DataFrame, candidates: DataFrame, share: float
) -> DataFrame:
    """Verify each text against its candidate items by exact edit distance."""

    def verify_batch(texts: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        candidate_items = candidate_lists.flatten()
        regions = candidate_items.field("stretches")
        item_indices = regions.value_parent_indices()
        candidate_rows = np.column_stack(
            [
                candidate_lists.value_parent_indices().take(item_indices),
                item_indices,
                regions.flatten(),
            ]
        )
        patterns = ItemPatterns.of(
            candidate_items.field("item_id"),
            tokenize_alphanumeric(candidate_items.field("text")),
        )
        return patterns.verify(tokenize_alphanumeric(texts), candidate_rows, share)

    # Row size stays bounded: a text has far fewer regions (stretches) than bytes, and its items are batched by key range.
    candidates_by_text = materialize_lookup(
        candidates.groupBy("text_hash", "item")
        .agg(collect_list("stretch").alias("stretches"))
        .join(materialize_lookup(items), "item")
        .groupBy("text_hash", expr(f"item div {_ITEM_BATCH_SIZE}"))
        .agg(expr("collect_list(struct(item_id, text, stretches)) AS met"))
        .select("text_hash", "met")
    )
    leaks = arrow_udf(verify_batch, from_arrow_type(LEAKS_TYPE))(
        make_valid_utf8("text"), "met"
    )
    return docs.join(candidates_by_text, "text_hash").select(
        "doc_id", "text_hash", inline(leaks)
    )


def _get_size_class_field(classes: dict[int, SizeClass], field: str) -> Column:
    """Return a column that looks up ``field`` in the size class given by the ``size`` column."""
    values = [
        getattr(classes.get(size), field, 0)
        for size in range(max(classes, default=0) + 1)
    ]
    return lit(values)[col("size").cast("int")]


def _compute_bloom_bits(
    keys: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter cell index and the mask of its three bits in that cell."""
    hashes, one = mix64(keys), np.uint64(1)
    bits = one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    return ((hashes >> 18) % n_cells).view(np.int64), bits


def _merge_bloom_bits(df: DataFrame, n_cells: int) -> np.ndarray:
    """Collect the bitwise OR of ``bits`` per ``cell`` into a dense array."""
    merged = df.groupBy("cell").agg(expr("bit_or(bits) AS bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return cells.view(np.uint64)


def _iter_tokenized_slices(
    batches: Iterator[pa.RecordBatch], id_col: str
) -> Iterator[tuple[np.ndarray, TokenizedTexts]]:
    """Yield the ``id_col`` values and the tokenized ``text`` for each slice of each batch."""
    for batch in batches:
        offset = 0
        for texts in iter_text_slices(batch["text"]):
            yield batch[id_col].slice(
                offset, len(texts)
            ).to_numpy(), tokenize_alphanumeric(texts)
            offset += len(texts)
