"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Chunk boundaries depend on content, so a shared passage produces the same chunks regardless of its
position. Each distinct chunk gets an id that is checked for hash collisions, and a text's *recipe* is
the ordered list of its chunk ids. Two texts are equal if and only if their recipes are equal.

Text is shuffled once, as chunks that are already deduplicated within each task. Whole documents are never
shuffled, and all later stages shuffle only recipes, which are about 1% of the text size.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

from shelfmatch.operators.scaling import materialize_lookup, repeat_rows, top_per_group
from shelfmatch.sources.scratch import stage

# A phrase is at least 32 characters and extends to the next newline or punctuation mark, up to 256 characters.
PHRASE_PATTERN = r"(?s).{1,32}+[^\n.!?;。]{0,224}+"
# A chunk ends after a phrase whose hash is divisible by the mean, or when it reaches the maximum length.
MEAN_PHRASES_PER_CHUNK = 8
MAX_PHRASES_PER_CHUNK = 64

Normalizer = Callable[[Column], Column]


class ChunkStore(NamedTuple):
    """A corpus stored as deduplicated chunks and per-document recipes.

    ``chunks`` holds ``(chunk_id, chunk)`` and is evaluated lazily. ``recipes`` holds
    ``(doc_id, text_sha256, recipe, n_rows)``, where ``n_rows`` counts the rows with that id and text.
    """

    chunks: DataFrame
    recipes: DataFrame

    def restore(self) -> DataFrame:
        """Reassemble the normalized texts from their chunks and return ``(doc_id, text, n_rows)``."""
        group_cols = ["doc_id", "text_sha256", "n_rows"]
        return (
            self.recipes.selectExpr(
                *group_cols, "posexplode(recipe) AS (place, chunk_id)"
            )
            .join(materialize_lookup(self.chunks), "chunk_id")
            .groupBy(*group_cols)
            .agg(
                expr(
                    "array_join(sort_array(collect_list(struct(place, chunk))).chunk, '') AS text"
                )
            )
            .select("doc_id", "text", "n_rows")
        )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = ascii_lower, fingerprint_bits: int = 63
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256, n_chunks)`` for each ``(doc_id, text)`` row.

    Rows whose texts are equal after ``normalize`` form a duplicate group, and the row with the largest id is kept.
    ``text_sha256`` is the checksum of the normalized text. Groups do not depend on ``fingerprint_bits``.

    Null texts are treated as empty, and empty texts form a regular group. Null ids rank below all other
    ids. Identical rows are all returned, and at most one of them is ``kept``. Texts are never truncated
    and need about four times their size in memory. Empty input gives an empty result, and
    other columns are ignored.
    """
    recipes = build_chunk_store(docs, normalize, fingerprint_bits).recipes
    max_repeats = recipes.agg(F.max("n_rows")).first()[0] or 0
    return repeat_rows(
        _add_duplicate_groups(recipes), "n_rows", "repeat", max_repeats
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AND repeat = 1 AS kept",
        "text_sha256",
        "bigint(size(recipe)) AS n_chunks",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = ascii_lower
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns regardless of their names.

    Ties on id and normalized text are broken by row content, so the result is deterministic.
    """
    duplicates, _ = stage(
        _add_duplicate_groups(build_chunk_store(docs, normalize).recipes)
        .filter("group_size > 1")
        .drop("recipe")
    )
    rows = docs.select(
        struct("*").alias("row"),
        sha2(_normalize_text(normalize), 256).alias("checksum"),
    )
    join_condition = expr("row.doc_id <=> doc_id AND checksum = text_sha256")
    untied_rows = rows.join(
        materialize_lookup(duplicates.filter("NOT doc_id <=> keep_id OR n_rows > 1")),
        join_condition,
        "left_anti",
    )
    tied_rows = rows.join(
        materialize_lookup(duplicates.filter("doc_id <=> keep_id AND n_rows > 1")),
        join_condition,
    )
    deduped_ties = top_per_group(tied_rows, "checksum", "string(row)", 1)
    return untied_rows.select("row").union(deduped_ties.select("row")).select("row.*")


def build_chunk_store(
    docs: DataFrame, normalize: Normalizer = ascii_lower, fingerprint_bits: int = 63
) -> ChunkStore:
    """Deduplicate the chunks of ``(doc_id, text)`` rows. An empty or null text becomes one empty chunk.

    A chunk's id is its fingerprint, unless that collides with the fingerprint of a different chunk.
    Colliding chunks get negative surrogate ids instead.
    """
    if not 1 <= fingerprint_bits <= 63:
        raise ValueError("fingerprint_bits must be from 1 to 63")
    texts = docs.select("doc_id", _normalize_text(normalize).alias("text"))
    chunks = split_into_chunks(
        texts.withColumn("text_sha256", sha2("text", 256))
    ).withColumn(
        "fingerprint", shiftrightunsigned(xxhash64("chunk"), 64 - fingerprint_bits)
    )
    collisions = (
        chunks.groupBy("fingerprint")
        .agg(collect_set("chunk").alias("variants"))
        .filter("size(variants) > 1")
        .selectExpr("explode(variants) AS chunk")
        .withColumn("serial", -1 - monotonically_increasing_id())
    )
    chunks_with_ids = chunks.join(
        materialize_lookup(collisions), "chunk", "left"
    ).withColumn("chunk_id", coalesce("serial", "fingerprint"))
    recipes, _ = stage(
        chunks_with_ids.groupBy("doc_id", "text_sha256").agg(
            expr("sort_array(collect_set(struct(place, chunk_id))).chunk_id AS recipe"),
            expr("count_if(place = 0) AS n_rows"),
        )
    )
    return ChunkStore(chunks_with_ids.select("chunk_id", "chunk").distinct(), recipes)


def split_into_chunks(texts: DataFrame) -> DataFrame:
    """Explode a non-null ``text`` column into one row per ``chunk``, with its zero-based position in ``place``."""
    other_cols = [name for name in texts.columns if name != "text"]
    is_boundary = (
        f"at = 0 OR xxhash64(get(phrases, at - 1)) % {MEAN_PHRASES_PER_CHUNK} = 0"
    )
    segment_end = "coalesce(get(cuts, n + 1), greatest(size(phrases), 1)) - 1"
    chunk_length = "coalesce(get(starts, place + 1), size(phrases)) - start"
    return (
        texts.select(
            *other_cols,
            regexp_extract_all("text", lit(PHRASE_PATTERN), 0).alias("phrases"),
        )
        .selectExpr(
            "*",
            f"filter(sequence(0, greatest(size(phrases) - 1, 0)), at -> {is_boundary}) AS cuts",
        )
        .selectExpr(
            "*",
            f"flatten(transform(cuts, (cut, n) -> sequence(cut, {segment_end}, {MAX_PHRASES_PER_CHUNK}))) AS starts",
        )
        # With a non-outer explode, Spark would infer a filter that chunks every text a second time.
        .selectExpr("*", "posexplode_outer(starts) AS (place, start)")
        .selectExpr(
            *other_cols,
            "place",
            f"array_join(slice(phrases, start + 1, {chunk_length}), '') AS chunk",
        )
    )


def _normalize_text(normalize: Normalizer) -> Column:
    return coalesce(normalize(col("text")), lit(""))


def _add_duplicate_groups(recipes: DataFrame) -> DataFrame:
    """Add ``keep_id`` and ``group_size``. The lookup table holds only the recipes shared by multiple rows."""
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    return recipes.join(
        materialize_lookup(groups.filter("group_size > 1")), "recipe", "left"
    ).withColumns(
        {
            "keep_id": coalesce("keep_id", "doc_id"),
            "group_size": coalesce("group_size", "n_rows"),
        }
    )
