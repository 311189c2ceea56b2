"""Sparse unit vector representation of records, used by all similarity operators.

A vector is three parallel arrays in one global order, rarest term first: ``terms``, their ``weights``,
and ``rests``, the L2 norm of the suffix after each term. Terms that cannot occur in any candidate
match contribute to the vector's norm but are omitted from the arrays.

Records with identical arrays have identical similarity scores. They share one ``vector`` id, so
operators compare each distinct vector once, regardless of how many duplicates a catalog contains.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfmatch.operators import scaling
from shelfmatch.operators.scaling import (
    materialize_lookup,
    balanced_join,
    broadcast_if_small,
    fits_broadcast,
    row_size_sql,
    tasks_for,
    materialize_with_size,
)
from shelfmatch.operators.text import token_counts
from shelfmatch.operators.weighting import Dictionary
from shelfmatch.sources.scratch import materialize, measure, stage

SIDES = ("left", "right")

# Dictionary filters for the terms that can occur in a candidate match: for a cross-catalog join,
# for a self-join, and for matching against future records, respectively.
IN_BOTH_CATALOGS = "df_left > 0 AND df_right > 0"
IN_SEVERAL_RECORDS = "df > 1"
ANY_TERM = "true"

# Maximum document frequency of a rare term.
RARE_DF = 200
# Vectors with more terms than this are joined last to avoid shuffling them once per pair.
LONG_VECTOR = 128

_ARRAY_COLUMNS = {"terms", "weights", "rests"}
_DERIVED_COLUMNS = {"norm", "n_rare", "vector", "copies", "first_id"}


@dataclass(frozen=True)
class VectorSet:
    """The vectors of one catalog and their size statistics.

    ``records`` has one row per record, including records without tokens:

    - ``record``, a surrogate key, plus ``side``, ``id`` and any other corpus columns
    - ``norm``, the L2 norm before normalization
    - ``terms``, ``weights`` and ``rests``, whose first ``n_rare`` entries belong to rare terms
    - ``vector``, the distinct vector's id, with its record count ``copies`` and minimum id ``first_id``
    """

    records: DataFrame
    n_records: int
    n_postings: int
    label_bytes: int
    most_copies: int

    @classmethod
    def of(cls, records: DataFrame) -> VectorSet:
        """Materialize and measure a subset of another set's ``records``. It must include all their duplicates."""
        records, stats = measure(records, **_size_metrics(records, "true"))
        return cls(
            records, **{name: stats[name] for name in _size_metrics(records, "true")}
        )

    @property
    def distinct(self) -> DataFrame:
        """One representative record per distinct vector."""
        return self.records.filter("record = vector")

    def restrict(self, ids: DataFrame) -> VectorSet:
        """Filter to the records in a table of ``id`` and their duplicates. Size statistics remain as upper bounds."""
        vector_ids = (
            self.records.join(ids, "id", "left_semi").select("vector").distinct()
        )
        return replace(
            self,
            records=materialize(
                self.records.join(materialize_lookup(vector_ids), "vector", "left_semi")
            ),
        )

    def n_bytes(self, columns: Collection[str]) -> int:
        """Return an upper bound on the size of ``columns`` in bytes."""
        n_arrays = len(_ARRAY_COLUMNS.intersection(columns))
        return (
            8 * n_arrays * self.n_postings
            + self.label_bytes
            + 16 * len(columns) * self.n_records
        )

    def record_lookup(self, prefix: str, *columns: str) -> DataFrame:
        """Return a lookup table of all records with columns named ``<prefix>_<column>``, broadcast if small."""
        return broadcast_if_small(
            _prefix_columns(self.records, prefix, columns), self.n_bytes(columns)
        )

    def vector_lookup(self, prefix: str, *columns: str) -> DataFrame:
        """Like ``record_lookup``, with one row per distinct vector."""
        return broadcast_if_small(
            _prefix_columns(self.distinct, prefix, columns), self.n_bytes(columns)
        )

    def with_ids(self, rows: DataFrame, prefix: str) -> DataFrame:
        """Expand each row to one row per ``<prefix>_id`` that shares its ``<prefix>_vector``."""
        join_key = f"{prefix}_vector"
        if self.most_copies <= scaling.CELL_ROWS:
            return rows.join(self.record_lookup(prefix, "vector", "id"), join_key)
        id_lookup = self.records.selectExpr(
            f"vector AS {join_key}", f"id AS {prefix}_id"
        )
        return balanced_join(materialize(rows), id_lookup, [join_key])


class VectorSpace(NamedTuple):
    """Two catalogs whose vectors use the same dictionary."""

    left: VectorSet
    right: VectorSet
    dictionary: Dictionary

    @property
    def records(self) -> DataFrame:
        """The union of both catalogs' records. Their ``record`` and ``vector`` ids do not collide."""
        return self.left.records.union(self.right.records)

    @property
    def both(self) -> VectorSet:
        """Both catalogs combined into one ``VectorSet``."""
        left, right, _ = self
        totals = (
            getattr(left, name) + getattr(right, name)
            for name in ("n_records", "n_postings", "label_bytes")
        )
        return VectorSet(
            self.records, *totals, max(left.most_copies, right.most_copies)
        )

    @property
    def spark(self) -> SparkSession:
        return self.left.records.sparkSession


def fit_vectors(corpus: DataFrame, keep: str = IN_BOTH_CATALOGS) -> VectorSpace:
    """Fit a dictionary on a ``(side, id, tokens)`` corpus and convert its records to TF-IDF vectors.

    ``keep`` is a SQL predicate on the dictionary that selects the terms to include in the arrays.
    """
    indexed_corpus, n_tokens = _number_records(corpus)
    dictionary = Dictionary.fit(indexed_corpus)
    return _store_vector_space(
        _build_tfidf_vectors(indexed_corpus, n_tokens, dictionary, keep), dictionary
    )


def apply_dictionary(
    corpus: DataFrame, dictionary: Dictionary, keep: str = ANY_TERM
) -> VectorSpace:
    """Build TF-IDF vectors with a previously fitted dictionary, dropping out-of-vocabulary tokens."""
    return _store_vector_space(
        _vectorize_with_dictionary(corpus, dictionary, keep), dictionary
    )


def vectorize(
    records: DataFrame, dictionary: Dictionary, keep: str = ANY_TERM
) -> VectorSet:
    """Like ``apply_dictionary``, for one ``(id, tokens)`` batch. Its files are deleted once it is no longer used."""
    return VectorSet.of(
        _vectorize_with_dictionary(
            records.selectExpr("'right' AS side", "*"), dictionary, keep
        )
    )


def clean_weights(vectors: DataFrame, *keys: str) -> DataFrame:
    """Explode supplied ``terms array<struct<token, weight>>`` into one ``weight`` per vector and ``token``.

    Entries with a null token or a null or non-finite weight are dropped. Duplicate tokens' weights are summed.
    """
    return (
        vectors.selectExpr(*keys, "inline(terms)")
        .filter("token IS NOT NULL AND abs(weight) < double('Infinity')")
        .groupBy(*keys, "token")
        .agg(expr("sum(weight) AS weight"))
    )


def normalize_supplied_vectors(vectors: DataFrame) -> VectorSpace:
    """Build unit vectors from ``(side, id, terms)`` rows with precomputed, possibly negative, weights."""
    indexed_corpus, n_tokens = _number_records(
        vectors.selectExpr("*", "array_compact(terms.token) AS tokens")
    )
    dictionary = Dictionary.fit(indexed_corpus)
    # Scale by the maximum absolute weight so that the squares stay within the range of a double.
    scaled_weight_sql = "weight / max(abs(weight)) OVER (PARTITION BY record) AS weight"
    postings = (
        clean_weights(indexed_corpus.repartition("record"), "record")
        .filter("weight != 0")
        .selectExpr("record", "token", scaled_weight_sql)
        .join(
            dictionary.lookup(
                "token", "df", f"if({IN_BOTH_CATALOGS}, term, NULL) AS term"
            ),
            "token",
        )
    )
    return _store_vector_space(
        _build_unit_vectors(indexed_corpus.drop("terms", "tokens"), postings, n_tokens),
        dictionary,
    )


def join_vector_arrays(
    pairs: DataFrame,
    left: VectorSet,
    right: VectorSet,
    key: str,
    extra_columns: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join both sides' ``terms``, ``weights`` and ``extra_columns`` to ``pairs``, prefixed with the side.

    ``key`` is the join key that ``pairs`` holds for each side: ``id``, ``record`` or ``vector``.
    """
    columns = (key, "terms", "weights", *extra_columns)
    vector_sets = {"left": left, "right": right}
    n_bytes = {side: vectors.n_bytes(columns) for side, vectors in vector_sets.items()}
    smaller, larger = sorted(SIDES, key=n_bytes.get)
    broadcast_pairs = False
    if not fits_broadcast(n_bytes[larger]):
        pairs, pair_bytes = materialize_with_size(pairs)
        broadcast_pairs = fits_broadcast(pair_bytes)

    def join_side(rows: DataFrame, side: str) -> DataFrame:
        join_key = f"{side}_{key}"
        lookup = _prefix_columns(
            (
                vector_sets[side].distinct
                if key == "vector"
                else vector_sets[side].records
            ),
            side,
            columns,
        )
        if broadcast_pairs:
            lookup = lookup.join(
                pairs.select(join_key).hint("broadcast"), join_key, "left_semi"
            )
        return rows.join(broadcast_if_small(lookup, n_bytes[side]), join_key, how)

    if fits_broadcast(n_bytes[smaller]):
        return join_side(join_side(pairs, larger), smaller)
    # The vector that is joined first is shuffled once per pair. Long vectors also appear in many pairs, so
    # join them last and shuffle the other side's vectors instead.
    join_key = f"{larger}_{key}"
    long_keys = materialize_lookup(
        _prefix_columns(
            vector_sets[larger].records.filter(f"size(terms) > {LONG_VECTOR}"),
            larger,
            [key],
        )
    )
    short_pairs = join_side(
        join_side(pairs.join(long_keys, join_key, "left_anti"), larger), smaller
    )
    return short_pairs.unionByName(
        join_side(
            join_side(pairs.join(long_keys, join_key, "left_semi"), smaller), larger
        )
    )


def _prefix_columns(rows: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    return rows.selectExpr(*(f"{column} AS {prefix}_{column}" for column in columns))


def _number_records(corpus: DataFrame) -> tuple[DataFrame, int]:
    """Assign each record a stable surrogate key, and return the result with the total token count."""
    indexed_corpus, stats = measure(
        corpus.selectExpr("monotonically_increasing_id() AS record", "*"),
        n_tokens="sum(array_size(tokens))",
    )
    return indexed_corpus, stats["n_tokens"]


def _vectorize_with_dictionary(
    corpus: DataFrame, dictionary: Dictionary, keep: str
) -> DataFrame:
    indexed_corpus, n_tokens = _number_records(corpus)
    # Avoid shuffling an entire large dictionary for a small batch.
    is_small_batch = n_tokens <= scaling.TASK_ROWS and not fits_broadcast(
        dictionary.n_bytes
    )
    return _build_tfidf_vectors(
        indexed_corpus,
        n_tokens,
        dictionary.restrict(indexed_corpus) if is_small_batch else dictionary,
        keep,
    )


def _build_tfidf_vectors(
    indexed_corpus: DataFrame, n_tokens: int, dictionary: Dictionary, keep: str
) -> DataFrame:
    idf_lookup = dictionary.lookup(
        "token", "df", f"if({keep}, term, NULL) AS term", "idf"
    )
    records = indexed_corpus.select("record", "tokens")
    if fits_broadcast(dictionary.n_bytes):
        # A broadcast join preserves this partitioning, so whole records are shuffled instead of their postings.
        records = records.repartition(
            tasks_for(indexed_corpus.sparkSession, n_tokens), "record"
        )
    postings = (
        token_counts(records, ["record"])
        .join(idf_lookup, "token")
        .filter("idf != 0")
        .selectExpr("record", "df", "term", "occurrences * idf AS weight")
    )
    return _build_unit_vectors(indexed_corpus.drop("tokens"), postings, n_tokens)


def _build_unit_vectors(
    metadata: DataFrame, postings: DataFrame, n_postings: int
) -> DataFrame:
    """Build ``VectorSet`` records from ``(record, df, term, weight)`` rows. Null terms count only towards the norm."""
    n_partitions = tasks_for(metadata.sparkSession, n_postings)
    # Summing from the most frequent term preserves precision in small suffix norms. The ordering is total,
    # so identical records get bitwise identical results.
    window_prefix = "OVER (PARTITION BY record ORDER BY df DESC, term DESC, weight ROWS BETWEEN UNBOUNDED PRECEDING AND"
    entry_sql = "struct(df, term, weight, sqrt(coalesce(kept_after, 0)) AS rest)"
    aggregated = (
        postings.repartition(n_partitions, "record")
        .selectExpr(
            "*",
            f"sum(weight * weight) {window_prefix} CURRENT ROW) AS squares",
            f"sum(if(term IS NULL, 0, weight * weight)) {window_prefix} 1 PRECEDING) AS kept_after",
        )
        .groupBy("record")
        .agg(
            expr("sqrt(max(squares)) AS length"),
            expr(f"count_if(term IS NOT NULL AND df <= {RARE_DF}) AS n_rare"),
            expr(
                f"sort_array(collect_list(if(term IS NULL, NULL, {entry_sql}))) AS entries"
            ),
        )
    )
    vectors = (
        metadata.repartition(n_partitions, "record")
        .hint("shuffle_hash")
        .join(aggregated, "record", "left")
        .selectExpr(
            *metadata.columns,
            "coalesce(length, 0) AS norm",
            "int(coalesce(n_rare, 0)) AS n_rare",
            "coalesce(entries.term, array()) AS terms",
            "coalesce(transform(entries.weight, w -> w / length), array()) AS weights",
            "coalesce(transform(entries.rest, r -> float(r / length)), array()) AS rests",
        )
    )
    return _mark_duplicates(vectors, n_postings)


def _store_vector_space(records: DataFrame, dictionary: Dictionary) -> VectorSpace:
    """Stage the records as a table so that downstream steps read only the side and columns they need."""
    metrics = {side: _size_metrics(records, f"side = '{side}'") for side in SIDES}
    prefixed_metrics = {
        f"{side}_{name}": sql for side in SIDES for name, sql in metrics[side].items()
    }
    records, stats = stage(records, "side", **prefixed_metrics)
    left, right = (
        VectorSet(
            records.filter(f"side = '{side}'"),
            **{name: stats[f"{side}_{name}"] for name in metrics[side]},
        )
        for side in SIDES
    )
    return VectorSpace(left, right, dictionary)


def _size_metrics(records: DataFrame, condition: str) -> dict[str, str]:
    """Return SQL aggregates for the ``VectorSet`` size statistics of the records matching ``condition``."""
    return {
        "n_records": f"count_if({condition})",
        "n_postings": f"sum(if({condition}, size(terms), 0))",
        "label_bytes": f"sum(if({condition}, {row_size_sql(records.drop(*_ARRAY_COLUMNS, *_DERIVED_COLUMNS))}, 0))",
        "most_copies": f"max(if({condition}, copies, 0))",
    }


def _mark_duplicates(vectors: DataFrame, max_group_size: int) -> DataFrame:
    """Add ``vector``, ``copies`` and ``first_id``, identifying duplicate vectors by a 128-bit digest.

    Empty vectors match nothing, so they are never treated as duplicates.
    """
    digests = {
        "digest_a": "xxhash64(terms, weights)",
        "digest_b": "if(size(terms) = 0, record, xxhash64(weights, terms))",
    }
    aggregates = {"vector": "min(record)", "copies": "count(*)", "first_id": "min(id)"}
    group_keys = ["side", *digests]
    vectors = vectors.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in digests.items())
    )
    if max_group_size <= scaling.GROUP_ROWS:
        window = f"OVER (PARTITION BY {', '.join(group_keys[::-1])})"
        partitioned = vectors.repartition(
            tasks_for(vectors.sparkSession, max_group_size), *group_keys
        )
        return partitioned.selectExpr(
            "*", *(f"{sql} {window} AS {name}" for name, sql in aggregates.items())
        ).drop(*digests)

    # A skewed duplicate group could be too large for one task, so shuffle only pre-aggregated digests.
    vectors = materialize(vectors)
    groups = vectors.groupBy(*group_keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    singleton_defaults = {"vector": "record", "copies": "1", "first_id": "id"}
    return (
        vectors.join(
            materialize_lookup(groups.filter("copies > 1")), group_keys, "left"
        )
        .withColumns(
            {
                name: expr(f"coalesce({name}, {value})")
                for name, value in singleton_defaults.items()
            }
        )
        .drop(*digests)
    )
