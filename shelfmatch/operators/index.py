"""A persisted index of the fitted dictionary and left catalog, reused to score batches of new records."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfmatch.operators.scaling import broadcast_if_small, materialize_with_size
from shelfmatch.operators.similarity import build_prefix_postings
from shelfmatch.operators.vectors import VectorSet, apply_dictionary
from shelfmatch.operators.weighting import Dictionary
from shelfmatch.sources.store import write_once

# Maximum number of keys to push down as a filter, which lets the scan of a sorted table skip non-matching data.
MAX_PUSHED_KEYS = 1_000


class CatalogIndex:
    """The ``dictionary``, ``vectors`` and ``postings`` tables under ``path``, for one ``min_similarity``.

    Missing tables are built from the ``(side, id, tokens)`` rows returned by ``corpus``, which is not called
    if all tables already exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        corpus: Callable[[], DataFrame],
        min_similarity: float,
    ):
        def load_or_build(name: str, build: Callable[[], DataFrame]) -> DataFrame:
            write_once(spark, f"{path}/{name}", build)
            return spark.read.parquet(f"{path}/{name}")

        def build_left_vectors() -> DataFrame:
            # Retain all terms, because a new record may contain any token in the dictionary.
            return apply_dictionary(
                corpus().filter("side = 'left'"), self.dictionary
            ).left.records.orderBy("vector")

        corpus, self._min_similarity = cache(corpus), min_similarity
        self.dictionary = Dictionary.of(
            load_or_build("dictionary", lambda: Dictionary.fit(corpus()).table)
        )
        self._vectors = load_or_build("vectors", build_left_vectors)
        self._postings = load_or_build(
            f"postings-{min_similarity}",
            lambda: build_prefix_postings(self._vectors, min_similarity).orderBy(
                "term"
            ),
        )

    def near(self, batch: VectorSet) -> VectorSet:
        """Return the indexed records that could reach the similarity threshold with a record in ``batch``."""
        postings = _filter_by_keys(
            self._postings,
            "term",
            build_prefix_postings(batch.records, self._min_similarity),
        )
        return VectorSet.of(_filter_by_keys(self._vectors, "vector", postings))


def _filter_by_keys(table: DataFrame, key: str, filter_df: DataFrame) -> DataFrame:
    keys, n_bytes = materialize_with_size(filter_df.select(key).distinct())
    key_rows = keys.take(MAX_PUSHED_KEYS + 1)
    if len(key_rows) <= MAX_PUSHED_KEYS:
        return table.filter(
            expr(f"{key} IN ({', '.join(str(row[key]) for row in key_rows) or 'NULL'})")
        )
    return table.join(broadcast_if_small(keys, n_bytes), key, "left_semi")
