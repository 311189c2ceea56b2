"""What the jobs over a data folder share: its two catalogs, stop words and known matches."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from shelfmatch.functions.text import ASCII_WORD
from shelfmatch.operators.text import (
    StopWords,
    create_corpus,
    collect_stopwords_if_small,
    latest_rows,
    to_records,
    tokenize,
)
from shelfmatch.operators.vectors import IN_BOTH_CATALOGS, VectorSpace, fit_vectors
from shelfmatch.sources.tables import read_table


@dataclass
class Catalogs:
    """The tables in a data directory. *Left* is a retailer's products, *right* is sellers' listings."""

    spark: SparkSession
    data_dir: str
    left_table: str | None = "left_products"
    right_table: str = "right_products"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def stopwords(self) -> StopWords:
        return collect_stopwords_if_small(self.table("stop_words"))

    @cached_property
    def rows(self) -> DataFrame:
        """The raw catalog rows, including null and duplicate ids. The left catalog is optional."""
        right = self.table(self.right_table)
        return create_corpus(
            self.table(self.left_table) if self.left_table else right.limit(0), right
        )

    @cached_property
    def records(self) -> DataFrame:
        """The most recently loaded row for each ``side`` and ``id``."""
        return latest_rows(self.rows, ["side", "id"])

    @cached_property
    def gold(self) -> DataFrame:
        """The known matches: distinct ``(left_id, right_id)`` without nulls."""
        return self.table("gold_pairs").dropna().distinct()

    def corpus(self, *columns: Column | str, pattern: str = ASCII_WORD) -> DataFrame:
        """Return ``(side, id, tokens)`` and any extra ``columns`` for every record, with stop words removed."""
        tokenized = tokenize(to_records(self.records), self.stopwords, pattern)
        return tokenized.select("side", "id", "tokens", *columns)

    def vectors(
        self, *columns: Column | str, keep: str = IN_BOTH_CATALOGS
    ) -> VectorSpace:
        """Build TF-IDF vectors for both catalogs, passing the given ``columns`` through to their records."""
        return fit_vectors(self.corpus(*columns), keep)
