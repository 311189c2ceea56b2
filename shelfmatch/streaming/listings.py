"""Streaming jobs that consume the listing change feed.

The dictionary is static: updates never change it, and out-of-vocabulary tokens are dropped before scoring.
The matching jobs persist it with the left catalog in their folder, and reload both on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmatch.functions.time import to_utc_date
from shelfmatch.operators.changes import VERSION_SQL, get_latest_updates
from shelfmatch.operators.index import CatalogIndex
from shelfmatch.operators.neighbours import best_records
from shelfmatch.operators.similarity import similar_vectors, similarity_join
from shelfmatch.operators.text import latest_rows, to_records, tokenize
from shelfmatch.operators.vectors import VectorSet, vectorize
from shelfmatch.operators.weighting import Dictionary
from shelfmatch.plans.catalogs import Catalogs
from shelfmatch.sources.scratch import materialize
from shelfmatch.sources.store import BatchTable
from shelfmatch.streaming.base import StreamJob

_HAS_CONTENT = "id IS NOT NULL AND NOT is_deleted"


class _MatchingJob(StreamJob):
    feed = "listing_updates"

    def __init__(self, catalogs: Catalogs, folder: str, threshold: float = 0.5):
        super().__init__(catalogs, folder)
        self.stopwords = catalogs.stopwords
        self.threshold = threshold
        self.index = CatalogIndex(
            self.spark,
            f"{folder}/index",
            lambda: materialize(catalogs.corpus()),
            threshold,
        )

    def _vectorize(self, updates_df: DataFrame, id_expr: str) -> VectorSet:
        tokens_df = tokenize(
            to_records(updates_df.filter(_HAS_CONTENT)), self.stopwords
        )
        return vectorize(
            tokens_df.selectExpr(f"{id_expr} AS id", "tokens"),
            self.index.dictionary,
            keep="df_left > 0",
        )


class ListingMatches(_MatchingJob):
    """Match every listing version against the left catalog, and append its matches to a log."""

    event_id = "update_id"

    @property
    def log(self) -> BatchTable:
        schema = "update_id bigint, left_id string, right_id string, similarity double"
        return BatchTable(self.spark, f"{self.folder}/matches", schema)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.write(batch_id, lambda: self._matches(batch_df))

    def result(self) -> DataFrame:
        """Return the matches of all listing versions, including superseded ones."""
        return self.log.read()

    def _matches(self, updates_df: DataFrame) -> DataFrame:
        update_vectors = self._vectorize(updates_df, "struct(update_id, id)")
        return similarity_join(
            self.index.near(update_vectors), update_vectors, self.threshold
        ).selectExpr(
            "right_id.update_id", "left_id", "right_id.id AS right_id", "similarity"
        )


class CurrentLinks(_MatchingJob):
    """Upsert each changed listing's link to its best-matching product.

    Each link is stored with its listing's version, and reads keep the latest version. Stale and duplicate
    updates therefore have no effect, and a delete is stored as a tombstone that hides the listing.
    """

    @property
    def links(self) -> BatchTable:
        schema = (
            "id string, effective_at timestamp, update_id bigint, is_deleted boolean, "
            "left_id string, similarity double"
        )
        return BatchTable(
            self.spark,
            f"{self.folder}/links",
            schema,
            lambda df: latest_rows(df, order=VERSION_SQL),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.links.write(batch_id, lambda: self._relink(batch_df))

    def result(self) -> DataFrame:
        """Return the links of non-deleted listings; ``left_id`` is null if no product meets the threshold."""
        active_df = self.links.read().filter("NOT is_deleted")
        return active_df.selectExpr(
            "id AS right_id", "update_id", "left_id", "similarity"
        )

    def _relink(self, updates_df: DataFrame) -> DataFrame:
        latest_df = materialize(get_latest_updates(updates_df))
        listings = self._vectorize(latest_df, "id")
        candidates = self.index.near(listings)
        best_df = best_records(
            similar_vectors(listings, candidates, self.threshold), candidates, 1
        )
        links_df = listings.with_ids(best_df, "left").selectExpr(
            "left_id AS id", "right_id AS left_id", "similarity"
        )
        return latest_df.select("id", "effective_at", "update_id", "is_deleted").join(
            links_df, "id", "left"
        )


class VocabularyDrift(StreamJob):
    """Track the daily out-of-vocabulary rate of incoming text, to show when the dictionary needs refitting."""

    feed = "listing_updates"
    event_id = "update_id"

    def __init__(self, catalogs: Catalogs, folder: str):
        super().__init__(catalogs, folder)
        self.stopwords = catalogs.stopwords
        self.dictionary = Dictionary.fit(catalogs.corpus())
        self.days = self._counts_table(
            "drift", "day date", ["n_updates", "n_affected", "n_tokens", "n_unknown"]
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        update_counts_df = (
            tokenize(to_records(batch_df.filter(_HAS_CONTENT)), self.stopwords)
            .withColumn("day", to_utc_date("coalesce(changed_at, received_at)"))
            .selectExpr("update_id", "day", "explode_outer(tokens) AS token")
            .join(self.dictionary.lookup("token", "term"), "token", "left")
            .groupBy("update_id", "day")
            .agg(
                expr("count(token) AS n_tokens"),
                expr("count(token) - count(term) AS n_unknown"),
            )
            .selectExpr(
                "day",
                "1 AS n_updates",
                "int(n_unknown > 0) AS n_affected",
                "n_tokens",
                "n_unknown",
            )
        )
        self.days.write(batch_id, lambda: self.days.fold(update_counts_df))

    def result(self) -> DataFrame:
        """Return one row per UTC day with listing changes. Late updates are counted by event time."""
        return self.days.read().selectExpr(
            "*", "try_divide(n_unknown, n_tokens) AS unknown_share"
        )
