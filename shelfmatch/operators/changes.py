"""Tables that are maintained incrementally from a change feed of listings.

``StoredCatalog`` decides which updates take effect and stores each accepted set as a numbered batch.
The dictionary and the match table then apply the batches they have not yet processed. Every step is
idempotent and can be retried after an interruption.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfmatch.operators.scaling import materialize_lookup
from shelfmatch.operators.similarity import similarity_join
from shelfmatch.operators.text import StopWords, latest_rows, to_records, tokenize
from shelfmatch.operators.vectors import VectorSpace, vectorize
from shelfmatch.operators.weighting import DISTINCT_TOKENS_SQL, Dictionary
from shelfmatch.sources.scratch import measure
from shelfmatch.sources.store import BatchTable

CONTENT_COLUMNS = ("title", "description", "manufacturer", "price")
# Sort key for the versions of a listing. Both fields are null in the initial load, so any update supersedes it.
VERSION_SQL = "struct(effective_at, update_id)"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each listing's latest update, by ``changed_at`` (or ``received_at`` if null) and then ``update_id``."""
    timestamped_updates = updates.selectExpr(
        "id",
        *CONTENT_COLUMNS,
        "is_deleted",
        "coalesce(changed_at, received_at) AS effective_at",
        "update_id",
    )
    return latest_rows(timestamped_updates, order=VERSION_SQL)


class StoredCatalog:
    """A catalog that supports upserts. Deletes leave a tombstone, so a late-arriving older update cannot undo them."""

    def __init__(self, spark: SparkSession, path: str):
        content_schema = ", ".join(f"{name} string" for name in CONTENT_COLUMNS)
        self.versions = BatchTable(
            spark,
            f"{path}/listings",
            f"id string, {content_schema}, is_deleted boolean, effective_at timestamp, update_id bigint",
            fold=lambda rows: latest_rows(rows, order=VERSION_SQL),
        )
        self.without_id = BatchTable(
            spark,
            f"{path}/updates_without_id",
            f"update_id bigint, is_deleted boolean, {content_schema}, changed_at timestamp, received_at timestamp",
            fold=lambda rows: rows.dropDuplicates(["update_id"]),
        )

    def create(self, products: DataFrame) -> None:
        """Write the initial catalog, one row per id, unless it already exists."""
        metadata_defaults = (
            "false AS is_deleted",
            "timestamp(NULL) AS effective_at",
            "bigint(NULL) AS update_id",
        )
        self.versions.write(
            0, lambda: products.selectExpr("id", *CONTENT_COLUMNS, *metadata_defaults)
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates that are newer than the stored version. Updates with a null id are quarantined."""
        updates, stats = measure(updates, n_without_id="count_if(id IS NULL)")
        if stats["n_without_id"]:
            self.without_id.append(updates.filter("id IS NULL").drop("id"))
        stored_versions = self.versions.read(
            keys=materialize_lookup(updates.select("id").distinct())
        )
        newer_updates, stats = measure(
            get_latest_updates(updates)
            .join(
                stored_versions.selectExpr("id", f"{VERSION_SQL} AS stored"),
                "id",
                "left",
            )
            .filter(f"stored IS NULL OR {VERSION_SQL} > stored")
            .drop("stored")
        )
        if stats["n_rows"]:
            self.versions.append(newer_updates)

    def listings(self) -> DataFrame:
        """Return the current listings, each with the ``update_id`` that produced it, if any."""
        return (
            self.versions.read()
            .filter("NOT is_deleted")
            .select("id", *CONTENT_COLUMNS, "update_id")
        )

    def changed_in(self, batch: int) -> DataFrame:
        """Return the versions written in ``batch``, including tombstones."""
        return self.versions.read_batch(batch)

    def replaced_in(self, batch: int) -> DataFrame:
        """Return the previous versions of the listings that ``batch`` updated or deleted."""
        return self.versions.read(
            up_to=batch - 1, keys=self.changed_in(batch).select("id")
        ).filter("NOT is_deleted")

    def batches_after(self, downstream_table: BatchTable) -> list[int]:
        """Return the change batches that ``downstream_table`` has not yet processed."""
        last_processed = max(downstream_table.batches(), default=0)
        return [batch for batch in self.versions.batches() if batch > last_processed]


class StoredDictionary:
    """Document frequencies stored as per-batch deltas. The row with a null token holds the record count."""

    def __init__(self, spark: SparkSession, path: str, stopwords: StopWords):
        self.stopwords = stopwords
        self.counts = BatchTable(
            spark, path, "token string, df bigint", fold=_sum_df_deltas
        )

    def add(self, batch: int, records: DataFrame) -> None:
        """Add the document frequencies of new records, which must have a ``text`` column."""
        self.counts.write(
            batch, lambda: self._differences(records.selectExpr("text", "1 AS df"))
        )

    def follow(self, catalog: StoredCatalog) -> None:
        """Apply pending catalog batches, adding counts for new versions and subtracting those of replaced ones."""
        for batch in catalog.batches_after(self.counts):
            added = (
                catalog.changed_in(batch)
                .filter("NOT is_deleted")
                .selectExpr("*", "1 AS df")
            )
            signed_records = to_records(
                added.unionByName(
                    catalog.replaced_in(batch).selectExpr("*", "-1 AS df")
                )
            )
            self.counts.write(batch, partial(self._differences, signed_records))

    def read(self, up_to: int | None = None) -> DataFrame:
        """Return ``(token, df, idf)`` as of batch ``up_to``, or the latest batch by default."""
        counts, stats = measure(self.counts.read(up_to), n_records="max(df)")
        return counts.filter("token IS NOT NULL").selectExpr(
            "token", "df", f"{stats['n_records']}L / df AS idf"
        )

    def _differences(self, signed_records: DataFrame) -> DataFrame:
        return _sum_df_deltas(
            tokenize(signed_records, self.stopwords).selectExpr(
                DISTINCT_TOKENS_SQL, "df"
            )
        )


def load_dictionary(spark: SparkSession, path: str) -> Dictionary:
    """Load the dictionary at ``path``: a fitted ``(token, df, idf)`` table, or the latest ``StoredDictionary``."""
    stored_dictionary = StoredDictionary(spark, path, stopwords=())
    return Dictionary.load(
        stored_dictionary.read()
        if stored_dictionary.counts.batches()
        else spark.read.parquet(path)
    )


def _sum_df_deltas(differences: DataFrame) -> DataFrame:
    return differences.groupBy("token").agg(expr("sum(df) AS df")).filter("df != 0")


class StoredMatches:
    """Incrementally maintained matches for a changing right catalog, using the dictionary and left side of ``space``.

    A batch holds all matches of its changed listings, plus a tombstone row with a null ``left_id`` for each
    of them, so a listing's latest batch supersedes its earlier ones. The left vectors must keep all terms.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        space: VectorSpace,
        stopwords: StopWords,
        min_similarity: float,
    ):
        self.space = space
        self.stopwords = stopwords
        self.min_similarity = min_similarity
        schema = "left_id string, right_id string, similarity double, batch int"
        self.matches = BatchTable(spark, path, schema, fold=_latest_batch_per_listing)

    def create(self) -> None:
        """Write the matches of the initial catalogs, unless they already exist."""
        left, right, _ = self.space
        self.matches.write(
            0,
            lambda: similarity_join(left, right, self.min_similarity).selectExpr(
                "*", "0 AS batch"
            ),
        )

    def follow(self, catalog: StoredCatalog) -> None:
        """Apply pending catalog batches, rescoring only the changed listings."""
        for batch in catalog.batches_after(self.matches):
            self.matches.write(
                batch, partial(self._rescore, catalog.changed_in(batch), batch)
            )

    def read(self, up_to: int | None = None) -> DataFrame:
        """Return ``(left_id, right_id, similarity)`` as of batch ``up_to``, or the latest batch by default."""
        return self.matches.read(up_to).drop("batch")

    def _rescore(self, changed_listings: DataFrame, batch: int) -> DataFrame:
        tokens = tokenize(
            to_records(changed_listings.filter("NOT is_deleted")), self.stopwords
        ).select("id", "tokens")
        listing_vectors = vectorize(tokens, self.space.dictionary, keep="df_left > 0")
        tombstones = changed_listings.selectExpr("string(NULL)", "id", "double(NULL)")
        matches = similarity_join(self.space.left, listing_vectors, self.min_similarity)
        return matches.union(tombstones).selectExpr("*", f"{batch} AS batch")


def _latest_batch_per_listing(rows: DataFrame) -> DataFrame:
    latest_batches = rows.groupBy("right_id").agg(expr("max(batch) AS batch"))
    return (
        rows.filter("left_id IS NOT NULL")
        .join(latest_batches, ["right_id", "batch"])
        .select(*rows.columns)
    )
