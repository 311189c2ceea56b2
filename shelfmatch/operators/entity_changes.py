"""Incrementally maintain the persisted record-to-entity mapping from a change feed of listings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shelfmatch.operators.changes import StoredCatalog, StoredMatches
from shelfmatch.operators.graph import connected_components
from shelfmatch.operators.scaling import materialize_lookup
from shelfmatch.operators.text import StopWords, latest_rows
from shelfmatch.operators.vectors import VectorSet, VectorSpace
from shelfmatch.sources.scratch import materialize
from shelfmatch.sources.store import BatchTable, write_once

RECORD = ["side", "id"]


class StoredEntities:
    """Persisted mapping from each record to its ``cluster_id``, the minimum ``side:id`` in its connected component.

    Applying a change batch reclusters only the entities that a changed listing leaves or joins. Each batch stores
    the added or reassigned records, plus a tombstone (null ``cluster_id``) for each deleted record. Products are
    deduplicated by vector before matching, so matching two groups of duplicates costs the sum of their sizes rather
    than the product. The dictionary and left catalog come from ``space``, which must retain all terms.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        space: VectorSpace,
        stopwords: StopWords,
        min_similarity: float,
    ):
        """Open the tables under ``path``, creating any missing ones from the initial catalogs."""
        products = space.left.records
        write_once(
            spark, f"{path}/products", lambda: products.select(*RECORD, "first_id")
        )
        self.products = spark.read.parquet(f"{path}/products")
        representatives = products.join(
            self.products.filter("id = first_id"), "id", "left_semi"
        )
        deduplicated = VectorSet.of(
            representatives.withColumns({"vector": col("record"), "copies": lit(1)})
        )
        self.links = StoredMatches(
            spark,
            f"{path}/links",
            space._replace(left=deduplicated),
            stopwords,
            min_similarity,
        )
        self.links.create()
        schema = "side string, id string, cluster_id string, batch int"
        self.mapping = BatchTable(
            spark,
            f"{path}/mapping",
            schema,
            partial(latest_rows, keys=RECORD, order="batch"),
        )
        self.mapping.write(
            0,
            lambda: self._cluster(space.records, self.links.read(0)).selectExpr(
                "*", "0 AS batch"
            ),
        )

    def follow(self, catalog: StoredCatalog) -> None:
        """Apply the catalog's pending change batches to the mapping."""
        self.links.follow(catalog)
        for batch in catalog.batches_after(self.mapping):
            self.mapping.write(
                batch, partial(self._moves, catalog.changed_in(batch), batch)
            )

    def read(self, up_to: int | None = None) -> DataFrame:
        """Return ``(side, id, cluster_id)`` as of batch ``up_to``, or the latest batch by default."""
        return self.mapping.read(up_to).filter("cluster_id IS NOT NULL").drop("batch")

    def _moves(self, changes: DataFrame, batch: int) -> DataFrame:
        listings = changes.selectExpr("'right' AS side", "id", "is_deleted")
        matched_ids = (
            self.links.matches.read_batch(batch)
            .selectExpr("left_id AS first_id")
            .distinct()
        )
        products = self.products.join(
            materialize_lookup(matched_ids), "first_id", "left_semi"
        )
        affected_keys = materialize_lookup(
            listings.select(*RECORD).union(products.select(*RECORD))
        )
        affected_entities = (
            self.mapping.read(batch - 1, keys=affected_keys)
            .select("cluster_id")
            .distinct()
        )
        before = materialize(
            self.read(batch - 1).join(
                materialize_lookup(affected_entities), "cluster_id", "left_semi"
            )
        )

        unchanged = before.join(listings, RECORD, "left_anti").select(*RECORD)
        members = materialize(
            unchanged.union(listings.filter("NOT is_deleted").select(*RECORD))
        )
        member_listings = materialize_lookup(
            members.filter("side = 'right'").selectExpr("id AS right_id")
        )
        after = self._cluster(
            members, self.links.matches.read(batch, keys=member_listings)
        )
        return (
            before.withColumnRenamed("cluster_id", "earlier")
            .join(after, RECORD, "full")
            .filter("NOT cluster_id <=> earlier")
            .selectExpr(*RECORD, "cluster_id", f"{batch} AS batch")
        )

    def _cluster(self, members: DataFrame, links: DataFrame) -> DataFrame:
        edges = materialize(
            links.selectExpr("'left:' || left_id AS a", "'right:' || right_id AS b")
        )
        assignments = materialize(
            members.select(*RECORD)
            .join(self.products, RECORD, "left")
            .withColumn("node", expr("side || ':' || coalesce(first_id, id)"))
            .join(materialize_lookup(connected_components(edges)), "node", "left")
            .selectExpr(*RECORD, "coalesce(component, side || ':' || id) AS component")
        )
        cluster_ids = assignments.groupBy("component").agg(
            expr("min(side || ':' || id) AS cluster_id")
        )
        return assignments.join(materialize_lookup(cluster_ids), "component").select(
            *RECORD, "cluster_id"
        )


def compare_mappings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``(side, id, cluster_id)`` mappings, returning each record's ``old_cluster_id`` and ``new_cluster_id``.

    The flags consider only records present in both mappings. ``is_split`` means the record's old entity is spread
    across several new ones, and ``is_merged`` means its new entity contains records from several old ones.
    """
    old_col = "old_cluster_id"
    new_col = "new_cluster_id"
    renamed = before.withColumnRenamed("cluster_id", old_col), after.withColumnRenamed(
        "cluster_id", new_col
    )
    records = materialize(DataFrame.join(*renamed, RECORD, "full"))
    common_records = flagged = records.dropna(subset=[old_col, new_col])
    for flag, group_col, other_col in (
        ("is_split", old_col, new_col),
        ("is_merged", new_col, old_col),
    ):
        entities = (
            common_records.groupBy(group_col)
            .agg(expr(f"min({other_col}) != max({other_col}) AS {flag}"))
            .filter(flag)
        )
        flagged = flagged.join(materialize_lookup(entities), group_col, "left")
    added_or_deleted = records.filter(f"{old_col} IS NULL OR {new_col} IS NULL")
    return flagged.unionByName(added_or_deleted, allowMissingColumns=True).selectExpr(
        *RECORD,
        old_col,
        new_col,
        "is_split IS TRUE AS is_split",
        "is_merged IS TRUE AS is_merged",
    )
