"""Jobs that incrementally update stored tables from the listing change feed.

Refreshes are idempotent: rerunning with the same ``output_dir`` merges only changes not yet applied.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.operators.changes import StoredCatalog, StoredDictionary, StoredMatches
from shelfmatch.operators.entity_changes import StoredEntities, compare_mappings
from shelfmatch.operators.offers import price_history, build_price_versions
from shelfmatch.operators.similarity import PAIR_KEY
from shelfmatch.operators.text import latest_rows, to_records, tokenize
from shelfmatch.operators.vectors import ANY_TERM, apply_dictionary
from shelfmatch.operators.weighting import Dictionary
from shelfmatch.plans.catalogs import Catalogs
from shelfmatch.sources.scratch import materialize, resolve_output_folder
from shelfmatch.sources.store import write_table
from shelfmatch.sources.tables import read_table


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Merge listing inserts, updates and deletes into the stored catalog, batched by arrival time."""
    catalog = _build_updated_catalog(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir, "catalog_upsert"),
        n_batches,
    )
    catalog.versions.snapshot()
    return catalog.listings()


def idf_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored dictionary from changed listings only, and return token statistics before and after."""
    output_dir = resolve_output_folder(spark, output_dir, "idf_refresh")
    catalogs = Catalogs(spark, data_dir)
    dictionary = StoredDictionary(spark, f"{output_dir}/dictionary", catalogs.stopwords)
    dictionary.add(0, to_records(catalogs.records))
    dictionary.follow(_build_updated_catalog(spark, data_dir, output_dir))
    before_df = dictionary.read(up_to=0).selectExpr("token", "df AS df_before")
    after_df = dictionary.read().selectExpr(
        "token", "df AS df_after", "idf AS idf_after"
    )
    return before_df.join(after_df, "token", "full").fillna(
        0, ["df_before", "df_after"]
    )


def match_table_refresh(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored matches using the fitted dictionary, and report which were added, removed or kept."""
    output_dir = resolve_output_folder(spark, output_dir, "match_table_refresh")
    catalogs = Catalogs(spark, data_dir)
    space = catalogs.vectors(keep=ANY_TERM)
    matches = StoredMatches(
        spark, f"{output_dir}/matches", space, catalogs.stopwords, threshold
    )
    matches.create()
    matches.follow(_build_updated_catalog(spark, data_dir, output_dir))
    before_df = matches.read(up_to=0).withColumnRenamed("similarity", "old_similarity")
    after_df = matches.read().withColumnRenamed("similarity", "new_similarity")
    status_sql = "CASE WHEN old_similarity IS NULL THEN 'added' WHEN new_similarity IS NULL THEN 'removed' ELSE 'kept' END"
    return before_df.join(after_df, PAIR_KEY, "full").selectExpr(
        "*", f"{status_sql} AS status"
    )


def entity_table_refresh(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored record-to-entity mapping, and report which entities split or merged."""
    output_dir = resolve_output_folder(spark, output_dir, "entity_table_refresh")
    catalogs = Catalogs(spark, data_dir)
    space = catalogs.vectors(keep=ANY_TERM)
    entities = StoredEntities(
        spark, f"{output_dir}/entities", space, catalogs.stopwords, threshold
    )
    entities.follow(_build_updated_catalog(spark, data_dir, output_dir))
    return compare_mappings(entities.read(up_to=0), entities.read())


def lowest_price_history(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the full change feed into the ``history`` table: offer count and lowest price per product and period.

    The dictionary is fitted on the initial catalogs. Out-of-order and duplicate updates do not affect the result.
    """
    output_dir = resolve_output_folder(spark, output_dir, "lowest_price_history")
    catalogs = Catalogs(spark, data_dir)
    corpus_df = materialize(catalogs.corpus())
    price_versions_df = build_price_versions(
        catalogs.records.filter("side = 'right'"), catalogs.table("listing_updates")
    )
    tokenized_df = tokenize(price_versions_df, catalogs.stopwords).selectExpr(
        "'right' AS side", "* EXCEPT (text)"
    )
    combined_df = tokenized_df.unionByName(
        corpus_df.filter("side = 'left'"), allowMissingColumns=True
    )
    products, listing_versions, _ = apply_dictionary(
        combined_df, Dictionary.fit(corpus_df), keep="df_left > 0"
    )
    return write_table(
        price_history(products, listing_versions, threshold), f"{output_dir}/history"
    )


def _build_updated_catalog(
    spark: SparkSession, data_dir: str, output_dir: str, n_batches: int = 1
) -> StoredCatalog:
    catalog = StoredCatalog(spark, f"{output_dir}/catalog")
    catalog.create(latest_rows(read_table(spark, data_dir, "right_products")))
    for batch_df in _batch_by_arrival_time(
        read_table(spark, data_dir, "listing_updates"), n_batches
    ):
        catalog.merge(batch_df)
    return catalog


def _batch_by_arrival_time(
    updates_df: DataFrame, n_batches: int
) -> Iterator[DataFrame]:
    """Yield the updates in batches, one per equal-length ``received_at`` interval."""
    min_micros, max_micros = updates_df.selectExpr(
        "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    ).first()
    if min_micros is None:
        return
    interval = (max_micros - min_micros) // n_batches + 1
    for start in range(min_micros, max_micros + 1, interval):
        yield updates_df.filter(
            f"received_at BETWEEN timestamp_micros({start}) AND timestamp_micros({start + interval - 1})"
        )
