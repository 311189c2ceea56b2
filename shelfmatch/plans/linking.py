"""Record linkage and entity resolution jobs: top-k candidates, links and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from shelfmatch.functions.text import normalize_manufacturer, parse_price
from shelfmatch.operators import explanations
from shelfmatch.operators.aliases import resolve_names
from shelfmatch.operators.assignment import find_max_weight_matching
from shelfmatch.operators.cohesion import cluster_by_cohesion
from shelfmatch.operators.entities import (
    find_bridge_matches,
    cluster_records,
    merge_clusters,
)
from shelfmatch.operators.neighbours import link_records, mutual_best, nearest_records
from shelfmatch.operators.offers import compare_prices
from shelfmatch.operators.one_to_one import select_greedy_links
from shelfmatch.operators.similarity import similar_vectors
from shelfmatch.operators.text import tokenize
from shelfmatch.operators.vectors import IN_SEVERAL_RECORDS, apply_dictionary
from shelfmatch.operators.weighting import Dictionary
from shelfmatch.plans.catalogs import Catalogs
from shelfmatch.sources.scratch import materialize, resolve_output_folder
from shelfmatch.sources.store import write_table


def top_matches_per_product(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the ``k`` most similar listings for each left product, for manual review."""
    left, right, _ = Catalogs(spark, data_dir).vectors()
    return nearest_records(left, right, k)


def catalog_search(
    spark: SparkSession, data_dir: str, k: int = 10, threshold: float = 0.1
) -> DataFrame:
    """Return the top ``k`` listings for each query, using ``text_pairs.left_text`` as the queries."""
    catalogs = Catalogs(spark, data_dir)
    corpus_df = materialize(catalogs.corpus())
    queries_df = catalogs.table("text_pairs").selectExpr(
        "'left' AS side", "string(pair_id) AS id", "left_text AS text"
    )
    search_corpus_df = (
        tokenize(queries_df, catalogs.stopwords)
        .drop("text")
        .unionByName(corpus_df.filter("side = 'right'"))
    )
    queries, listings, _ = apply_dictionary(
        search_corpus_df, Dictionary.fit(corpus_df), keep="df_right > 0"
    )
    hits_df = nearest_records(queries, listings, k, threshold)
    return hits_df.selectExpr(
        "bigint(left_id) AS pair_id", "rank", "right_id", "similarity"
    )


def link_listings(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Link each listing to its best-matching product, if any, with the candidate count and second-best score."""
    products, listings, _ = Catalogs(spark, data_dir).vectors()
    return link_records(listings, products, threshold).selectExpr(
        "left_id AS right_id",
        "n_candidates",
        "right_id AS left_id",
        "similarity",
        "second_similarity",
    )


def mutual_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mutual nearest neighbours, which are high-confidence links that need no threshold."""
    left, right, _ = Catalogs(spark, data_dir).vectors()
    return mutual_best(left, right)


def one_to_one_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Select one-to-one links greedily from the candidate pairs, in descending order of similarity."""
    space = Catalogs(spark, data_dir).vectors()
    return select_greedy_links(
        similar_vectors(space.left, space.right, threshold), space
    )


def best_assignment(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Select the one-to-one links that maximize total similarity, within a tolerance of 0.001."""
    space = Catalogs(spark, data_dir).vectors()
    return find_max_weight_matching(
        similar_vectors(space.left, space.right, threshold), space
    )


def unmatched_records(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return records with no match in the other catalog, along with the reason."""
    return explanations.explain_unmatched_records(
        Catalogs(spark, data_dir).vectors(), threshold
    )


def bundle_listings(
    spark: SparkSession, data_dir: str, min_part: float = 0.25
) -> DataFrame:
    """Find listings that bundle two different products and so transitively link unrelated entities."""
    products, listings, _ = Catalogs(spark, data_dir).vectors()
    bundles_df = explanations.find_bundle_records(listings, products, min_part)
    return bundles_df.toDF(
        "right_id", "first_left_id", "second_left_id", "first_part", "second_part"
    )


def matched_price_comparison(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compare each product's price with the valid prices of its matching listings."""
    products, listings, _ = Catalogs(spark, data_dir).vectors(
        parse_price().alias("price")
    )
    return compare_prices(products, listings, threshold)


def entity_clusters(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Resolve both catalogs into entities, defined as the connected components of the match graph."""
    clustered_df = cluster_records(Catalogs(spark, data_dir).vectors(), threshold)
    return clustered_df.select("side", "id", "cluster_id", "cluster_size")


def cluster_bridges(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find bridge edges in the match graph for review, with the number of records each would disconnect if removed."""
    return find_bridge_matches(Catalogs(spark, data_dir).vectors(), threshold)


def merged_entities(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one merged product per entity to the ``master`` table, and each record's entity to ``mapping``."""
    output_dir = resolve_output_folder(spark, output_dir, "merged_entities")
    space = Catalogs(spark, data_dir).vectors("title", "manufacturer")
    members_df = materialize(
        cluster_records(space, threshold).select(
            "side", "id", "cluster_id", "title", "manufacturer"
        )
    )
    write_table(members_df.drop("title", "manufacturer"), f"{output_dir}/mapping")
    return write_table(merge_clusters(members_df), f"{output_dir}/master")


def cohesive_entities(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate and link both catalogs into entities with high overall intra-cluster similarity.

    Unlike in ``entity_clusters``, a bundle does not transitively link different products. Each record's entity
    is written to the ``mapping`` table.
    """
    vectors = Catalogs(spark, data_dir).vectors(keep=IN_SEVERAL_RECORDS).both
    output_dir = resolve_output_folder(spark, output_dir, "cohesive_entities")
    return write_table(cluster_by_cohesion(vectors, threshold), f"{output_dir}/mapping")


def manufacturer_aliases(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    output_dir: str | None = None,
) -> DataFrame:
    """Map manufacturer aliases to canonical names by voting among similar records, and write the ``names`` table."""
    name_col = nullif(normalize_manufacturer(), lit("")).alias("name")
    vectors = Catalogs(spark, data_dir).vectors(name_col, keep=IN_SEVERAL_RECORDS).both
    output_dir = resolve_output_folder(spark, output_dir, "manufacturer_aliases")
    return write_table(resolve_names(vectors, threshold), f"{output_dir}/names")
