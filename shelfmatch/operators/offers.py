"""Price comparison and price history for matching listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmatch.functions.text import parse_price
from shelfmatch.operators.intervals import (
    ALWAYS,
    NEVER,
    aggregate_over_time,
    add_interval_stop,
)
from shelfmatch.operators.scaling import (
    materialize_lookup,
    balanced_join,
    top_per_group,
)
from shelfmatch.operators.similarity import VECTOR_PAIR_KEY, similar_vectors
from shelfmatch.operators.text import to_records
from shelfmatch.operators.vectors import VectorSet
from shelfmatch.sources.scratch import materialize, stage


def compare_prices(
    products: VectorSet, listings: VectorSet, min_similarity: float
) -> DataFrame:
    """Return the offer count, min and max price, and number of cheaper offers for each product with offers.

    Each record's ``price`` must be positive or null. An offer is a matching listing with a price.
    Offers are counted per distinct price, and the products' own prices are looked up in the cumulative
    counts, which avoids joining duplicate records pairwise.
    """
    price_counts = (
        listings.records.filter("price IS NOT NULL")
        .groupBy(expr("vector AS right_vector"), "price")
        .count()
    )
    matches = materialize(
        similar_vectors(products, listings, min_similarity).select(*VECTOR_PAIR_KEY)
    )
    offers = balanced_join(matches, price_counts, ["right_vector"])
    product_prices = products.records.selectExpr(
        "vector", "coalesce(price, 0) AS rung", "id AS left_id", "price AS own_price"
    )
    full_window = "OVER (PARTITION BY vector)"
    running_window = "OVER (PARTITION BY vector ORDER BY rung)"
    price_stats = (
        offers.selectExpr("left_vector AS vector", "price AS rung", "price", "count")
        .union(product_prices.selectExpr("vector", "rung", "NULL", "0L"))
        .groupBy("vector", "rung")
        .agg(expr("sum(count) AS n"), expr("max(price) AS offered"))
        .selectExpr(
            "vector",
            "rung",
            f"sum(n) {full_window} AS n_offers",
            f"min(offered) {full_window} AS min_price",
            f"max(offered) {full_window} AS max_price",
            f"if(rung > 0, sum(n) {running_window} - n, NULL) AS n_cheaper",
        )
        .filter("n_offers > 0")
    )
    return product_prices.join(
        materialize_lookup(price_stats), ["vector", "rung"]
    ).drop("vector", "rung")


def build_price_versions(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``(id, text, price, start, stop)`` for each listing version that has a valid price.

    Times are in microseconds. Rows in ``listings`` have an unbounded start. An update takes effect at
    ``changed_at``, falling back to ``received_at``, and ties are broken by highest ``update_id``. Rows with a
    null ``id`` are ignored.
    """
    start_sql = f"coalesce(unix_micros(changed_at), unix_micros(received_at), {ALWAYS}) AS start"
    records = to_records(
        listings.unionByName(updates, allowMissingColumns=True)
    ).filter("id IS NOT NULL")
    changes = records.select(
        "id",
        "text",
        parse_price().alias("price"),
        "is_deleted",
        "update_id",
        expr(start_sql),
    )
    versions, _ = stage(
        top_per_group(changes, "id, start", "update_id DESC NULLS LAST", 1)
    )
    return (
        versions.filter("price IS NOT NULL AND is_deleted IS NOT TRUE")
        .join(
            materialize_lookup(add_interval_stop(versions.select("id", "start"), "id")),
            ["id", "start"],
        )
        .select("id", "text", "price", "start", "stop")
    )


def price_history(
    products: VectorSet, versions: VectorSet, min_similarity: float
) -> DataFrame:
    """Return ``(left_id, period, valid_from, valid_to, n_offers, min_price)`` for each product with offers.

    ``versions`` is the vectorized output of ``build_price_versions``. A period lasts while a product has offers
    and their count and minimum price are unchanged. ``valid_to`` is exclusive, and an unbounded end is null.
    Duplicate products share the same history.
    """
    grouped_versions = versions.records.groupBy(
        expr("vector AS right_vector"), expr("price AS min_price"), "start", "stop"
    )
    matches = materialize(
        similar_vectors(products, versions, min_similarity).select(*VECTOR_PAIR_KEY)
    )
    offers = materialize(
        balanced_join(
            matches,
            grouped_versions.agg(expr("count(*) AS n_offers")),
            ["right_vector"],
        )
    )
    periods = aggregate_over_time(
        offers, "left_vector", {"n_offers": "sum", "min_price": "min"}
    )
    return products.with_ids(periods, "left").selectExpr(
        "left_id",
        "period",
        f"timestamp_micros(nullif(start, {ALWAYS})) AS valid_from",
        f"timestamp_micros(nullif(stop, {NEVER})) AS valid_to",
        "n_offers",
        "min_price",
    )
