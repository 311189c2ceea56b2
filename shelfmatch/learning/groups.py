"""Cluster products into broad categories with spherical k-means on token vectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmatch.operators.scaling import materialize_lookup, tasks_for, top_per_group
from shelfmatch.sources.scratch import materialize, measure


def cluster_records(
    corpus: DataFrame,
    n_clusters: int = 32,
    n_features: int = 2**14,
    n_keywords: int = 5,
) -> DataFrame:
    """Cluster a ``(side, id, tokens)`` corpus and return ``(side, id, group_id, keywords)`` for each record.

    Tokens are hashed into ``n_features`` buckets, so model size is independent of vocabulary size. IDF is
    log-scaled because common words indicate the category, while rare, product-specific words average out
    in a centroid. Only records with no tokens get a null ``group_id``.
    """
    corpus, stats = measure(
        corpus.selectExpr("side", "id", "array_distinct(tokens) AS tokens"),
        n="sum(size(tokens))",
    )
    null_cluster_exprs = ("int(NULL) AS group_id", "string(NULL) AS keywords")
    unclustered = corpus.filter("size(tokens) = 0").selectExpr(
        "side", "id", *null_cluster_exprs
    )
    if not stats["n"]:
        return unclustered

    # A deterministic row order makes the seeded initialization, and therefore the clusters, reproducible.
    ordered = (
        corpus.filter("size(tokens) > 0")
        .repartition(tasks_for(corpus.sparkSession, stats["n"] / 4), "side", "id")
        .sortWithinPartitions("side", "id")
    )
    hashed = materialize(
        HashingTF(
            numFeatures=n_features, inputCol="tokens", outputCol="counts"
        ).transform(ordered)
    )
    doc_freq = np.maximum(IDF(inputCol="counts").fit(hashed).docFreq, 1)
    idf_scaler = ElementwiseProduct(
        scalingVec=np.log1p(stats["n_rows"] / doc_freq),
        inputCol="counts",
        outputCol="features",
    )
    vectors = idf_scaler.transform(hashed)
    model = KMeans(
        k=n_clusters,
        distanceMeasure="cosine",
        maxIter=15,
        seed=0,
        predictionCol="group_id",
    ).fit(vectors)
    clustered = materialize(
        model.transform(vectors).select("side", "id", "group_id", "tokens")
    )
    with_keywords = clustered.join(
        materialize_lookup(_extract_cluster_keywords(clustered, n_keywords)), "group_id"
    )
    return unclustered.union(with_keywords.select(*unclustered.columns))


def _extract_cluster_keywords(clustered: DataFrame, n_keywords: int) -> DataFrame:
    """Return each cluster's most distinctive tokens: those frequent within the cluster and rare outside it."""
    counts = (
        clustered.selectExpr("group_id", "explode(tokens) AS token")
        .groupBy("group_id", "token")
        .count()
    )
    scored = counts.selectExpr(
        "*", "count / sum(count) OVER (PARTITION BY token) * count AS score"
    )
    return (
        top_per_group(scored, "group_id", "score DESC, token", n_keywords)
        .groupBy("group_id")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(rank, token))).token, ' ') AS keywords"
            )
        )
    )
