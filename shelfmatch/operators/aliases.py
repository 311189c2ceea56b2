"""Resolve spelling variants of a name to a canonical name by majority vote among similar records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from shelfmatch.operators.graph import connected_components
from shelfmatch.operators.scaling import (
    materialize_lookup,
    balanced_join,
    top_per_group,
)
from shelfmatch.operators.similarity import self_join_vectors
from shelfmatch.operators.vectors import VectorSet
from shelfmatch.sources.scratch import materialize


def resolve_names(vectors: VectorSet, min_similarity: float) -> DataFrame:
    """Return ``(name, n_records, n_votes, alias_of, canonical)`` for each distinct ``name``, ignoring null names.

    Each named record casts one vote for the name of every other similar record. A name is an alias of another name
    that gets the majority of its votes and appears in more records. ``canonical`` is the end of the alias chain.
    """
    name_counts = materialize(
        vectors.records.dropna(subset="name")
        .groupBy("vector", "name")
        .agg(expr("count(*) AS n"))
    )
    pairs = materialize(
        self_join_vectors(vectors, min_similarity).select("left_vector", "right_vector")
    )
    neighbours = pairs.toDF("vector", "other").unionByName(
        pairs.toDF("other", "vector").filter("vector != other")
    )
    name_stats = materialize_lookup(_count_votes(name_counts, neighbours))
    aliases = materialize(
        _votes(name_counts, neighbours)
        .join(name_stats, "name")
        .join(
            name_stats.selectExpr("name AS alias_of", "n_records AS n_preferred"),
            "alias_of",
        )
        .filter("2 * n_for > n_votes AND n_preferred > n_records")
        .select("name", "alias_of")
    )
    # Record counts increase along an alias chain, so each component's most frequent name is its only non-alias.
    components = materialize(
        connected_components(aliases.toDF("a", "b"))
        .toDF("name", "family")
        .join(name_stats, "name")
    )
    canonical_names = materialize_lookup(
        components.groupBy("family").agg(expr("max_by(name, n_records) AS canonical"))
    )
    resolved = aliases.join(
        components.join(canonical_names, "family").select("name", "canonical"), "name"
    )
    return name_stats.join(materialize_lookup(resolved), "name", "left").withColumn(
        "canonical", coalesce("canonical", "name")
    )


def _count_votes(held: DataFrame, near: DataFrame) -> DataFrame:
    """Return ``(name, n_records, n_votes)`` from the per-vector name counts ``held`` and the similar pairs ``near``.

    A vector paired with itself represents duplicate records. One of them is the voter, which is excluded.
    """
    vector_counts = materialize_lookup(
        held.groupBy(expr("vector AS other")).agg(expr("sum(n) AS n_named"))
    )
    neighbour_counts = (
        near.join(vector_counts, "other")
        .groupBy("vector")
        .agg(expr("sum(n_named - int(vector = other)) AS n_near"))
    )
    return (
        held.join(materialize_lookup(neighbour_counts), "vector", "left")
        .groupBy("name")
        .agg(
            expr("sum(n) AS n_records"), expr("coalesce(sum(n * n_near), 0) AS n_votes")
        )
    )


def _votes(held: DataFrame, near: DataFrame) -> DataFrame:
    """Return ``(name, alias_of, n_for)``, the votes each name casts for other names that could win a majority.

    A winning name must have a majority among the duplicates of some vector, excluding the voter, so it is one of
    that vector's two most frequent names. Pruning to those avoids pairing up all rare names in a large duplicate group.
    """
    top_names = materialize_lookup(
        top_per_group(held, "vector", "n DESC, name", 2).select("name").distinct()
    )
    candidates = held.join(top_names, "name", "left_semi").selectExpr(
        "vector AS other", "name AS alias_of", "n"
    )
    candidate_counts = (
        balanced_join(near, candidates, ["other"])
        .groupBy("vector", "alias_of")
        .agg(expr("sum(n) AS n_around"))
    )
    votes = balanced_join(held, materialize(candidate_counts), ["vector"]).filter(
        "name != alias_of"
    )
    return votes.groupBy("name", "alias_of").agg(expr("sum(n * n_around) AS n_for"))
