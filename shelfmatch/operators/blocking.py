"""Token blocking: generate candidate pairs from rare tokens only.

A token that occurs in at most ``max_df`` records generates at most ``max_df ** 2 / 4`` pairs, so the work
scales linearly with catalog size and there are no hot join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmatch.operators.reports import explode_values, pad_missing_groups
from shelfmatch.operators.scaling import tasks_for
from shelfmatch.operators.similarity import (
    VECTOR_PAIR_KEY,
    expand_to_record_pairs,
    score_vectors,
)
from shelfmatch.operators.vectors import VectorSet, VectorSpace, join_vector_arrays


def find_rare_token_pairs(space: VectorSpace, max_df: int) -> DataFrame:
    """Return pairs that share a rare token, with ``n_rare`` and ``n_shared`` token counts and full ``similarity``."""
    left, right, _ = space
    pairs = (
        _get_rare_token_postings(left, space, max_df, "vector AS left_vector")
        .join(
            _get_rare_token_postings(right, space, max_df, "vector AS right_vector"),
            "term",
        )
        .repartition(
            tasks_for(space.spark, left.n_postings + right.n_postings), *VECTOR_PAIR_KEY
        )
        .groupBy(*VECTOR_PAIR_KEY)
        .agg(expr("count(*) AS n_rare"))
    )
    return expand_to_record_pairs(
        score_vectors(pairs, left, right), left, right, "n_rare", "n_shared"
    )


def compute_blocking_curve(
    space: VectorSpace, gold: DataFrame, max_dfs: Sequence[int]
) -> DataFrame:
    """Compute the candidate count, retained gold pairs, recall and reduction ratio for each ``max_df``.

    Rare tokens have short posting lists. Each left vector unions its tokens' lists within a single row,
    so candidate pairs are counted without being shuffled.
    """
    left, right, dictionary = space
    posting_lists = (
        right.records.selectExpr("record", "explode(terms) AS term")
        .join(dictionary.lookup("term", "df").filter(f"df <= {max(max_dfs)}"), "term")
        .groupBy("term", "df")
        .agg(expr("collect_list(record) AS holders"))
    )
    candidate_counts = (
        _get_rare_token_postings(left, space, max(max_dfs), "vector", "copies")
        .join(posting_lists, "term")
        .repartition(tasks_for(space.spark, left.n_postings), "vector")
        .groupBy("vector", "copies")
        .agg(expr("collect_list(struct(df, holders)) AS lists"))
        .select("*", explode_values("max_df", max_dfs))
        .selectExpr(
            "*",
            "explode(array(flatten(filter(lists, list -> list.df <= max_df).holders))) AS partners",
        )
        .selectExpr("max_df", "copies * size(array_distinct(partners)) AS n_candidates")
    )
    gold_coverage = (
        join_vector_arrays(gold, left, right, "id")
        .selectExpr("get(array_intersect(left_terms, right_terms), 0) AS term")
        .join(dictionary.lookup("term", "df AS least_df"), "term", "left")
        .select("least_df", explode_values("max_df", max_dfs))
        .selectExpr("max_df", "coalesce(least_df <= max_df, false) AS is_kept")
    )
    return (
        pad_missing_groups(
            candidate_counts.unionByName(gold_coverage, allowMissingColumns=True),
            "max_df",
            max_dfs,
        )
        .groupBy("max_df")
        .agg(
            expr("coalesce(sum(n_candidates), 0) AS n_candidates"),
            expr("count_if(is_kept) AS n_gold_kept"),
            expr("avg(int(is_kept)) AS recall"),
        )
        .selectExpr(
            "*",
            f"1 - try_divide(n_candidates, {left.n_records * right.n_records}D) AS reduction",
        )
    )


def _get_rare_token_postings(
    vectors: VectorSet, space: VectorSpace, max_df: int, *columns: str
) -> DataFrame:
    rare_terms = space.dictionary.lookup("term", "df").filter(f"df <= {max_df}")
    return vectors.distinct.selectExpr(*columns, "explode(terms) AS term").join(
        rare_terms, "term", "left_semi"
    )
