from __future__ import annotations

import re

from pyspark.sql.functions import desc, spark_partition_id

from shelfmatch.operators import scaling, similarity
from shelfmatch.operators.weighting import Dictionary, tfidf
from tests.compare import collect_sorted_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_balanced_join_distributes_hot_key_and_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(scaling, "CELL_ROWS", 10)
    monkeypatch.setattr(scaling, "MIN_TASK_ROWS", 2000)
    monkeypatch.setattr(scaling, "TASK_ROWS", 2000)
    left_df = spark.range(300).selectExpr(
        "if(id % 3 = 0, -1, id % 50) AS key", "id AS a"
    )
    right_df = spark.range(450).selectExpr(
        "if(id % 3 = 0, -1, id % 70) AS key", "id AS b"
    )
    joined_df = scaling.balanced_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    partition_sizes = [
        n
        for _, n in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_row_numbers_for_oversized_group_match_window_function(spark, monkeypatch):
    df = spark.range(1000).selectExpr(
        "if(id % 3 = 0, -1, id % 17) AS key", "hash(id) AS value"
    )
    expected = collect_sorted_rows(
        scaling.add_group_row_number(df, "key", [desc("value")], "n", 1000)
    )
    monkeypatch.setattr(scaling, "GROUP_ROWS", 100)
    monkeypatch.setattr(scaling, "MIN_TASK_ROWS", 100)
    monkeypatch.setattr(scaling, "TASK_ROWS", 100)
    assert (
        collect_sorted_rows(
            scaling.add_group_row_number(df, "key", [desc("value")], "n", 1000)
        )
        == expected
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = scaling.top_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), "key", "id DESC", 1
    )
    assert collect_sorted_rows(top_df) == [(0, 98, 1), (1, 99, 1)]
    assert "WindowGroupLimit" in get_executed_plan(top_df).partition("Exchange")[2]


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, monkeypatch
):
    facts_df = spark.range(10)
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS name")
    assert "BroadcastHashJoin" in get_executed_plan(
        facts_df.join(scaling.materialize_lookup(lookup_df), "id")
    )
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 50_000)
    assert "Broadcast" not in get_executed_plan(
        facts_df.join(scaling.materialize_lookup(lookup_df), "id")
    )


def test_hot_token_uses_skew_join_when_dictionary_is_too_large_to_broadcast(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", 500_000)
    corpus_df = session.range(0, 20_000, 1, 4).selectExpr(
        "'left' AS side", "id", "array('new', string(id)) AS tokens"
    )
    weights_df = tfidf(corpus_df, Dictionary.fit(corpus_df).lookup("token", "idf"))
    assert len(weights_df.collect()) == 40_000
    assert "skew=true" in get_executed_plan(weights_df)


def test_hot_id_pairs_are_distributed_across_partitions(spark, monkeypatch):
    for name, value in {
        "CELL_ROWS": 10,
        "MIN_TASK_ROWS": 1000,
        "TASK_ROWS": 1000,
    }.items():
        monkeypatch.setattr(scaling, name, value)
    joined_dfs = []
    monkeypatch.setattr(
        similarity,
        "balanced_join",
        lambda *args: joined_dfs.append(scaling.balanced_join(*args)) or joined_dfs[0],
    )
    left_df, right_df = (
        spark.range(n).selectExpr(
            "id", "explode(sequence(1, 30)) AS token", "2D AS weight"
        )
        for n in (1, 400)
    )
    pairs_df = spark.range(400).selectExpr("id DIV 400 AS left_id", "id AS right_id")
    scored_df = similarity.vector_similarity(pairs_df, left_df, right_df)
    assert collect_sorted_rows(scored_df, "right_id", "dot") == [
        (n, 120) for n in range(400)
    ]
    partition_sizes = [
        n
        for _, n in collect_sorted_rows(
            joined_dfs[0].groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
