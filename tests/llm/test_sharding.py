from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash

from shelfmatch.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpus import create_df, sort_rows

EIGHT_SHARD_TREE = ShardTree.even(2, 2, 2)
UNEVEN_TREE = ShardTree(
    (
        Shard(7, "east", "a", 3),
        Shard(1, "east", "a"),
        Shard(2, "east", "b", 2),
        Shard(3, "west", "a", 4),
        Shard(4, "west", "b", 0),
    )
)
N_KEYS = 40_000


def shards(spark, *trees: ShardTree) -> list[tuple]:
    return (
        spark.range(N_KEYS).select(*(tree.shard_of("id") for tree in trees)).collect()
    )


def find_shard(tree: ShardTree, key: int) -> int:
    candidates = [shard for shard in tree.shards if shard.weight]
    for depth in (1, 2, 3):
        children = defaultdict(list)
        for shard in candidates:
            children[
                json.dumps((shard.region, shard.rack, shard.number)[:depth])
            ].append(shard)
        seed = xxhash.xxh64_intdigest(str(key).encode(), 42)
        uniforms = {
            name: ((xxhash.xxh64_intdigest(name.encode(), seed) >> 12) + 0.5) / 2**52
            for name in children
        }
        _, candidates = min(
            (-math.log(uniforms[name]) / sum(s.weight for s in leaves), leaves)
            for name, leaves in children.items()
        )
    return candidates[0].number


def test_rows_are_distributed_in_proportion_to_shard_weights(spark):
    assignments = [row[0] for row in shards(spark, UNEVEN_TREE)]
    assert assignments[:500] == [find_shard(UNEVEN_TREE, key) for key in range(500)]
    fractions = {shard: n / N_KEYS for shard, n in Counter(assignments).items()}
    assert fractions == pytest.approx({7: 0.3, 1: 0.1, 2: 0.2, 3: 0.4}, abs=0.01)


@pytest.mark.parametrize(
    "tree",
    [
        ShardTree.even(1, 1, 1),
        EIGHT_SHARD_TREE,
        EIGHT_SHARD_TREE.grown(),
        ShardTree.even(3, 4, 5),
    ],
)
def test_adding_a_shard_moves_rows_only_to_the_new_shard(spark, tree):
    destinations = [
        after for before, after in shards(spark, tree, tree.grown()) if before != after
    ]
    assert set(destinations) == {len(tree.shards)}
    assert len(destinations) / N_KEYS == pytest.approx(
        1 / (len(tree.shards) + 1), rel=0.1
    )


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    def reweight(weights: dict[int, float]) -> ShardTree:
        return ShardTree(
            tuple(
                shard._replace(weight=weights.get(shard.number, 1))
                for shard in EIGHT_SHARD_TREE.shards
            )
        )

    rows = shards(
        spark,
        EIGHT_SHARD_TREE,
        reweight({0: 1.5, 1: 0.5}),
        reweight({0: 1.5, 2: 0.5}),
        reweight({0: 2}),
    )
    rack_moves, region_moves, upweight_moves = (
        {(row[0], row[n]) for row in rows if row[0] != row[n]} for n in (1, 2, 3)
    )
    assert rack_moves == {(1, 0)}
    assert {shard for move in region_moves for shard in move} == {0, 1, 2, 3}
    assert all(after < 4 and before != 0 for before, after in upweight_moves)


def test_slots_are_contiguous_for_null_and_duplicate_keys_under_any_partitioning(spark):
    rows = [(5 if n % 3 == 0 else n, f"text {n}") for n in range(3000)] + [
        (None, None),
        (None, ""),
        (8, "text 8"),
    ]
    docs_df = create_df(spark, rows).selectExpr(
        "*", "'mine' AS shard", "'mine' AS cell", "'mine' AS row"
    )
    sharded_df = assign_shards(docs_df, EIGHT_SHARD_TREE, ties=["text"])
    actual = sharded_df.collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(
        (*row, "mine", "mine") for row in rows
    )
    assert (
        len({row.shard for row in actual if row.doc_id == 5})
        == len({row.shard for row in actual if row.doc_id is None})
        == 1
    )
    for shard, size in Counter(row.shard for row in actual).items():
        assert sorted(row.slot for row in actual if row.shard == shard) == list(
            range(size)
        )
    assert sort_rows(
        assign_shards(docs_df.repartition(7), EIGHT_SHARD_TREE, ties=["text"]).collect()
    ) == sort_rows(actual)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), UNEVEN_TREE, key="id"), str(tmp_path / "shards")
    )
    shard_dirs = sorted((tmp_path / "shards").glob("shard=*"))
    slots_per_shard = [
        [
            n
            for file in sorted(shard_dir.glob("part-*"))
            for n in pq.read_table(file)["slot"].to_pylist()
        ]
        for shard_dir in shard_dirs
    ]
    assert [shard_dir.name for shard_dir in shard_dirs] == [
        "shard=1",
        "shard=2",
        "shard=3",
        "shard=7",
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_per_shard)
    assert sum(map(len, slots_per_shard)) == 500


@pytest.mark.parametrize(
    "leaves", [(), (Shard(0, "r", "k", -1),), (Shard(0, "r", "k"), Shard(0, "s", "k"))]
)
def test_rejects_invalid_trees(leaves):
    with pytest.raises(ValueError):
        ShardTree(leaves)
