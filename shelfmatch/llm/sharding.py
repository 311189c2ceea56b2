"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as ``-ln(u) / weight``, where ``u`` is a hash of the row's key and the
child's name, and the lowest score is selected (Weil et al., "CRUSH", 2006; Schindelhauer and Schomaker, 2005).
Each child therefore receives rows in proportion to its weight. Scores are independent of siblings, so when
weights change, a row is rerouted only at a level where it leaves or enters a subtree whose weight changed.

Only native Spark expressions are used. A row costs one hash per child of each node on its path.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    get,
    lit,
    ln,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from shelfmatch.operators import scaling
from shelfmatch.sources.scratch import materialize, measure

# Slots are numbered within cells (hash buckets): the approximate maximum rows per cell and the minimum cells per table.
CELL_ROWS = 100_000
MIN_CELLS = 4096

_CHILDREN_TYPE = "array<array<struct<name string, weight double, node int>>>"


class Shard(NamedTuple):
    """A leaf of the shard tree, which receives rows in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy. The weight of a rack or region is the sum of its shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        if len({shard.number for shard in self.shards}) != len(self.shards):
            raise ValueError("shard numbers must differ")
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def even(
        cls, n_regions: int, racks_per_region: int, shards_per_rack: int
    ) -> ShardTree:
        """Build a balanced tree of equally weighted shards, numbered from 0."""
        racks = [
            (f"region-{n}", f"rack-{m}")
            for n in range(n_regions)
            for m in range(racks_per_region)
        ]
        return cls(
            tuple(
                Shard(n, *racks[n // shards_per_rack])
                for n in range(len(racks) * shards_per_rack)
            )
        )

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a copy with one more shard in a new region, so that rows move only to the new shard.

        Adding a shard to an existing rack would increase the weight of that rack and its region, and some
        of the rows reassigned to them would go to their other shards.
        """
        number = max(shard.number for shard in self.shards) + 1
        return ShardTree(
            (*self.shards, Shard(number, f"region-of-shard-{number}", "rack-0", weight))
        )

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard number for a key. Keys are cast to string, so 7 and "7" share a shard; null is a valid key."""
        key = (col(key) if isinstance(key, str) else key).cast("string")

        def score_child(child: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key, child["name"]), 12) + 0.5
            ) / 2.0**52
            return struct(-ln(uniform) / child["weight"], child["node"].alias("node"))

        node = lit(0)
        for level in self._levels():
            children = get(from_json(lit(json.dumps(level)), _CHILDREN_TYPE), node)
            node = array_min(transform(children, score_child))["node"]
        return node

    def _levels(self) -> list[list[list[dict]]]:
        """Return the nodes of each level, grouped by parent. At the leaf level, ``node`` is the shard number."""
        levels, parents = [], [()]
        for depth in (1, 2, 3):
            weights = defaultdict(float)
            for shard in sorted(self.shards):
                if shard.weight:
                    weights[
                        (shard.region, shard.rack, shard.number)[:depth]
                    ] += shard.weight
            children = {parent: [] for parent in parents}
            for position, (path, weight) in enumerate(weights.items()):
                node = path[-1] if depth == 3 else position
                children[path[:-1]].append(
                    {"name": json.dumps(path), "weight": weight, "node": node}
                )
            levels.append(list(children.values()))
            parents = list(weights)
        return levels


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard``, determined only by ``key``, and ``slot``, a contiguous 0-based index within the shard.

    Slots are ordered by a hash of ``key`` and the ``ties`` tiebreaker columns, so each shard has a deterministic
    pseudorandom order. They are numbered per hash range, so no task has to hold a whole shard.

    Rows with equal keys, including null, share a shard. Rows that are also equal on ``ties`` get adjacent
    slots in arbitrary order. Other columns are preserved, existing ``shard`` and ``slot`` columns are
    overwritten, and empty input produces empty output.
    """
    n_cells = max(df.count() / CELL_ROWS, MIN_CELLS)
    max_weight_share = max(shard.weight for shard in tree.shards) / sum(
        shard.weight for shard in tree.shards
    )
    cell_bits = max(math.ceil(math.log2(n_cells * max_weight_share)), 1)
    sharded_df = df.drop("shard", "slot").select(
        struct("*").alias("row"),
        tree.shard_of(key).alias("shard"),
        struct(xxhash64(key, *ties), key, *ties).alias("position"),
        shiftright(xxhash64(key, *ties), 64 - cell_bits).alias("cell"),
    )
    cell_counts, stats = measure(
        sharded_df.groupBy("shard", "cell").count(), largest="max(count)"
    )
    if stats["largest"] > scaling.GROUP_ROWS:
        # Only duplicate sort keys can skew a cell. A materialized row ID lets range partitioning split them.
        sharded_df = materialize(
            sharded_df.withColumn("number", monotonically_increasing_id())
        )
        numbered_df = scaling.add_group_row_number(
            sharded_df, "shard", ["position", "number"], "slot", stats["largest"]
        )
        return numbered_df.selectExpr("row.*", "shard", "slot - 1 AS slot")
    first_slot_sql = (
        "sum(count) OVER (PARTITION BY shard ORDER BY cell) - count AS first_slot"
    )
    cell_offsets = cell_counts.selectExpr("shard", "cell", first_slot_sql)
    return sharded_df.join(
        scaling.materialize_lookup(cell_offsets), ["shard", "cell"]
    ).selectExpr(
        "row.*",
        "shard",
        "first_slot + row_number() OVER (PARTITION BY shard, cell ORDER BY position) - 1 AS slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by shard. Within a shard, file name order is slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
