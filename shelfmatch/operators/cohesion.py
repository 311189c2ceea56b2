"""Correlation clustering of records into cohesive entities, using local search.

The objective is the sum of ``similarity - threshold`` over all record pairs within an entity, which penalizes
the dissimilar records that transitive matching would pull in. The search moves single records and merges
whole entities until no such change improves the objective.

A change can only improve the objective between two entities connected by a match. The search therefore runs in
*regions* with a bounded number of entities, each processed by one task. A match stays *open* until the current
versions of its two entities have been in the same region, and each iteration builds new regions from the open
matches only.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from shelfmatch.functions.scores import SCORE_SCALE, scale_threshold
from shelfmatch.operators.graph import connected_components
from shelfmatch.operators.scaling import (
    materialize_lookup,
    balanced_join,
    broadcast_if_small,
    tasks_for,
)
from shelfmatch.operators.similarity import SLACK, self_join_vectors
from shelfmatch.operators.vectors import VectorSet
from shelfmatch.sources.scratch import materialize, measure, delete_staged, stage

# Approximate maximum number of entities per region.
REGION_ENTITIES = 20_000
# Small regions are sent to Python in batches of about this many nodes.
NODES_PER_TASK = 5_000
# A change is applied only if it improves the objective by more than this.
MIN_GAIN = 1e-7

_Vector = dict[int, float]


def cluster_by_cohesion(vectors: VectorSet, threshold: float) -> DataFrame:
    """Return ``(side, id, entity_id, entity_size)`` for every record. The entity id is its minimum ``side:id``.

    Each entity is connected by internal pairs that meet the threshold. Its distinct vectors must fit in one task.
    """
    pairs = materialize(
        self_join_vectors(vectors, threshold).select("left_vector", "right_vector")
    )
    # Collapse duplicates that match each other into one node. Those with too much weight on unshared terms
    # to match remain separate nodes.
    self_matches = materialize_lookup(
        pairs.filter("left_vector = right_vector").toDF("vector", "node")
    )
    records = vectors.records.join(self_matches, "vector", "left").withColumns(
        {
            "copies": expr("if(node IS NULL, 1, copies)"),
            "node": coalesce("node", "record"),
        }
    )
    nodes = records.filter("record = node")
    edges = pairs.filter("left_vector != right_vector")
    for key, endpoint in (("left_vector", "a"), ("right_vector", "b")):
        edges = materialize(
            balanced_join(
                edges, nodes.select("vector", "node").toDF(key, endpoint), [key]
            ).drop(key)
        )

    assignments = _run_local_search(
        nodes.select("node", "copies", "terms", "weights", "rests"), edges, threshold
    )
    members = materialize(
        records.join(materialize_lookup(assignments), "node", "left").selectExpr(
            "side", "id", "coalesce(entity, node) AS entity"
        )
    )
    entity_ids = members.groupBy("entity").agg(
        expr("min(side || ':' || id) entity_id"), expr("count(*) entity_size")
    )
    return members.join(materialize_lookup(entity_ids), "entity").drop("entity")


def _run_local_search(
    nodes: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``(node, entity)`` assignment of every node in the ``(a, b)`` match edges."""
    state, stats = stage(
        edges.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .selectExpr("*", "node AS entity")
    )
    edges = edges.selectExpr(
        "a", "b", "a AS a_entity", "b AS b_entity", "true AS is_open"
    )
    stale_dfs = [state]
    for iteration in count():
        regions = _regions(
            edges.filter("is_open").select("a_entity", "b_entity").toDF("a", "b"),
            iteration,
        )
        node_regions, stats = measure(
            state.select("node", "entity").join(
                materialize_lookup(regions), "entity", "left"
            ),
            n_active="count(region)",
        )
        active = broadcast_if_small(
            node_regions.filter("region IS NOT NULL"), 48 * stats["n_active"]
        )
        n_tasks = tasks_for(nodes.sparkSession, 50 * stats["n_active"])
        n_batches = n_tasks * (stats["n_active"] // (n_tasks * NODES_PER_TASK) + 1)
        optimized = (
            nodes.join(active, "node")
            .selectExpr(
                "*",
                f"pmod(xxhash64(region), {n_batches}) AS pack",
                f"int(pack % {n_tasks}) AS task",
            )
            .repartitionById(n_tasks, "task")
            .groupBy("task", "pack")
            .applyInArrow(
                lambda rows: _optimize_regions(rows, threshold),
                "node long, entity long, region long, is_new boolean",
            )
        )
        state, _ = stage(
            optimized.unionByName(
                node_regions.filter("region IS NULL").selectExpr("*", "false AS is_new")
            )
        )
        edges = edges.select("a", "b", "is_open")
        for endpoint in "ab":
            edges = edges.join(
                state.toDF(
                    endpoint, *(f"{endpoint}_{name}" for name in state.columns[1:])
                ),
                endpoint,
            )
        stays_open = expr(
            "(is_open OR a_is_new OR b_is_new) AND coalesce(a_region != b_region, true)"
        )
        edges, stats = stage(
            edges.withColumn("is_open", stays_open), n_open="count_if(is_open)"
        )
        delete_staged(*stale_dfs)
        if not stats["n_open"]:
            return state.select("node", "entity")
        stale_dfs = [state, edges]


def _regions(links: DataFrame, number: int) -> DataFrame:
    """Partition the entities of the open ``(a, b)`` links into regions and return ``(entity, region)``.

    Each connected component forms a region. Oversized regions are split by grouping entities on their minimum-hash
    neighbour, and any that are still too large are split at random. The iteration ``number`` seeds the hashes, so
    the splits differ between iterations.
    """
    adjacency = links.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (entity, neighbour)"
    )
    leaders = adjacency.groupBy("entity").agg(
        expr(f"min_by(neighbour, xxhash64(neighbour, {number})) AS leader")
    )
    regions = (
        connected_components(links).toDF("entity", "region").join(leaders, "entity")
    )
    for split_key in (
        "leader",
        f"xxhash64(region, pmod(xxhash64(entity, -1 - {number}), n_parts))",
    ):
        regions = materialize(regions)
        split_counts = regions.groupBy("region").agg(
            expr(f"ceil(count(*) / {REGION_ENTITIES}) AS n_parts")
        )
        regions = regions.join(
            materialize_lookup(split_counts.filter("n_parts > 1")), "region", "left"
        ).selectExpr(
            "entity", "leader", f"if(n_parts > 1, {split_key}, region) AS region"
        )
    return regions.drop("leader")


def _optimize_regions(rows: pa.Table, threshold: float) -> pa.Table:
    """Run local search per region. Label each entity by its minimum node and set ``is_new`` if its members changed."""
    rows = (
        rows.sort_by([("region", "ascending"), ("node", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    terms, weights, suffix_norms = (
        rows[name].flatten().to_numpy() for name in ("terms", "weights", "rests")
    )
    offsets = np.append(0, np.cumsum(rows["terms"].value_lengths())).tolist()
    in_prefix = np.hypot(weights, suffix_norms) * SLACK >= threshold
    prefix_lengths = np.bincount(
        rows["terms"].value_parent_indices().to_numpy()[in_prefix], minlength=len(rows)
    )
    old_labels = rows["entity"].to_numpy()
    copies = rows["copies"].to_numpy()
    old_sizes = Counter(old_labels.tolist())
    label_indices = np.arange(len(rows))
    is_new = np.zeros(len(rows), bool)
    for start, end in pairwise(
        [*np.unique(rows["region"], return_index=True)[1].tolist(), len(rows)]
    ):
        vectors = [
            dict(zip(terms[a:b].tolist(), weights[a:b].tolist()))
            for a, b in pairwise(offsets[start : end + 1])
        ]
        prefixes = [
            terms[a : a + n].tolist()
            for a, n in zip(offsets[start:end], prefix_lengths[start:end])
        ]
        region = _Region(
            vectors,
            prefixes,
            copies[start:end].tolist(),
            old_labels[start:end].tolist(),
            threshold,
        )
        while (
            region.move_nodes() or region.merge_entities() or region.split_unconnected()
        ):
            pass
        for entity in region.entities.values():
            members = [start + node for node in entity.nodes]
            sources = set(old_labels[members].tolist())
            label_indices[members], is_new[members] = min(members), len(
                sources
            ) > 1 or old_sizes[min(sources)] != len(members)
    entities = rows["node"].take(label_indices)
    return pa.table(
        {
            "node": rows["node"],
            "entity": entities,
            "region": rows["region"],
            "is_new": is_new,
        }
    )


def _dot(a: _Vector, b: _Vector) -> float:
    return sum([a[term] * b[term] for term in a.keys() & b.keys()])


class _Entity:
    """A cluster of ``nodes``, with its record count and the sum of its records' vectors (``total``)."""

    def __init__(self) -> None:
        self.nodes: set[int] = set()
        self.n_records = 0
        self.total: _Vector = {}


class _Region:
    """Local search state: sparse vectors grouped into ``entities``. Each step returns whether it changed any entity.

    Two vectors that meet the threshold share a prefix term (prefix filtering), so only entities indexed under those
    terms are candidates. They are scored against their vector sums, largest entity first, so a move never scans the
    whole region.
    """

    def __init__(
        self,
        vectors: list[_Vector],
        prefixes: list[list[int]],
        copies: list[int],
        entity_ids: list[int],
        threshold: float,
    ):
        self._vectors = vectors
        self._leading = prefixes
        self._copies = copies
        self._threshold = threshold
        self.entities: dict[int, _Entity] = defaultdict(_Entity)
        # Inverted index: prefix term -> entity label -> number of nodes with that term in their prefix.
        self._holders: dict[int, dict[int, int]] = defaultdict(dict)
        label_by_id = {
            entity_id: label for label, entity_id in enumerate(sorted(set(entity_ids)))
        }
        self._labels = [label_by_id[entity_id] for entity_id in entity_ids]
        self._free = list(range(len(label_by_id), len(entity_ids) + 1))
        for node in range(len(entity_ids)):
            self._count(node, 1)

    def move_nodes(self) -> bool:
        return any(
            [
                self._move([node], vector, self._copies[node])
                for node, vector in enumerate(self._vectors)
            ]
        )

    def merge_entities(self) -> bool:
        non_singletons = [
            entity
            for _, entity in sorted(self.entities.items())
            if len(entity.nodes) > 1
        ]
        return any(
            [
                self._move(sorted(entity.nodes), entity.total, 1)
                for entity in non_singletons
            ]
        )

    def split_unconnected(self) -> bool:
        n_before = len(self.entities)
        min_score = (scale_threshold(self._threshold) - 0.5) / SCORE_SCALE
        for entity in list(self.entities.values()):
            unvisited = set(entity.nodes)
            while unvisited:
                component = [unvisited.pop()]
                for node in component:
                    neighbours = {
                        other
                        for other in unvisited
                        if _dot(self._vectors[node], self._vectors[other]) >= min_score
                    }
                    unvisited = unvisited - neighbours
                    component.extend(neighbours)
                if unvisited:
                    self._relabel(component, heapq.heappop(self._free))
        return len(self.entities) > n_before

    def _move(self, nodes: list[int], vector: _Vector, multiplier: int) -> bool:
        """Move ``nodes`` to the existing or new entity that most improves the objective, if there is one.

        The nodes must belong to one entity, and their records' vectors must sum to ``multiplier * vector``.
        """
        current_label = self._labels[nodes[0]]
        n_records = sum(self._copies[node] for node in nodes)

        def compute_gain(entity: _Entity) -> float:
            return (
                multiplier * _dot(vector, entity.total)
                - self._threshold * n_records * entity.n_records
            )

        current_gain = 0.0
        if len(nodes) < len(self.entities[current_label].nodes):
            remainder = {
                term: self.entities[current_label].total[term] - multiplier * weight
                for term, weight in vector.items()
            }
            current_gain = multiplier * _dot(
                vector, remainder
            ) - self._threshold * n_records * (
                self.entities[current_label].n_records - n_records
            )
        terms = {term for node in nodes for term in self._leading[node]}
        candidates = set().union(*(self._holders[term] for term in terms)) - {
            current_label
        }
        best_label, best_gain = None, 0.0
        for label in sorted(
            candidates, key=lambda label: -self.entities[label].n_records
        ):
            # Similarity is at most 1, so the remaining entities are too small to give a higher gain.
            if (SLACK - self._threshold) * n_records * self.entities[
                label
            ].n_records < max(best_gain, current_gain):
                break
            gain = compute_gain(self.entities[label])
            if gain > best_gain or (gain == best_gain > 0 and label < best_label):
                best_label, best_gain = label, gain
        if best_gain - current_gain <= MIN_GAIN + 1e-12 * abs(current_gain):
            return False
        self._relabel(
            nodes, heapq.heappop(self._free) if best_label is None else best_label
        )
        return True

    def _relabel(self, nodes: Iterable[int], label: int) -> None:
        for node in nodes:
            self._count(node, -1)
            self._labels[node] = label
            self._count(node, 1)

    def _count(self, node: int, sign: int) -> None:
        """Add a node to its assigned entity, or remove it if ``sign`` is negative."""
        label = self._labels[node]
        delta = sign * self._copies[node]
        entity = self.entities[label]
        entity.nodes ^= {node}
        entity.n_records += delta
        if entity.nodes:
            total = entity.total
            for term, weight in self._vectors[node].items():
                total[term] = total.get(term, 0.0) + delta * weight
        else:
            del self.entities[label]
            heapq.heappush(self._free, label)
        for term in self._leading[node]:
            if n_nodes := self._holders[term].pop(label, 0) + sign:
                self._holders[term][label] = n_nodes
