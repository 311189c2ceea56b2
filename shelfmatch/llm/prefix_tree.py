"""Set similarity join between two bounded collections of sorted sets, using a prefix tree."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfmatch.llm.arrays import lengths_to_offsets, owners, sums


class SortedSets(NamedTuple):
    """Sets stored as ascending arrays. ``sizes`` may include omitted elements that occur in no other set."""

    elements: list[np.ndarray]
    sizes: np.ndarray


class _Node(NamedTuple):
    """A radix tree node. Each non-branching chain of elements is compressed into a single ``edge``."""

    edge: np.ndarray
    members: list[int]
    children: list[_Node]
    least_size: int
    longest_rest: int


def match_similar_sets(
    indexed: SortedSets, probes: SortedSets, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking the (indexed set, probe) pairs with Jaccard similarity >= ``threshold``.

    All probes traverse the prefix tree of the indexed sets together. Each tracks its overlap with the current
    prefix, which all sets in the subtree share. The overlap can grow by at most the remaining length of the
    probe or of the subtree's longest set. A probe is pruned from a subtree once this upper bound misses the
    threshold even for the subtree's smallest set.
    """
    common = np.intersect1d(
        _union_elements(indexed), _union_elements(probes), assume_unique=True
    )
    matches = np.zeros((len(indexed.sizes), len(probes.sizes)), bool)
    if not len(common):
        return matches
    bitsets, suffix_counts = _build_bitsets(
        *_rank_common_elements(probes, common), len(common)
    )

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= size_sum * threshold.numerator
        )

    ranks, lengths = _rank_common_elements(indexed, common)
    root = _build_tree(np.split(ranks, np.cumsum(lengths)[:-1]), indexed.sizes.tolist())
    stack = [
        (root, np.arange(len(probes.sizes)), np.zeros(len(probes.sizes), np.int64))
    ]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.edge):
            word_indices, masks = _bit_words(node.edge)
            probe_words = bitsets[word_indices[:, None], active]
            overlap = overlap + np.bitwise_count(probe_words & masks[:, None]).sum(
                0, dtype=np.int64
            )
            n_remaining = suffix_counts[word_indices[-1], active] + np.bitwise_count(
                probe_words[-1] >> int(node.edge[-1] & 63) >> 1
            )
            is_candidate = meets_threshold(
                overlap + np.minimum(n_remaining, node.longest_rest),
                probes.sizes[active] + node.least_size,
            )
            active, overlap = active[is_candidate], overlap[is_candidate]
        if len(active):
            for set_id in node.members:
                matches[set_id, active] = meets_threshold(
                    overlap, probes.sizes[active] + indexed.sizes[set_id]
                )
            stack += [(child, active, overlap) for child in node.children]
    return matches


def _union_elements(sets: SortedSets) -> np.ndarray:
    elements = np.sort(np.concatenate(sets.elements))
    return np.append(elements[:1], elements[1:][elements[1:] != elements[:-1]])


def _rank_common_elements(
    sets: SortedSets, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index in ``common`` of each element found there, and the number of such elements per set."""
    elements = np.concatenate(sets.elements)
    ranks = np.searchsorted(common, elements)
    is_common = common.take(ranks, mode="clip") == elements
    return ranks[is_common], sums(
        is_common,
        lengths_to_offsets([len(values) for values in sets.elements]),
        np.int64,
    )


def _build_bitsets(
    ranks: np.ndarray, lengths: np.ndarray, n_ranks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set as a bitset column of 64-bit words, and the count of set bits after each word."""
    bitsets = np.zeros((n_ranks // 64 + 1, len(lengths)), np.uint64)
    np.add.at(
        bitsets.ravel(), (ranks >> 6) * len(lengths) + owners(lengths), _bit_mask(ranks)
    )
    prefix_counts = np.cumsum(np.bitwise_count(bitsets), axis=0, dtype=np.int32)
    return bitsets, prefix_counts[-1] - prefix_counts


def _bit_words(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group ascending ranks by 64-bit word and return the word indices and their bit masks."""
    word_indices = ranks >> 6
    starts = np.append(0, np.flatnonzero(word_indices[1:] != word_indices[:-1]) + 1)
    return word_indices[starts], np.bitwise_or.reduceat(_bit_mask(ranks), starts)


def _bit_mask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks & 63).view(np.uint64)


def _build_tree(paths: list[np.ndarray], sizes: list[int]) -> _Node:
    """Build a radix tree from ``paths``.

    After a lexicographic sort, each subtree is a contiguous range of paths that branches where the longest
    common prefix (LCP) of adjacent paths is shortest.
    """
    set_ids = sorted(
        range(len(paths)), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
    )
    paths, sizes = [paths[set_id] for set_id in set_ids], [
        sizes[set_id] for set_id in set_ids
    ]
    lengths = [len(path) for path in paths]
    lcp_lengths = [
        _common_prefix_length(path, next_path) for path, next_path in pairwise(paths)
    ]
    roots: list[_Node] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, first, end, parent_depth = stack.pop()
        depth = min(lcp_lengths[first : end - 1], default=lengths[first])
        children_start = first + lengths[first:end].count(depth)
        edge = paths[first][parent_depth:depth]
        node = _Node(
            edge,
            set_ids[first:children_start],
            [],
            min(sizes[first:end]),
            max(lengths[first:end]) - depth,
        )
        siblings.append(node)
        branch_starts = [
            i
            for i in range(children_start, end)
            if i == children_start or lcp_lengths[i - 1] == depth
        ]
        stack += [
            (node.children, start, stop, depth)
            for start, stop in pairwise([*branch_starts, end])
        ]
    return roots[0]


def _common_prefix_length(path: np.ndarray, other: np.ndarray) -> int:
    min_length = min(len(path), len(other))
    mismatches = np.flatnonzero(path[:min_length] != other[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length
