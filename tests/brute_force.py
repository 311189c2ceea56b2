"""Brute-force reference implementations in plain Python, used to verify the operators."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

Scores = dict[tuple[str, str], float]


def cosine(a: dict[str, float], b: dict[str, float]) -> float:
    norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
    return (
        sum(weight * b.get(token, 0) for token, weight in a.items()) / norm_product
        if norm_product
        else 0.0
    )


def scores(left: dict[str, str], right: dict[str, str]) -> Scores:
    """Return the TF-IDF cosine of every pair that shares a token. Expects lowercase, space-separated text."""
    doc_freq = Counter(
        token
        for text in [*left.values(), *right.values()]
        for token in set(text.split())
    )

    def vectorize(texts: dict[str, str]) -> list[tuple[str, dict[str, float]]]:
        return [
            (key, {t: n / doc_freq[t] for t, n in Counter(text.split()).items()})
            for key, text in texts.items()
        ]

    right_vectors = vectorize(right)
    return {
        (a, b): cosine(u, v)
        for a, u in vectorize(left)
        for b, v in right_vectors
        if u.keys() & v.keys()
    }


def filter_by_threshold(pair_scores: Scores, threshold: float) -> Scores:
    return {
        pair: score
        for pair, score in pair_scores.items()
        if round(score, 9) >= threshold
    }


def sort_pairs_by_score(pair_scores: Scores) -> list[tuple[str, str]]:
    return sorted(pair_scores, key=lambda pair: (-round(pair_scores[pair], 9), pair))


def rank_top_k(pair_scores: Scores, k: int) -> dict[str, list[str]]:
    candidates = defaultdict(list)
    for a, b in sort_pairs_by_score(pair_scores):
        candidates[a].append(b)
    return {a: ranked[:k] for a, ranked in candidates.items()}


def match_greedily(pair_scores: Scores) -> Scores:
    links = {}
    for a, b in sort_pairs_by_score(pair_scores):
        if a not in links and b not in links.values():
            links[a] = b
    return {pair: pair_scores[pair] for pair in links.items()}


def max_matching_weight(pair_scores: Scores) -> float:
    """Return the maximum total weight of a one-to-one matching, by enumerating subsets of right records."""
    best = {frozenset(): 0.0}
    for a, candidates in rank_top_k(pair_scores, len(pair_scores)).items():
        for used, total in list(best.items()):
            for b in set(candidates) - used:
                best[used | {b}] = max(
                    best.get(used | {b}, 0), total + pair_scores[a, b]
                )
    return max(best.values())


def bfs_distances(edges: list[tuple], start: object) -> dict[object, int]:
    """Return the hop count from ``start`` to each reachable node, treating edges as undirected."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in [b for a, b in edges if a == node] + [
            a for a, b in edges if b == node
        ]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def find_bridges(edges: list[tuple]) -> list[tuple]:
    """Return each edge whose removal disconnects its endpoints, with the two resulting components."""
    splits = (
        (
            edge,
            *(
                bfs_distances([other for other in edges if other != edge], end)
                for end in edge
            ),
        )
        for edge in edges
    )
    return [
        (edge, component_a, component_b)
        for edge, component_a, component_b in splits
        if edge[1] not in component_a
    ]
