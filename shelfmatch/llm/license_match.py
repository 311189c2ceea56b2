"""Exact verification of a license template against the shingles of candidate text spans.

Related licenses may differ only in a version number or a clause, which is well within the tolerance of a
containment threshold. A passage must therefore meet the threshold both on the whole template and on each of its
``marks``, the sets of shingles that distinguish it from a related template.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shelfmatch.llm.arrays import lookup, owners

# Shorter templates must match in full: a single word such as "under" can distinguish a notice from a mention.
MIN_EDITABLE_SHINGLES = 10
# A related template that adds at least this many times as many shingles as it omits is treated as an extension,
# and takes precedence where both match.
EXTENSION_RATIO = 4


class Match(NamedTuple):
    """A span of shingles, ``first`` to ``last`` inclusive, containing ``n_found`` of a template's ``n_shingles``."""

    template: int
    first: int
    last: int
    n_found: int
    n_shingles: int


class TemplatePattern(NamedTuple):
    """A template's sorted distinct ``shingles``, ``length`` including duplicates, and ``marks`` as boolean masks."""

    template: int
    shingles: np.ndarray
    length: int
    marks: np.ndarray
    min_containment: float

    def needed(self, n_shingles: int) -> int:
        """Return how many of ``n_shingles`` shingles a passage must contain to match."""
        threshold = (
            self.min_containment if len(self.shingles) >= MIN_EDITABLE_SHINGLES else 1
        )
        return math.ceil(round(threshold * n_shingles, 9))

    def matches(
        self, positions: np.ndarray, shingles: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[Match]:
        """Yield the best non-overlapping matches within the template's length. ``positions`` must be ascending."""
        hits, shingle_ids = lookup(self.shingles, shingles)
        if len(hits) < self.needed(len(self.shingles)):
            return
        positions = positions[hits]
        ends = np.searchsorted(
            positions, np.minimum(positions + self.length, text_ends[hits])
        )
        order = np.argsort(shingle_ids, kind="stable")
        prev_occurrence = np.full(len(hits), -1)
        prev_occurrence[order[1:]] = np.where(
            np.diff(shingle_ids[order]) == 0, order[:-1], -1
        )
        # Passages start at hits. Hit i adds a distinct shingle to those starting from earliest_start[i] through i.
        earliest_start = np.maximum(
            prev_occurrence + 1,
            np.searchsorted(ends, np.arange(len(hits)), side="right"),
        )

        def count_distinct(is_counted: np.ndarray) -> np.ndarray:
            return (
                np.cumsum(
                    np.bincount(earliest_start[is_counted], minlength=len(hits))
                    - is_counted
                )
                + is_counted
            )

        counts = count_distinct(np.ones(len(hits), bool))
        starts = np.flatnonzero(counts >= self.needed(len(self.shingles)))
        for mask in self.marks if len(starts) else ():
            starts = starts[
                count_distinct(mask[shingle_ids])[starts] >= self.needed(mask.sum())
            ]
        is_covered = np.zeros(len(hits), bool)
        for start in starts[np.lexsort((starts - ends[starts], -counts[starts]))]:
            if not is_covered[start : ends[start]].any():
                is_covered[start : ends[start]] = True
                first, last = positions[[start, ends[start] - 1]].tolist()
                yield Match(
                    self.template, first, last, int(counts[start]), len(self.shingles)
                )


def find_distinguishing_shingles(
    shingle_sets: Sequence[np.ndarray], licenses: Sequence[str | None]
) -> Iterator[np.ndarray]:
    """Yield a boolean matrix per shingle set, with one row per related set flagging the shingles that set lacks.

    Two sets are related if they belong to different licenses and share at least half of the larger set.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    all_shingles = np.concatenate(shingle_sets)
    order = np.argsort(all_shingles)
    all_shingles = all_shingles[order]
    set_ids = owners(sizes)[order]
    for shingles, license_name in zip(shingle_sets, licenses):
        n_shared = np.bincount(
            set_ids[lookup(all_shingles, shingles)[1]], minlength=len(shingle_sets)
        )
        n_missing = len(shingles) - n_shared
        n_added = sizes - n_shared
        is_related = (n_shared >= np.maximum(n_missing, n_added)) & (
            n_added < EXTENSION_RATIO * n_missing
        )
        masks = [
            ~np.isin(shingles, shingle_sets[other])
            for other in np.flatnonzero(is_related)
            if licenses[other] != license_name
        ]
        yield np.array(masks, bool).reshape(-1, len(shingles))


def suppress_overlapping_matches(matches: Iterable[Match]) -> list[Match]:
    """Drop matches that are at least half covered by higher-scoring ones, and return the rest sorted by position.

    The score is the number of shingles found minus the number missing. A license therefore suppresses any shorter
    license that it contains, quotes or mentions.
    """
    selected, covered_positions = [], set()
    for match in sorted(matches, key=lambda m: (m.n_shingles - 2 * m.n_found, m)):
        span = range(match.first, match.last + 1)
        if 2 * len(covered_positions.intersection(span)) < len(span):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected, key=lambda match: match.first)
