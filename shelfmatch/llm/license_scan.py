"""Find license notices in texts using MinHash LSH for candidate retrieval and exact containment for verification.

A template of up to ``2**level`` shingles is searched for in windows of twice that size with 50% overlap,
so every passage of the template's length falls entirely within one window. A window that meets the
containment threshold has a known lower bound on its Jaccard similarity to the template, and each level uses
enough bands to reach the target collision probability at that similarity. ``license_match`` then verifies
the colliding windows. Texts are scanned within their partitions, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmatch.llm.arrays import GOLDEN_RATIO_64, lookup, mix64, concat_ranges
from shelfmatch.llm.license_match import (
    Match,
    TemplatePattern,
    find_distinguishing_shingles,
    suppress_overlapping_matches,
)
from shelfmatch.llm.license_templates import TEMPLATES, Template
from shelfmatch.llm.words import TokenizedTexts, map_texts, tokenize_alphanumeric

# Each band is two 32-bit MinHash values, reinterpreted as one 64-bit key.
ROWS_PER_BAND = 2

_BAND_BATCH_SIZE = 16
_SHINGLE_BATCH_SIZE = 2**14
_CELL_BITS = 20
_VERSION_PATTERN = re.compile(r"(?i)\b(version|v\.?) \d+(\.\d+)*")
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "containment": pa.float64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    collision_probability: float = 0.999,
    shingle_words: int = 2,
) -> DataFrame:
    """Add a ``notices`` column with an array of the ``(license, start, end, containment)`` matches in ``text``.

    Texts are compared as shingles of ``shingle_words`` words, ignoring case, punctuation and whitespace.
    ``containment`` is the fraction of a template's distinct shingles found in a passage of the template's length.
    It must be at least ``min_containment``, both overall and for the shingles that distinguish the template from
    each related template or from another version. Templates with fewer than ten shingles must match in full.
    A qualifying passage is found with probability at least ``collision_probability``. Where notices overlap, the
    highest-scoring one is kept, with ties broken by template order. Notices are sorted by ``start``; offsets are
    in code points and ``end`` is exclusive.

    Null or empty texts have no notices. Texts are never truncated, and scanning one uses about fifteen times its
    size in memory. Other columns and duplicate rows are preserved, and an existing ``notices`` column is replaced.
    """
    index = TemplateIndex(
        templates, min_containment, collision_probability, shingle_words
    )
    return docs.withColumn("notices", map_texts("text", index.search, _NOTICES_TYPE))


def compute_band_count(similarity: float, probability: float) -> int:
    """Return the minimum number of bands for sets with Jaccard ``similarity`` to collide with ``probability``."""
    return math.ceil(
        math.log1p(-probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


class _WindowLevel(NamedTuple):
    """Window layout for one level. Each window spans two adjacent blocks; alternate windows become next-level blocks."""

    starts: np.ndarray
    next_blocks: np.ndarray
    promoted: np.ndarray


class TemplateIndex:
    """MinHash LSH index of license templates, with one table of band keys per level."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_containment: float,
        collision_probability: float,
        shingle_words: int,
    ):
        if not 0 < min_containment <= 1 or not 0 < collision_probability < 1:
            raise ValueError(
                "min_containment must be in (0, 1] and collision_probability in (0, 1)"
            )
        texts, self._licenses = [template.text for template in templates], [
            template.license for template in templates
        ]
        # Add an unknown-version variant of each template. It acts as a related template but is never reported.
        texts += [_VERSION_PATTERN.sub(r"\1 unknown", text, count=1) for text in texts]
        words = tokenize_alphanumeric(pa.array(texts, pa.string()))
        self._shingle_words = shingle_words
        if not templates or not 1 <= shingle_words <= np.diff(words.offsets).min():
            raise ValueError(
                "there must be templates, and each needs at least shingle_words words"
            )
        shingles, offsets = words.shingles(shingle_words)
        shingle_sets = [
            np.unique(text_shingles)
            for text_shingles in np.split(shingles, offsets[1:-1])
        ]
        lengths = np.diff(offsets).tolist()
        distinguishing_masks = find_distinguishing_shingles(
            shingle_sets, self._licenses + [None] * len(templates)
        )
        self._patterns = [
            TemplatePattern(*fields, min_containment)
            for fields in zip(
                range(len(templates)), shingle_sets, lengths, distinguishing_masks
            )
        ]
        levels = [(pattern.length - 1).bit_length() for pattern in self._patterns]

        self.n_bands: dict[int, int] = {}
        for level, pattern in zip(levels, self._patterns):
            size = len(pattern.shingles)
            min_similarity = pattern.needed(size) / (
                2 ** (level + 1) + size - pattern.needed(size)
            )
            n_bands = compute_band_count(min_similarity, collision_probability)
            self.n_bands[level] = max(
                self.n_bands.get(level, 0), n_bands + -n_bands % _BAND_BATCH_SIZE
            )
        n_hashes = ROWS_PER_BAND * max(self.n_bands.values())
        self._multipliers = (
            mix64(np.arange(n_hashes, dtype=np.uint64)).astype(np.uint32) | 1
        )

        minhashes = [
            _permute_shingles(pattern.shingles, self._multipliers).min(0)
            for pattern in self._patterns
        ]
        signatures = np.array(minhashes).view(np.uint64)
        self._tables = {}
        self._is_used = np.zeros(2**_CELL_BITS, bool)
        for level, n_bands in self.n_bands.items():
            template_ids = np.flatnonzero(np.equal(levels, level))
            keys = signatures[template_ids, :n_bands].ravel()
            order = np.argsort(keys)
            self._tables[level] = keys[order], template_ids[order // n_bands]
            self._is_used[_cells(keys)] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the verified license notices in each text."""
        words = tokenize_alphanumeric(texts)
        notices: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, text_matches in self.matches(words).items():
            for match in suppress_overlapping_matches(text_matches):
                span = words.span(
                    text_idx, match.first, match.last + self._shingle_words
                )
                notices[text_idx].append(
                    (
                        self._licenses[match.template],
                        *span,
                        match.n_found / match.n_shingles,
                    )
                )
        return pa.array(notices, _NOTICES_TYPE)

    def matches(self, words: TokenizedTexts) -> dict[int, list[Match]]:
        """Return all verified matches in the colliding windows, keyed by text index, before overlap suppression."""
        shingles, offsets = words.shingles(self._shingle_words)
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        matches_by_text = defaultdict(list)
        for level, template_id, starts in self._candidates(shingles, offsets):
            ends = np.minimum(text_ends[starts], np.append(starts[1:], len(shingles)))
            positions = concat_ranges(
                starts, np.minimum(ends - starts, 2 ** (level + 1))
            )
            for match in self._patterns[template_id].matches(
                positions, shingles[positions], text_ends[positions]
            ):
                text_idx = int(np.searchsorted(offsets, match.first, side="right")) - 1
                matches_by_text[text_idx].append(
                    match._replace(
                        first=match.first - offsets[text_idx],
                        last=match.last - offsets[text_idx],
                    )
                )
        return matches_by_text

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(level, template id, window starts)`` for each template that collides with at least one window."""
        max_template_length = 2 ** max(self.n_bands)
        hits = defaultdict(list)
        step = max(_SHINGLE_BATCH_SIZE, 4 * max_template_length)
        # Signatures are many times larger than the text, so compute them in overlapping chunks to bound memory.
        for chunk_start in range(0, len(shingles), step):
            chunk = shingles[chunk_start : chunk_start + step + max_template_length]
            for level, keys, starts in self._band_keys(
                chunk, np.unique(np.clip(offsets - chunk_start, 0, len(chunk)))
            ):
                hits[level].append((keys, chunk_start + starts))
        for level, level_hits in hits.items():
            (keys, starts), (table_keys, table_templates) = (
                map(np.concatenate, zip(*level_hits)),
                self._tables[level],
            )
            probe_idx, entry_idx = lookup(table_keys, keys)
            template_ids = table_templates[entry_idx]
            for template_id in np.unique(template_ids).tolist():
                yield level, template_id, np.unique(
                    starts[probe_idx[template_ids == template_id]]
                )

    def _band_keys(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(level, band keys, window starts)``, prefiltered to the keys that may belong to a template."""
        layout = list(_iter_window_levels(offsets, max(self.n_bands) + 1))
        for band in range(0, max(self.n_bands.values()), _BAND_BATCH_SIZE):
            blocks = _permute_shingles(
                shingles,
                self._multipliers[ROWS_PER_BAND * band :][
                    : ROWS_PER_BAND * _BAND_BATCH_SIZE
                ],
            )
            for level, windows in enumerate(layout):
                minhashes = np.minimum(
                    blocks, blocks.take(windows.next_blocks, axis=0), out=blocks
                )
                if band < self.n_bands.get(level, 0):
                    keys = minhashes.view(np.uint64).ravel()
                    hit_idx = np.flatnonzero(self._is_used.take(_cells(keys)))
                    yield level, keys[hit_idx], windows.starts[
                        hit_idx // _BAND_BATCH_SIZE
                    ]
                blocks = minhashes.take(windows.promoted, axis=0)


def _permute_shingles(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return each shingle's hash under each MinHash permutation."""
    return shingles.astype(np.uint32)[:, None] * multipliers


def _cells(keys: np.ndarray) -> np.ndarray:
    cells = keys * GOLDEN_RATIO_64
    cells >>= 64 - _CELL_BITS
    return cells.view(np.int64)


def _iter_window_levels(offsets: np.ndarray, n_levels: int) -> Iterator[_WindowLevel]:
    """Yield each level's window layout from shingle offsets. Windows align to text starts and stop at text ends."""
    block_counts = np.diff(offsets)
    for level in range(n_levels):
        block_indices = concat_ranges(0, block_counts)
        next_blocks = np.arange(len(block_indices)) + (
            block_indices + 1 < np.repeat(block_counts, block_counts)
        )
        starts = np.repeat(offsets[:-1], block_counts) + (block_indices << level)
        yield _WindowLevel(starts, next_blocks, np.flatnonzero(block_indices % 2 == 0))
        block_counts = (block_counts + 1) // 2
