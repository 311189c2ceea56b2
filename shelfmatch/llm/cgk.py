"""Locality-sensitive hashing (LSH) for edit distance, with exact verification of candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucky, STOC 2016) is a random walk over a sequence. Each step
emits the current symbol, and a random bit derived from the step and symbol decides whether to advance.
Walks over similar sequences resynchronize after an edit, so a small edit distance gives a small Hamming
distance, and a few sampled coordinates form a hash key. Symbols are 64-bit hashes, with 0 as padding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfmatch.llm.arrays import mix64
from shelfmatch.llm.memo import remembered

# A walk advances every second step on average, so coordinates beyond this would often be padding.
STEPS_PER_SYMBOL = 1.75
TABLES_PER_WALK = 4
SAMPLES_PER_TABLE = 4
# Each hash table samples from a window of the embedding that covers this fraction of the sequence.
SAMPLE_SPAN_RATIO = 0.3

# Calibration targets this fraction of the allowed miss rate, so that recall generalizes beyond the trials.
_MARGIN = 0.2
_WALKS_PER_TRIAL = 2


def embed(sequences: np.ndarray, walks: range) -> np.ndarray:
    """Return the CGK embeddings of ``sequences`` for the given walk IDs, indexed by step, walk and row."""
    n_rows, length = sequences.shape
    symbols = np.pad(sequences, [(0, 0), (0, 1)]).ravel()
    positions = np.tile(np.arange(n_rows) * (length + 1), (len(walks), 1))
    multipliers = (
        _random_per_walk(walks, 0, math.ceil(STEPS_PER_SYMBOL * length)).T[:, :, None]
        | 1
    )
    embedding = np.empty((len(multipliers), *positions.shape), np.uint64)
    for step_output, multiplier in zip(embedding, multipliers):
        symbols.take(positions, out=step_output, mode="clip")
        positions += (step_output * multiplier).view(np.int64) < 0
    return embedding


def compute_lsh_keys(sequences: np.ndarray, walks: range) -> np.ndarray:
    """Return one LSH key per walk and hash table for each row of ``sequences``.

    Walks rarely resynchronize after a block insertion or deletion, so each table samples only a random window
    of the embedding, which can fall entirely on one side of such an edit. Samples are evenly spaced because
    nearby coordinates often hold the same symbol, which would cause collisions with unrelated sequences.
    """
    embedding = embed(sequences, walks)
    shape = (len(walks), TABLES_PER_WALK, SAMPLES_PER_TABLE)
    random_values = _random_per_walk(
        walks, 1, TABLES_PER_WALK * SAMPLES_PER_TABLE
    ).reshape(shape)
    relative_positions = (random_values[..., :1] >> 32) / 2**32 * (
        1 - SAMPLE_SPAN_RATIO
    ) + np.linspace(0, SAMPLE_SPAN_RATIO, SAMPLES_PER_TABLE)
    sampled = embedding[
        (relative_positions * len(embedding)).astype(np.int64),
        np.arange(len(walks))[:, None, None],
    ]
    keys = ((sampled + 1) * (mix64(random_values) | 1)[..., None]).sum(2)
    return keys.reshape(-1, len(sequences)).T


def _random_per_walk(walks: range, stream_id: int, n: int) -> np.ndarray:
    """Return ``n`` deterministic pseudo-random numbers for each walk."""
    return mix64(
        mix64(np.array(walks, np.uint64) * 2 + stream_id)[:, None]
        + np.arange(n, dtype=np.uint64)
    )


@remembered
def walks_for_recall(length: int, n_edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` on copies with ``n_edits`` edits.

    The theoretical distortion bound is too loose for sizing hash tables. Instead, each pattern from
    ``_generate_edit_patterns`` is applied to random sequences, and walks are added until even the worst pattern
    collides often enough. Only the windows present in every text are tested: those aligned with the start and
    the end of the copy.
    """
    if not n_edits:
        return 1
    rng = np.random.default_rng([length, n_edits])
    n_trials = math.ceil(1 / _MARGIN / (1 - recall))
    max_walks = 0
    for edit_pattern in _generate_edit_patterns(length, n_edits):
        symbols = rng.integers(1, 2**64, (n_trials, length + 3 * n_edits), np.uint64)
        filler_indices = np.arange(length + n_edits, symbols.shape[1])
        windows = sliding_window_view(
            np.insert(filler_indices, n_edits, edit_pattern), length
        )
        unmatched = symbols[
            :, [np.arange(length), windows[n_edits], windows[-1 - n_edits]]
        ]
        n_walks = 0
        while len(unmatched) > 1:
            walks = range(n_walks, n_walks + _WALKS_PER_TRIAL)
            keys = compute_lsh_keys(unmatched.reshape(-1, length), walks).reshape(
                len(unmatched), 3, -1
            )
            unmatched = unmatched[(keys[:, :1] != keys[:, 1:]).all((1, 2))]
            n_walks = walks.stop
        max_walks = max(max_walks, n_walks)
    return max_walks


def _generate_edit_patterns(length: int, n_edits: int) -> Iterator[list[int]]:
    """Yield copies of ``range(length)`` with edits of a single type, in one to three blocks or evenly spaced."""
    layouts = [[position] * n_edits for position in (0, 0.2, 0.35, 0.5, 0.7)]
    layouts += [
        [(edit_idx % n_blocks + 1) / (n_blocks + 1) for edit_idx in range(n_edits)]
        for n_blocks in (2, 3, n_edits)
    ]
    distinct_layouts = sorted({tuple(sorted(layout)) for layout in layouts})
    for layout, (n_removed, n_added) in product(
        distinct_layouts, [(1, 0), (0, 1), (1, 1)]
    ):
        edited = list(range(length))
        for edit_idx in reversed(range(n_edits)):
            start = (
                round(layout[edit_idx] * (length - n_removed * n_edits))
                + n_removed * edit_idx
            )
            edited[start : start + n_removed] = [length + edit_idx] * n_added
        yield edited


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the first substring of ``text`` with minimum edit distance to ``pattern``."""
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(
        pattern[::-1], text[max(end - len(pattern) - distance, 0) : end][::-1]
    )
    return distance, end - length, end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Run Myers' bit-parallel search (JACM 1999), which encodes a distance matrix column as bit vectors of +1/-1 deltas."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    last_bit = len(pattern) - 1
    column_mask = (1 << len(pattern)) - 1
    vertical_pos = column_mask
    vertical_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_bit & 1) - (horizontal_neg >> last_bit & 1)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & column_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & column_mask
        if distance < best[0]:
            best = distance, end
    return best
