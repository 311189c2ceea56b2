"""LSH index of benchmark items, used to search batches of texts for leaked copies.

Each item is indexed as one or more *pieces* of up to ``WORDS_PER_PIECE`` words, because CGK random walks diverge
on long sequences. By the pigeonhole principle, every copy has a piece with at most its proportional share of the
edits. Piece sizes are rounded down to the smallest size with the same edit budget, so any benchmark needs only a
few distinct sizes.

A text window of a piece's size becomes a candidate if it shares a ``cgk`` key with that piece. N-gram count filters
reduce the work before and after that step without false negatives: one edit changes at most ``n`` word n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfmatch.llm import cgk
from shelfmatch.llm.arrays import (
    to_list_array,
    lookup,
    hash_ngrams,
    owners,
    concat_ranges,
)
from shelfmatch.llm.words import TokenizedTexts, tokenize_alphanumeric

WORDS_PER_PIECE = 32
# Candidate start positions are grouped into buckets of this many words.
STRETCH_WORDS = 16
# The prefilter has this many one-byte cells per n-gram in the pieces, capped at MAX_CELLS in total.
CELLS_PER_RUN = 32
MAX_CELLS = 2**25

PIECE_SCHEMA = pa.schema(
    {
        "item": "int64",
        "place": "int64",
        "size": "int64",
        "keys": pa.list_(pa.int64()),
        "runs": pa.list_(pa.int32()),
    }
)
LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int32(),
            "end": pa.int32(),
            "n_edits": pa.int32(),
        }
    )
)

_WINDOW_BATCH_SIZE = 256
_COLLISION_BATCH_SIZE = 8192
# Separator between texts. Unlike ``cgk`` padding, it does not stop a walk from advancing.
_GAP = 1


class SizeClass(NamedTuple):
    """Search parameters for pieces of one ``size``.

    A window over a copy contains at least ``n_needed`` of the piece's n-grams, each ``run_words`` words long.
    """

    size: int
    run_words: int
    n_needed: int
    walks: range
    bit: int


def build_size_classes(
    sizes: Iterable[int], max_edit_share: float, recall: float
) -> dict[int, SizeClass]:
    """Build a ``SizeClass`` for each piece size, with enough walks to achieve ``recall``."""
    classes = {}
    for rank, size in enumerate(sorted(set(sizes))):
        n_edits = max(math.ceil(round(max_edit_share * (size + 1), 9)) - 1, 0)
        min_shared_ngrams = {n: size + 1 - n * (n_edits + 1) for n in (3, 2, 1)}
        ngram_size = next(
            n for n, n_ngrams in min_shared_ngrams.items() if n_ngrams > 0
        )
        walks = range(cgk.walks_for_recall(size, n_edits, recall))
        classes[size] = SizeClass(
            size, ngram_size, min_shared_ngrams[ngram_size], walks, rank % 8
        )
    return classes


def compute_piece_sizes(
    n_words: np.ndarray, max_edit_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece count and piece size for each item, given its word count."""
    n_pieces = -(-n_words // WORDS_PER_PIECE)
    max_sizes, n_edits = (
        total // np.maximum(n_pieces, 1)
        for total in (n_words, _max_edits(max_edit_share, n_words))
    )
    exact_match_sizes = np.where(
        max_sizes <= 4, max_sizes, 2 ** np.log2(np.maximum(max_sizes, 1)).astype(int)
    )
    return n_pieces, np.where(
        n_edits > 0,
        np.round(n_edits / (max_edit_share or 1), 9).astype(int),
        exact_match_sizes,
    )


def _max_edits(max_edit_share: float, n_words: np.ndarray | int) -> np.ndarray:
    return np.round(max_edit_share * n_words, 9).astype(int)


def embed_pieces(
    item_numbers: np.ndarray,
    words: TokenizedTexts,
    classes: dict[int, SizeClass],
    max_edit_share: float,
) -> Iterator[pa.RecordBatch]:
    """Split items into pieces and yield their LSH keys and n-gram hashes, one batch per piece size."""
    n_words = np.diff(words.offsets)
    n_pieces, sizes = compute_piece_sizes(n_words, max_edit_share)
    item_indices = owners(n_pieces)
    piece_offsets = concat_ranges(0, n_pieces) * (
        n_words[item_indices] // n_pieces[item_indices]
    )
    for size in np.unique(sizes[item_indices]).tolist():
        size_class, mask = classes[size], sizes[item_indices] == size
        pieces = sliding_window_view(words.hashes, size)[
            words.offsets[item_indices[mask]] + piece_offsets[mask]
        ]
        batches = np.array_split(pieces, math.ceil(len(pieces) / _WINDOW_BATCH_SIZE))
        keys = np.vstack(
            [cgk.compute_lsh_keys(batch, size_class.walks) for batch in batches]
        ).view(np.int64)
        metadata = [
            item_numbers[item_indices[mask]],
            piece_offsets[mask],
            np.full(len(pieces), size),
        ]
        yield pa.record_batch(
            [
                *metadata,
                matrix_to_list_array(keys),
                matrix_to_list_array(_hash_window_ngrams(pieces, size_class)),
            ],
            PIECE_SCHEMA,
        )


def matrix_to_list_array(values: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(values.ravel(), np.arange(len(values) + 1) * values.shape[1])


def _compute_ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    return (hash_ngrams(hashes, n) >> 33).astype(np.int32)


def _hash_window_ngrams(windows: np.ndarray, size_class: SizeClass) -> np.ndarray:
    return sliding_window_view(
        _compute_ngram_hashes(windows.ravel(), size_class.run_words),
        size_class.size - size_class.run_words + 1,
    )[:: size_class.size]


def compute_prefilter_size(n_ngrams: int) -> int:
    """Return the number of prefilter cells for ``n_ngrams`` n-grams. The result is a power of two."""
    return min(1 << (CELLS_PER_RUN * max(n_ngrams, 1) - 1).bit_length(), MAX_CELLS)


class WindowBatch(NamedTuple):
    """A batch of same-size windows, with each one's text index, start word offset, n-gram hashes and LSH keys."""

    kind: SizeClass
    texts: np.ndarray
    starts: np.ndarray
    runs: np.ndarray
    keys: np.ndarray


class WindowPrefilter:
    """Selects and hashes the windows that may match a piece, without identifying the item.

    Each n-gram hash maps to a cell, in which a size class's ``bit`` is set if any of its pieces contains the n-gram.
    """

    def __init__(self, classes: dict[int, SizeClass], cells: np.ndarray):
        self._classes, self._cells = classes, cells

    def windows(self, words: TokenizedTexts) -> Iterator[WindowBatch]:
        """Yield batches of windows that pass the prefilter.

        Windows may extend past either end of a text, to catch copies missing the item's first or last words.
        """
        hashes = np.insert(
            words.hashes, np.repeat(words.offsets, WORDS_PER_PIECE), _GAP
        )
        text_starts = words.offsets[:-1] + WORDS_PER_PIECE * np.arange(
            1, len(words.offsets)
        )
        ngram_sizes = {size_class.run_words for size_class in self._classes.values()}
        bitmasks = {
            n: self._cells.take(_compute_ngram_hashes(hashes, n) & len(self._cells) - 1)
            for n in ngram_sizes
        }
        for size, size_class in self._classes.items():
            starts = self._possible_windows(
                np.flatnonzero(bitmasks[size_class.run_words] & 1 << size_class.bit),
                size_class,
                len(hashes),
            )
            starts = starts[
                (starts > WORDS_PER_PIECE - size)
                & (starts < len(hashes) - WORDS_PER_PIECE)
            ]
            for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE]
                text_indices = np.searchsorted(text_starts, batch_starts + size) - 1
                windows = sliding_window_view(hashes, size)[batch_starts]
                keys = cgk.compute_lsh_keys(windows, size_class.walks)
                yield WindowBatch(
                    size_class,
                    text_indices,
                    batch_starts - text_starts[text_indices],
                    _hash_window_ngrams(windows, size_class),
                    keys,
                )

    @staticmethod
    def _possible_windows(
        hit_positions: np.ndarray, size_class: SizeClass, n_words: int
    ) -> np.ndarray:
        """Return the start positions of windows that contain at least ``size_class.n_needed`` n-gram hits."""
        earliest = hit_positions[size_class.n_needed - 1 :] - (
            size_class.size - size_class.run_words
        )
        latest = np.minimum(hit_positions[: len(earliest)], n_words - size_class.size)
        earliest = np.maximum(earliest, np.append(0, latest + 1)[:-1])
        return concat_ranges(earliest, np.maximum(latest - earliest + 1, 0))


class ItemPatterns(NamedTuple):
    """Item ids and word hashes, used to verify candidates."""

    ids: list[int | None]
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, words: TokenizedTexts) -> ItemPatterns:
        return cls(ids.to_pylist(), words.hashes, words.offsets)

    def verify(
        self, words: TokenizedTexts, candidates: np.ndarray, max_edit_share: float
    ) -> pa.Array:
        """Verify ``(text index, item index, start bucket)`` candidates by edit distance and return each text's leaks."""
        leaks: list[list[dict]] = [[] for _ in words.offsets[1:]]
        candidates = np.unique(candidates, axis=0)
        group_starts = np.flatnonzero(
            np.diff(candidates[:, :2], axis=0, prepend=-1).any(1)
        )
        for group_start, group_end in pairwise([*group_starts, len(candidates)]):
            text_idx, item_idx, _ = candidates[group_start]
            pattern = self.hashes[
                self.offsets[item_idx] : self.offsets[item_idx + 1]
            ].tolist()
            max_edits = int(_max_edits(max_edit_share, len(pattern)))
            text_hashes = words.hashes[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            n_edits, first_word, end = min(
                _find_matching_passages(
                    pattern,
                    text_hashes,
                    STRETCH_WORDS * candidates[group_start:group_end, 2],
                    max_edits,
                )
            )
            if n_edits <= max_edits:
                start, end = words.span(text_idx, first_word, end)
                leaks[text_idx].append(
                    {
                        "item_id": self.ids[item_idx],
                        "start": start,
                        "end": end,
                        "n_edits": n_edits,
                    }
                )
        return pa.array(leaks, LEAKS_TYPE)


def _find_matching_passages(
    pattern: list[int], text: np.ndarray, starts: np.ndarray, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(edit distance, start word, end word)`` of the best match near each cluster of sorted bucket starts."""
    margin = min(len(pattern), WORDS_PER_PIECE) + max_edits
    lookahead = STRETCH_WORDS + len(pattern) + margin
    for cluster in np.split(starts, np.flatnonzero(np.diff(starts) > lookahead) + 1):
        offset = max(int(cluster[0]) - margin, 0)
        distance, start, end = cgk.find_closest_substring(
            pattern, text[offset : max(cluster[-1] + lookahead, 0)].tolist()
        )
        yield distance, offset + start, offset + end


class _LshTables(NamedTuple):
    """The LSH tables for all pieces of one size, stored as a single sorted key array."""

    keys: np.ndarray
    piece_of_key: np.ndarray
    items: np.ndarray
    places: np.ndarray
    runs: np.ndarray


class ItemIndex(WindowPrefilter):
    """LSH index over an ``(item_id, text)`` table, with separate tables for each piece size.

    Items are embedded on construction unless precomputed ``pieces`` are supplied. In that case, ``items`` must
    have an ascending ``item`` column that the pieces reference.
    """

    def __init__(
        self,
        items: pa.Table,
        max_edit_share: float,
        recall: float,
        pieces: pa.Table | None = None,
    ):
        words = tokenize_alphanumeric(items["text"])
        n_pieces, sizes = compute_piece_sizes(np.diff(words.offsets), max_edit_share)
        classes = build_size_classes(
            sizes[n_pieces > 0].tolist(), max_edit_share, recall
        )
        item_numbers = (
            np.arange(len(items)) if pieces is None else items["item"].to_numpy()
        )
        if pieces is None:
            pieces = pa.Table.from_batches(
                embed_pieces(item_numbers, words, classes, max_edit_share), PIECE_SCHEMA
            )
        super().__init__(
            classes, np.zeros(compute_prefilter_size(int(n_pieces @ sizes)), np.uint8)
        )
        self._patterns = ItemPatterns.of(items["item_id"], words)
        self._share = max_edit_share
        self._tables: dict[int, _LshTables] = {}
        for size, size_class in classes.items():
            batch = pa.concat_batches(
                pieces.filter(pieces["size"].to_numpy() == size).to_batches()
            )
            keys, ngrams = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("keys", "runs")
            )
            order = np.argsort(keys.view(np.uint64), axis=None)
            metadata = (
                np.searchsorted(item_numbers, batch["item"].to_numpy()),
                batch["place"].to_numpy(),
            )
            piece_of_key = (order // keys.shape[1]).astype(np.int32)
            self._tables[size] = _LshTables(
                keys.view(np.uint64).take(order), piece_of_key, *metadata, ngrams
            )
            self._cells[ngrams & len(self._cells) - 1] |= 1 << size_class.bit

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the verified leaks in each text."""
        words = tokenize_alphanumeric(texts)
        candidate_batches = [
            candidates
            for windows in self.windows(words)
            for candidates in self._candidates(windows)
        ]
        return self._patterns.verify(
            words, np.vstack([np.empty((0, 3), int), *candidate_batches]), self._share
        )

    def _candidates(self, windows: WindowBatch) -> Iterator[np.ndarray]:
        """Yield ``(text, item, start bucket)`` rows for windows sharing an LSH key and enough n-grams with a piece."""
        tables = self._tables[windows.kind.size]
        probe_idx, entry_idx = lookup(tables.keys, windows.keys.ravel())
        collisions = np.unique(
            probe_idx // windows.keys.shape[1] * len(tables.items)
            + tables.piece_of_key[entry_idx]
        )
        for offset in range(0, len(collisions), _COLLISION_BATCH_SIZE):
            window_idx, piece_idx = np.divmod(
                collisions[offset : offset + _COLLISION_BATCH_SIZE], len(tables.items)
            )
            n_shared = (
                (windows.runs[window_idx, :, None] == tables.runs[piece_idx, None])
                .any(2)
                .sum(1)
            )
            start_buckets = (
                windows.starts[window_idx] - tables.places[piece_idx]
            ) // STRETCH_WORDS
            rows = np.column_stack(
                [windows.texts[window_idx], tables.items[piece_idx], start_buckets]
            )
            yield np.unique(rows[n_shared >= windows.kind.n_needed], axis=0)
