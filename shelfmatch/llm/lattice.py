"""Subword segmentation lattice, with a forward Viterbi pass and a backward A* search for the n-best paths."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import count, pairwise

import numpy as np

from shelfmatch.llm.arrays import lengths_to_offsets, concat_ranges

# Sentinel byte that never occurs in UTF-8. It precedes each word as its start node, and no piece can span it.
_SEPARATOR = 0xFF
# Character length in bytes, indexed by lead byte; 0 for bytes that cannot start a character.
_UTF8_CHAR_LENGTHS = np.repeat(
    [1, 0, 2, 3, 4, 0], [0x80, 0x40, 0x20, 0x10, 0x08, 0x08]
).astype(np.uint8)


class Vocabulary:
    """Scored subword pieces. Those in ``surfaces`` are matched against text; ``byte_ids`` are the byte fallback."""

    def __init__(
        self,
        surfaces: dict[int, bytes],
        scores: Sequence[float],
        byte_ids: Sequence[int],
    ):
        self.no_piece = len(scores)
        self.scores = np.append(scores, -np.inf)
        self.byte_ids = np.array(byte_ids)
        # In the matching automaton, state 0 is the dead state and state 1 is the start state.
        trie_edges: dict[int, int] = {}
        piece_of_state = [self.no_piece] * 2
        # Whether each pair of bytes can be adjacent within a piece or a character.
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        for piece, surface in surfaces.items():
            for pair in pairwise(surface):
                self.joins[pair] = True
            state = 1
            for byte in surface:
                state = trie_edges.setdefault(state << 8 | byte, len(piece_of_state))
                if state == len(piece_of_state):
                    piece_of_state.append(self.no_piece)
            piece_of_state[state] = piece
        self.piece_of_state = np.array(
            piece_of_state, np.min_scalar_type(self.no_piece)
        )
        self._moves = np.array(list(trie_edges.items()), np.int64).reshape(-1, 2)

    @cached_property
    def transitions(self) -> np.ndarray:
        """The transition table, indexed by ``state << 8 | byte``. It is large, so each task builds it lazily."""
        transitions = np.zeros(
            len(self.piece_of_state) << 8, np.min_scalar_type(len(self.piece_of_state))
        )
        transitions[self._moves[:, 0]] = self._moves[:, 1]
        return transitions


class Lattice:
    """Segmentation lattices for a batch of words. A node is the position of the last byte consumed.

    ``best_ids`` and ``best_offsets`` hold each word's best path, and ``best_scores`` holds its score.
    ``margins`` holds the score gap to the second-best path, or infinity if the word has only one path.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        self._vocabulary = vocabulary
        self._starts = offsets[:-1] + np.arange(len(offsets) - 1)
        self._ends = self._starts + np.diff(offsets)
        self._pieces = self._match(np.insert(data, offsets, _SEPARATOR))
        self._forward = np.zeros(self._pieces.shape[1])
        self._run_viterbi()
        self.best_scores = self._forward[self._ends]
        self.best_ids, self.best_offsets, self.margins = self._trace_back()

    def _match(self, data: np.ndarray) -> np.ndarray:
        """Return the piece id for each length and end node, using byte fallback for out-of-vocabulary characters."""
        vocabulary = self._vocabulary
        pieces_by_length = []
        positions = np.arange(len(data))
        states = np.ones(len(data), np.int64)
        while len(positions) or len(pieces_by_length) < _UTF8_CHAR_LENGTHS.max():
            states = vocabulary.transitions.take(states << 8 | data.take(positions))
            active = np.flatnonzero(states != 0)
            positions = positions.take(active)
            states = states.take(active).astype(np.int64)
            piece_ids = np.full(
                len(data), vocabulary.no_piece, vocabulary.piece_of_state.dtype
            )
            piece_ids[positions] = vocabulary.piece_of_state.take(states)
            pieces_by_length.append(piece_ids)
            positions += 1
        pieces = np.stack(pieces_by_length)
        char_lengths = _UTF8_CHAR_LENGTHS.take(data)
        char_starts = np.flatnonzero(char_lengths != 0)
        char_lengths = char_lengths[char_starts].astype(np.int64)
        is_unknown = (
            pieces[char_lengths - 1, char_starts + char_lengths - 1]
            == vocabulary.no_piece
        )
        fallback_positions = concat_ranges(
            char_starts[is_unknown], char_lengths[is_unknown]
        )
        pieces[0, fallback_positions] = vocabulary.byte_ids[data[fallback_positions]]
        return pieces

    def _arrivals(self, nodes: np.ndarray, max_length: int) -> np.ndarray:
        """Return the best path score into each node for each incoming piece length up to ``max_length``."""
        pieces = self._pieces[:max_length].take(nodes, axis=1)
        predecessors = nodes - np.arange(1, len(pieces) + 1)[:, None]
        return self._forward.take(
            predecessors, mode="clip"
        ) + self._vocabulary.scores.take(pieces)

    def _run_viterbi(self) -> None:
        lengths = self._ends - self._starts
        starts_longest_first = self._starts[np.argsort(-lengths, kind="stable")]
        n_longer = len(lengths) - np.cumsum(np.bincount(lengths))
        for position, n_words in enumerate(n_longer[:-1].tolist(), 1):
            nodes = starts_longest_first[:n_words] + position
            self._forward[nodes] = self._arrivals(nodes, position).max(0)

    def _trace_back(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        best_pieces = np.full(len(self._forward), -1, np.int32)
        margins = np.full(len(self._ends), np.inf)
        n_pieces = np.zeros(len(self._ends), np.int64)
        words = np.arange(len(self._ends))
        nodes = self._ends
        while len(words):
            incoming_scores = self._arrivals(nodes, len(self._pieces))
            best_edges = incoming_scores.argmax(0)
            best_pieces[nodes] = self._pieces[best_edges, nodes]
            incoming_scores[best_edges, np.arange(len(nodes))] = -np.inf
            margins[words] = np.minimum(
                margins[words], self._forward[nodes] - incoming_scores.max(0)
            )
            n_pieces[words] += 1
            nodes = nodes - best_edges - 1
            unfinished = nodes > self._starts[words]
            words = words[unfinished]
            nodes = nodes[unfinished]
        return best_pieces[best_pieces >= 0], lengths_to_offsets(n_pieces), margins

    def paths(
        self, words: list[int], n_best: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the n-best paths through a word sequence as ``(loss relative to the best path, piece ids per word)``.

        A hypothesis is a partial path from a node to the end. That node's Viterbi score is an exact A* heuristic,
        so no expansion is wasted and the agenda can be pruned to the number of paths still needed. Ties are broken
        in LIFO order, which completes one path before starting another and makes the first path match ``best_ids``.
        """
        starts = self._starts[words].tolist()
        ends = self._ends[words].tolist()
        tiebreaker = count(0, -1)
        agenda = [(0.0, next(tiebreaker), len(words) - 1, ends[-1], None)]
        while agenda and n_best:
            loss, _, word, node, suffix = agenda.pop(0)
            if node == starts[word] and word:
                word, node = word - 1, ends[word - 1]
            if node != starts[word]:
                for edge_loss, predecessor, piece in self._edges_into(node):
                    insort(
                        agenda,
                        (
                            loss + edge_loss,
                            next(tiebreaker),
                            word,
                            predecessor,
                            (word, piece, suffix),
                        ),
                    )
                del agenda[n_best:]
                continue
            ids: list[list[int]] = [[] for _ in words]
            while suffix:
                word, piece, suffix = suffix
                ids[word].append(piece)
            yield loss, ids
            n_best -= 1

    def _edges_into(self, node: int) -> list[tuple[float, int, int]]:
        """Return a node's incoming edges as ``(loss relative to the best edge, predecessor, piece)``, longest first."""
        forward = self._forward.item
        scores = self._vocabulary.scores.item
        no_piece = self._vocabulary.no_piece
        return [
            (
                forward(node) - (forward(node - length) + scores(piece)),
                node - length,
                piece,
            )
            for length, piece in enumerate(self._pieces[:, node].tolist(), 1)
            if piece != no_piece
        ][::-1]
