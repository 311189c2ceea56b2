"""Encode texts to SentencePiece ids with n-best segmentations, and decode ids back to texts.

A segmentation's score is the sum of its pieces' log-probabilities. Unigram models provide these directly.
BPE models only provide merge ranks, and summing ranks would favour many short pieces, so the ranks are
converted to probabilities using Zipf's law. The best segmentation then has about the same length as the
standard BPE encoding and decodes to the same text, but is not guaranteed to be identical.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    arrow_udf,
    col,
    concat,
    inline,
    lit,
    reverse,
    size,
    struct,
    transform,
)

from shelfmatch.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sums,
)
from shelfmatch.llm.lattice import Lattice, Vocabulary
from shelfmatch.llm.words import map_texts

_SPACE, _SPACE_MARK = ord(" "), "▁"
_SPLICE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "splices": pa.list_(_SPLICE_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {
        "ids": pa.list_(pa.int32()),
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)


class PieceModel:
    """A SentencePiece vocabulary of pieces and scores, indexed by id.

    The 256 byte-fallback pieces ``<0x00>`` to ``<0xFF>`` are required to encode unknown characters.
    ``special_ids`` identifies control pieces such as ``<s>``, which are never emitted by encoding and decode
    to an empty string.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Sequence[float],
        special_ids: Sequence[int] = (),
    ):
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        byte_ids = [piece_to_id.get(f"<0x{byte:02X}>") for byte in range(256)]
        if None in byte_ids:
            raise ValueError("the model has no byte fallback")
        reserved = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        } | dict.fromkeys(special_ids, b"")
        surfaces = {
            i: piece.replace(_SPACE_MARK, " ").encode()
            for i, piece in enumerate(pieces)
            if i not in reserved
        }
        self.scores = scores
        self._vocabulary = Vocabulary(surfaces, scores, byte_ids)
        self._surfaces = pa.array(
            [surface for _, surface in sorted((surfaces | reserved).items())],
            pa.large_binary(),
        )

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file. The model must not normalize text, other than prepending one space.

        If all scores are integers, they are treated as merge ranks and converted with ``zipf_scores``. This is
        the only method that requires the optional ``sentencepiece`` dependency.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        test_text = " A  ﬁ\t"
        if model.normalize(test_text) != f" {test_text}".replace(" ", _SPACE_MARK):
            raise ValueError(f"{path} normalizes texts, so they could not be restored")
        ids = list(range(model.get_piece_size()))
        special_ids = [
            i
            for i in ids
            if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = zipf_scores(
                [
                    len(ids) if model.is_byte(i) or i in special_ids else 1 - scores[i]
                    for i in ids
                ]
            )
        return cls([model.id_to_piece(i) for i in ids], scores, special_ids)

    def encode(self, texts: pa.Array, n_best: int) -> pa.Array:
        """Encode a batch of texts into structs with the fields documented in ``encode_texts``."""
        words, offsets = _split_words(texts, self._vocabulary)
        dict_array = words.dictionary_encode()
        lattice, words = (
            Lattice(self._vocabulary, *flatten_bytes(dict_array.dictionary)),
            dict_array.indices.to_numpy(),
        )
        n_pieces = np.diff(lattice.best_offsets)[words]
        piece_offsets = lengths_to_offsets(n_pieces)
        ids = to_list_array(
            lattice.best_ids[concat_ranges(lattice.best_offsets[words], n_pieces)],
            piece_offsets[offsets],
        )
        scores = sums(lattice.best_scores[words], offsets)
        alternatives = [
            _find_alternative_segmentations(
                lattice, words[start:end], piece_offsets[start : end + 1], score, n_best
            )
            for (start, end), score in zip(pairwise(offsets.tolist()), scores.tolist())
        ]
        fields = [
            ids,
            pa.array(scores),
            pa.array(alternatives, _ALTERNATIVES_TYPE),
            pc.equal(self.decode(ids), texts),
        ]
        return pa.StructArray.from_arrays(
            fields, type=_ENCODING_TYPE, mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. See ``decode_ids`` for edge cases."""
        flat_ids = ids.flatten()
        is_valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        data, byte_offsets = flatten_bytes(
            self._surfaces.take(pc.if_else(is_valid, flat_ids, None))
        )
        text_offsets = byte_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        texts = [
            raw.removeprefix(b" ").decode(errors="replace")
            for raw in to_binary_array(data, text_offsets).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )


def zipf_scores(ranks: Sequence[float]) -> np.ndarray:
    """Convert 1-based ranks to Zipf log-probabilities, capping each rank at ``len(ranks)``.

    Results are rounded to single precision, like native model scores, so that sums are exact and ties between
    paths are preserved.
    """
    weights = 1 / np.minimum(ranks, len(ranks))
    return np.log(weights / weights.sum()).astype(np.float32).astype(np.float64)


def encode_texts(docs_df: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Add up to ``n_best`` top-scoring segmentations of each row's full ``text``.

    ``ids`` and ``score`` describe the best segmentation, and ``round_trip`` is true if it decodes to the input.
    ``alternatives`` holds the next best, each stored as a score and the ``(start, end, ids)`` splices to apply
    to the best one; use ``explode_segmentations`` to expand them. Ties are broken deterministically.

    An empty text yields no ids and a score of 0, and a null text yields nulls. Control piece names are treated
    as plain text, and a literal U+2581 is encoded with byte fallback so that it does not decode to a space.
    Texts are never truncated, and encoding uses about 30x the text size in memory. Other columns and duplicate
    rows are preserved, and existing columns with the output names are overwritten.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    encoding = map_texts("text", partial(model.encode, n_best=n_best), _ENCODING_TYPE)
    return docs_df.withColumns(
        {field.name: encoding[field.name] for field in _ENCODING_TYPE}
    )


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Explode ``encode_texts`` output to one row per segmentation: 1-based ``rank``, ``score`` and full ``ids``."""

    def apply_splice(ids: Column, splice: Column) -> Column:
        return concat(
            F.slice(ids, 1, splice.start),
            splice.ids,
            F.slice(ids, splice.end + 1, size(ids)),
        )

    def build_segmentation(rank: Column, score: Column, ids: Column) -> Column:
        return struct(rank.alias("rank"), score.alias("score"), ids.alias("ids"))

    best = build_segmentation(lit(1), col("score"), col("ids"))
    alternatives = transform(
        "alternatives",
        lambda alt, i: build_segmentation(
            i + 2, alt.score, aggregate(reverse(alt.splices), "ids", apply_splice)
        ),
    )
    passthrough_cols = [
        name
        for name in encoded_df.columns
        if name.lower() not in ("rank", *_ENCODING_TYPE.names)
    ]
    return encoded_df.select(
        *(f"`{name}`" for name in passthrough_cols),
        inline(array_prepend(alternatives, best)),
    )


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, overwriting any existing column of that name.

    A null list yields a null text. Control pieces, null ids and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return df.withColumn("text", arrow_udf(decode, "string")("ids"))


def _split_words(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text and split at boundaries no piece can span, including between words."""
    data, offsets = flatten_bytes(texts)
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], _SPACE)
    offsets = offsets + lengths_to_offsets(is_non_empty)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = ~vocabulary.joins.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_word_start[offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    return to_binary_array(data, word_starts), np.searchsorted(word_starts, offsets)


def _find_alternative_segmentations(
    lattice: Lattice, words: np.ndarray, offsets: np.ndarray, score: float, n_best: int
) -> list[tuple]:
    """Return the next-best segmentations of one text. ``offsets`` marks where each word's best ids start.

    Pieces never span words. The ``n_best - 1`` words with the smallest score margins already yield that many
    alternatives when changed one at a time, so the search can skip all other words.
    """
    candidates = np.sort(
        np.argsort(lattice.margins[words], kind="stable")[: n_best - 1]
    )
    if not len(candidates):
        return []
    starts = (offsets[candidates] - offsets[0]).tolist()
    ends = (offsets[candidates + 1] - offsets[0]).tolist()
    (_, best_ids), *alternatives = lattice.paths(words[candidates].tolist(), n_best)
    return [
        (
            score - loss,
            [
                (start, end, new)
                for start, end, new, old in zip(starts, ends, ids, best_ids)
                if new != old
            ],
        )
        for loss, ids in alternatives
    ]
