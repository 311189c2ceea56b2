"""Tokenize batches of text into arrays of 64-bit word hashes, and pass such batches to Python through Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from shelfmatch.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    sums,
)

# Texts are processed in slices of about this size, which bounds the size of intermediate arrays.
SLICE_BYTES = 2**20
# Per-row overhead added to the text length when sizing a slice.
ROW_BYTES = 64
# Spark config for text processing. Each batch is copied several times off-heap when it is transferred to Python.
TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_IS_ALPHANUMERIC = np.array([chr(code).isalnum() for code in range(0x10000)])
# Kana and CJK ideographs, which are written without spaces.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts. The tokens of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def span(
        self, text_index: int, start_token: int, end_token: int
    ) -> tuple[int, int]:
        """Return the start and end code point offsets of tokens ``start_token:end_token`` within a text."""
        start_byte = self.starts[self.offsets[text_index] + start_token]
        end_byte = self.ends[self.offsets[text_index] + end_token - 1]
        start = _count_code_points(self.data[self.text_starts[text_index] : start_byte])
        return start, start + _count_code_points(self.data[start_byte:end_byte])

    def padded(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes padded with ``n`` zeros after each text, and the adjusted offsets."""
        hashes = np.insert(self.hashes, np.repeat(self.offsets[1:], n), 0)
        return hashes, self.offsets + n * np.arange(len(self.offsets))

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``n``-token shingles, with offsets. A shorter text has one shingle, or none if it has no tokens."""
        lengths = np.diff(self.offsets)
        counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
        hashes, offsets = self.padded(n - 1)
        return hash_ngrams(hashes, n)[
            concat_ranges(offsets[:-1], counts)
        ], lengths_to_offsets(counts)


def tokenize_whitespace(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalization."""
    data, offsets = flatten_bytes(texts)
    return _words(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of letters and digits. Each kana or ideograph is a separate token."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = (data >= ord("a")) & (data <= ord("z")) | (data >= ord("0")) & (
        data <= ord("9")
    )
    lead_idx = np.flatnonzero((data >= 0xC0) & (data < 0xF0))
    byte1, byte2, byte3 = (
        data.take(lead_idx + n, mode="clip").astype(np.int32) for n in range(3)
    )
    is_two_byte = byte1 < 0xE0
    code_points = (byte1 & 0x1F) << 6 | byte2 & 0x3F
    code_points = np.where(is_two_byte, code_points, code_points << 6 | byte3 & 0x3F)
    last_idx = lead_idx + 2 - is_two_byte
    in_word[lead_idx] = in_word[lead_idx + 1] = in_word[last_idx] = _IS_ALPHANUMERIC[
        code_points
    ]
    is_cjk = (code_points >= _CJK_CODE_POINTS.start) & (
        code_points < _CJK_CODE_POINTS.stop
    )
    return _words(
        data,
        offsets,
        in_word,
        np.concatenate([offsets, lead_idx[is_cjk], last_idx[is_cjk] + 1]),
    )


def _words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, boundaries: np.ndarray
) -> TokenizedTexts:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[boundaries] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = _hash_bytes(data, starts, ends - starts)
    return TokenizedTexts(
        hashes, np.searchsorted(starts, offsets), data, offsets, starts, ends
    )


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range of ``data``, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[positions] & _LOW_BYTE_MASKS.take(n_remaining, mode="clip"))
            + n_remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_idx] - 1) // 8
    chunk_offsets = 8 * concat_ranges(1, n_chunks)
    word_idx = np.repeat(long_idx, n_chunks)
    hashes[long_idx] += sums(
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
        lengths_to_offsets(n_chunks),
    )
    return hashes


def _count_code_points(data: np.ndarray) -> int:
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``n_bytes`` without splitting any text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(cumulative_bytes // n_bytes, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield texts.slice(start, end - start)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF. Invalid UTF-8 bytes are replaced with U+FFFD."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_slices(batch, slice_bytes))

    return arrow_udf(map_slices, from_arrow_type(return_type))(make_valid_utf8(text))
