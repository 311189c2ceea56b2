"""NumPy helpers for hashing and for ragged arrays (many short sequences stored as a flat array with offsets)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_ngrams(symbols: np.ndarray, n: int) -> np.ndarray:
    """Hash every n-gram in an array of 64-bit symbols."""
    n_ngrams = max(len(symbols) - n + 1, 0)
    hashes = symbols[:n_ngrams].copy()
    for shift in range(1, n):
        hashes *= GOLDEN_RATIO_64
        hashes += symbols[shift : shift + n_ngrams]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    totals = np.zeros(len(offsets) - 1, dtype or values.dtype)
    totals[non_empty_indices] = np.add.reduceat(
        values, offsets[non_empty_indices], dtype=totals.dtype
    )
    return totals


def sort_and_flag_distinct(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each sequence in place and return a mask of the first occurrence of each value within its sequence."""
    for i in np.flatnonzero(np.diff(offsets) > 1):
        values[offsets[i] : offsets[i + 1]].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]


def lookup(
    sorted_keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``probes`` and ``sorted_keys`` of all pairs of equal values."""
    starts = np.searchsorted(sorted_keys, probes)
    counts = np.searchsorted(sorted_keys, probes, side="right") - starts
    return owners(counts), concat_ranges(starts, counts)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and value offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per sequence, containing the raw bytes of its elements."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
