"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def deterministic_random(count: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 64-bit values that are identical in every process."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class Segments(NamedTuple):
    """Dictionary-encoded text segments: ``codes[bounds[i]:bounds[i + 1]]`` indexes ``distinct`` for text ``i``."""

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's segments, given one value per distinct segment."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.bounds])


def segment_texts(
    texts: Sequence[str],
    boundary_predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Segments:
    """Split UTF-8 encoded texts between adjacent bytes where ``boundary_predicate(before, after)`` is true.

    Most segments of natural text repeat, so dictionary encoding lets expensive work run once per distinct segment.
    """
    encoded = [text.encode() for text in texts]
    text_offsets = lengths_to_offsets([len(text) for text in encoded])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_predicate(data[:-1], data[1:])
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    dict_array = segments.dictionary_encode()
    distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Segments(
        distinct, dict_array.indices.to_numpy(), np.searchsorted(offsets, text_offsets)
    )
