"""Shared NumPy and Arrow helpers for vectorized batch processing in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# 2**64 divided by the golden ratio: an odd multiplier that spreads close values far apart.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing hash to unsigned 64-bit values."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` chunks that exceed the target size by less than their last item."""
    return pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    )


def chunk_by_text_bytes(
    texts: pa.Array, target_bytes: int
) -> Iterator[tuple[int, int]]:
    """Apply :func:`chunk_by_size` to the byte lengths of the texts."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Batches:
    """Slice batches to about ``target_bytes`` of text each, without splitting any text."""
    for batch in batches:
        for start, stop in chunk_by_text_bytes(batch[column], target_bytes):
            yield batch[start:stop]


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def to_string_list(texts: pa.Array) -> list[str]:
    """Decode each text, mapping nulls to empty strings and malformed bytes to U+FFFD."""
    return [text.decode(errors="replace") for text in to_bytes_list(texts)]


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at element offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
