"""Vectorized hashing of byte substrings, and sliding-window minima over the hashes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from termwatch.llm.arrays import HASH_MULTIPLIER


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def hash_fixed_length_strings(
    get_words_at: Callable[[int], np.ndarray], length: int
) -> np.ndarray:
    """Hash equal-length strings, given a lookup of their :func:`sliding_uint64_words` by offset."""
    hashes = np.uint64(0)
    for offset in range(0, length, 8):
        excess_bits = np.uint64(8 * max(offset + 8 - length, 0))
        hashes = (hashes ^ (get_words_at(offset) << excess_bits)) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window, computed by repeatedly doubling the span."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
