"""Vectorized conversion of text batches to code points, word hashes and word n-gram hashes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import starmap

import numpy as np

from termwatch.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    mix_hash64,
)

_CODE_POINT_BITS = np.uint64(21)
_LETTERS_PER_CHUNK = 1 << 16


def to_code_points(
    texts: Sequence[str], separator: str = "\0"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each followed by ``separator``, and the text offsets."""
    code_points = np.frombuffer(separator.join([*texts, ""]).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(text) + len(separator) for text in texts])


def characters_that(
    predicate: Callable[[np.ndarray], np.ndarray], code_points: np.ndarray
) -> np.ndarray:
    """Apply a string predicate such as ``np.char.isalpha`` to every code point."""
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype="<u4").view("<U1")
    return predicate(alphabet).take(code_points)


def hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and each text's offsets into those hashes.

    Texts are lowercased, and a word is a contiguous sequence of alphanumeric characters.
    """
    code_points, text_offsets = to_code_points([text.lower() for text in texts])
    is_word_char = characters_that(np.char.isalnum, code_points)
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = np.empty(len(starts), np.uint64)
    for chunk in starmap(slice, chunk_by_size(lengths, _LETTERS_PER_CHUNK)):
        positions = concat_ranges(0, lengths[chunk])
        chars = code_points.take(positions + np.repeat(starts[chunk], lengths[chunk]))
        chars = mix_hash64(positions.view(np.uint64) << _CODE_POINT_BITS | chars)
        hashes[chunk] = np.add.reduceat(chars, sizes_to_offsets(lengths[chunk])[:-1])
    return hashes, np.searchsorted(starts, text_offsets)


def hash_word_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every word n-gram. N-grams never span two texts."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - n + 1, 0))
    num_windows = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for i in range(n):
        hashes = hashes * HASH_MULTIPLIER + word_hashes[i : i + num_windows]
    return hashes[starts], starts
