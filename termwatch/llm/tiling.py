"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from termwatch.llm.arrays import HASH_MULTIPLIER, concat_ranges
from termwatch.llm.words import hash_word_ngrams

_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


class Tile(NamedTuple):
    """A run of words shared by a benchmark item and a document, with its start position in each."""

    item_start: int
    text_start: int
    length: int


class Excerpt:
    """A subset of a text's words and their positions, indexed by seed n-gram for repeated tiling.

    Each item is compared only with the words covered by its own seeds, so a text that contains an
    entire benchmark is not rescanned for every item.
    """

    def __init__(
        self, words: np.ndarray, positions: np.ndarray, min_match: int
    ) -> None:
        self._words = words
        self._positions = positions
        self._min_match = min_match
        seeds = self._seeds_of(words)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item: np.ndarray) -> list[Tile]:
        """Return the :func:`greedy_tiles` of an item against the whole excerpt."""
        seeds, seed_positions = np.unique(self._seeds_of(item), return_index=True)
        first_hits = np.searchsorted(self._seeds, seeds)
        hit_counts = np.searchsorted(self._seeds, seeds, side="right") - first_hits
        if len(seeds) and hit_counts.min() * len(item) < hit_counts.sum():
            # Some seeds, such as a shared instruction, occur throughout the text. Try a full match
            # first: it is the longest possible match and must contain the item's rarest seed.
            rarest = hit_counts.argmin()
            starts = (
                self._starts[first_hits[rarest] :][: hit_counts[rarest]]
                - seed_positions[rarest]
            )
            tiles = self._tiles_within(item, starts, len(item))
            if tiles and tiles[0].length == len(item):
                return tiles
        return self._tiles_within(
            item, self._starts[concat_ranges(first_hits, hit_counts)], self._min_match
        )

    def _seeds_of(self, words: np.ndarray) -> np.ndarray:
        return hash_word_ngrams(
            words.view(np.uint64), np.array([0, len(words)]), self._min_match
        )[0]

    def _tiles_within(
        self, item: np.ndarray, starts: np.ndarray, length: int
    ) -> list[Tile]:
        indices = np.unique(concat_ranges(starts, np.full(len(starts), length)))
        indices = indices[(indices >= 0) & (indices < len(self._words))]
        return greedy_tiles(
            item, self._words[indices], self._positions[indices], self._min_match
        )


class _WordSequence:
    """Word hashes, their positions in a text, and a mask of the words covered by a tile."""

    def __init__(self, words: np.ndarray, positions: np.ndarray) -> None:
        self.words, self.positions = words, positions
        self.marked = np.zeros(len(words), bool)
        terms = words.view(np.uint64) * np.full(len(words), HASH_MULTIPLIER).cumprod()
        self._sums = np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
        self._rewind = np.full(len(words), _HASH_MULTIPLIER_INVERSE).cumprod()

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and Karp-Rabin hash of each run of ``length`` adjacent, unmarked words."""
        num_windows = len(self.words) - length + 1
        marked_cumsum = np.concatenate([[0], self.marked.cumsum()])
        is_contiguous = (
            self.positions[length - 1 :] - self.positions[:num_windows] == length - 1
        )
        starts = np.flatnonzero(
            is_contiguous & (marked_cumsum[length:] == marked_cumsum[:num_windows])
        )
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._rewind[starts],
        )


def greedy_tiles(
    item: np.ndarray, excerpt: np.ndarray, positions: np.ndarray, min_match: int
) -> list[Tile]:
    """Cover an item with matches of at least ``min_match`` words, selecting the longest first.

    ``excerpt`` is a subset of a text's words and ``positions`` gives their positions in that text.
    Matches may appear in any order but never overlap on either side. Ties are broken by earliest
    position in the item, then in the text. Hash matches are verified word by word.
    """
    sequences = _WordSequence(item, np.arange(len(item))), _WordSequence(
        excerpt, positions
    )
    tiles, max_length = [], min(len(item), len(excerpt))
    while (
        length := _find_longest_match_length(*sequences, min_match, max_length)
    ) >= min_match:
        tiles += _mark_tiles(*sequences, length)
        max_length = min(length - 1, len(item) - sum(tile.length for tile in tiles))
    return tiles


def _find_longest_match_length(
    item: _WordSequence, text: _WordSequence, low: int, high: int
) -> int:
    """Binary search for the longest match, trying ``high`` first since full matches are common."""
    length = high
    while low <= high:
        item_hashes = set(item.free_windows(length)[1].tolist())
        if item_hashes.isdisjoint(text.free_windows(length)[1].tolist()):
            high = length - 1
        else:
            low = length + 1
        length = (low + high) // 2
    return high


def _mark_tiles(item: _WordSequence, text: _WordSequence, length: int) -> list[Tile]:
    """Mark and return matches of the given length, skipping any that overlap an existing tile."""
    spans_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        *(column.tolist() for column in text.free_windows(length))
    ):
        spans_by_hash[window_hash].append(slice(start, start + length))

    tiles = []
    for start, window_hash in zip(
        *(column.tolist() for column in item.free_windows(length))
    ):
        item_span = slice(start, start + length)
        candidates = spans_by_hash[window_hash]
        while candidates and not item.marked[item_span].any():
            text_span = candidates.popleft()
            if not text.marked[text_span].any() and np.array_equal(
                item.words[item_span], text.words[text_span]
            ):
                item.marked[item_span] = text.marked[text_span] = True
                tiles.append(Tile(start, int(text.positions[text_span.start]), length))
    return tiles
