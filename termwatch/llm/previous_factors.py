"""Compute longest previous factors (LPF) from a suffix array."""

from __future__ import annotations

import numpy as np


def longest_previous_factors(
    suffixes: np.ndarray,
    lengths: np.ndarray,
    positions: np.ndarray,
    min_length: int = 1,
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any earlier-positioned suffix.

    ``suffixes`` has one row of zero-padded bytes per suffix, and ``lengths`` gives the unpadded
    lengths. In sorted order, the best earlier match is the nearest preceding or following suffix
    with a smaller position (Crochemore and Ilie, 2008). Factors shorter than ``min_length`` are
    returned as 0.
    """
    n_suffixes, width = suffixes.shape
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel())
    suffixes = suffixes[order]
    lengths = lengths[order]
    positions = positions[order]

    mismatches = np.ones((max(n_suffixes - 1, 0), width + 1), bool)
    np.not_equal(suffixes[1:], suffixes[:-1], out=mismatches[:, :width])
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))

    prev_lcp = _match_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _match_with_previous_smaller(positions[::-1], lcp[::-1], min_length)[
        ::-1
    ]
    factors = np.empty(n_suffixes, np.int64)
    factors[order] = np.maximum(prev_lcp, next_lcp)
    return factors


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix with a smaller position.

    Uses vectorized pointer jumping over all suffixes. The LCP across a jump is the minimum of the
    adjacent LCPs it covers, and a search stops once that falls below ``min_length``.
    """
    pointers = np.arange(len(positions)) - 1
    match_lengths = np.concatenate([[0], lcp])[: len(positions)]
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
