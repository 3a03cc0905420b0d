"""Compact windows: represent the MinHash values of all passages in a text with a few intervals.

All passages that contain a given token, and no token with a smaller hash, share the same MinHash. In the Cartesian tree
of the hashes, these are the passages that span the token's node and stay within its subtree. One
``(left, centre, right)`` window per node therefore describes the MinHash of every passage. Subtrees narrower than the
minimum passage length are pruned, which leaves about ``2 n / min_width`` windows for ``n`` tokens.
"""

from __future__ import annotations

import numpy as np

from talentloom.llm.arrays import offsets_to_row_indices

# Multiplying a position by this odd constant modulo 2^32 is invertible and breaks hash ties pseudo-randomly.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = np.uint64((1 << 32) - 1)


def compact_windows(
    hashes: np.ndarray, bounds: np.ndarray, min_width: int
) -> np.ndarray:
    """Return rows ``left``, ``centre`` and ``right`` (exclusive) for the subtrees with at least ``min_width`` tokens.

    The trees for all texts are built together, top-down, one level at a time. Ties are broken pseudo-randomly so that
    the tree stays balanced even when a text repeats a single token.
    """
    positions = (np.arange(len(hashes)) - bounds[offsets_to_row_indices(bounds)]).view(
        np.uint64
    )
    keys = np.append(
        hashes & ~_LOW_32_MASK | positions * np.uint64(_HASH_MULTIPLIER) & _LOW_32_MASK,
        np.uint64(0),
    )
    subtrees = np.column_stack([bounds[:-1], bounds[1:]])
    text_starts = bounds[:-1]
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide_enough := subtrees[:, 1] - subtrees[:, 0] >= min_width).any():
        subtrees = subtrees[is_wide_enough]
        text_starts = text_starts[is_wide_enough]
        left, right = subtrees.T
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], subtrees.ravel())[::2]
        centre = text_starts + (
            min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK
        ).view(np.int64)
        levels.append(np.array([left, centre, right]))
        subtrees = np.array([left, centre, centre + 1, right]).T.reshape(-1, 2)
        text_starts = np.repeat(text_starts, 2)
    return np.hstack(levels)


def overlap_depth(
    starts: np.ndarray, ends: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Count the closed intervals ``[start, end]`` that contain each point."""
    return np.searchsorted(np.sort(starts), points, side="right") - np.searchsorted(
        np.sort(ends), points
    )


def has_min_overlap_depth(
    starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> np.ndarray:
    """Return a mask of the closed intervals that contain a point covered by at least ``min_depth`` intervals."""
    overlap_points = np.sort(starts[overlap_depth(starts, ends, starts) >= min_depth])
    return np.searchsorted(overlap_points, ends, side="right") > np.searchsorted(
        overlap_points, starts
    )


def label_merged_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping or adjacent intervals per group, and label each input with the index of its merged interval."""
    order = np.lexsort((starts, groups))
    starts, ends = (
        (groups[order] << 32) + endpoints[order] for endpoints in (starts, ends)
    )
    labels = np.zeros(len(order), np.int64)
    labels[order[1:]] = np.cumsum(starts[1:] > np.maximum.accumulate(ends)[:-1])
    return labels
