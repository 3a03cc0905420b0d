"""Align two shingle sequences and find their similar ranges.

A range is ``(start, end, target_start, target_end)``: a half-open interval in the query sequence, followed by the
corresponding interval in the target sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from talentloom.llm.arrays import sizes_to_offsets

# Similarity bounds are floating-point sums. This tolerance keeps rounding errors from rejecting a valid match.
ROUNDING_TOLERANCE = 1e-3

_LOOK_AHEAD = 64
_MAX_NEIGHBOURS = 8


def _gap_sizes(positions: np.ndarray) -> np.ndarray:
    return np.abs(positions[:, 1:] - positions[:, :-1]).max(axis=0)


def bounding_range(ranges: np.ndarray) -> tuple[int, int, int, int]:
    """Return the smallest range that contains all the given ranges."""
    (start, target_start), (end, target_end) = (
        ranges[:, ::2].min(axis=0).tolist(),
        ranges[:, 1::2].max(axis=0).tolist(),
    )
    return start, end, target_start, target_end


def _count_distinct(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return 1 + np.count_nonzero(sorted_values[1:] != sorted_values[:-1])


def jaccard(query: np.ndarray, target: np.ndarray) -> float:
    """Compute the exact Jaccard similarity of two non-empty sequences, treated as sets."""
    if np.array_equal(query, target):
        return 1.0
    union_size = _count_distinct(np.concatenate([query, target]))
    return (_count_distinct(query) + _count_distinct(target) - union_size) / union_size


def _find_next_position(
    candidates: np.ndarray, origin: int, step: int, max_gap: int
) -> int | None:
    """Return the position in sorted ``candidates`` closest to ``origin + step``, within ``max_gap`` of ``origin``."""
    idx = candidates.searchsorted(origin + step)
    nearby = [
        pos
        for pos in candidates[max(idx - 1, 0) : idx + 1].tolist()
        if max(abs(pos - origin), abs(step)) <= max_gap
    ]
    return min(nearby, key=lambda pos: abs(pos - origin - step), default=None)


def _find_best_start(
    lookahead: np.ndarray, target: np.ndarray, candidates: np.ndarray
) -> int:
    """Return the candidate start position at which ``target`` matches the most ``lookahead`` shingles."""
    indices = candidates[:, None] + np.arange(len(lookahead))
    return candidates[
        ((target.take(indices, mode="clip") == lookahead) & (indices < len(target)))
        .sum(axis=1)
        .argmax()
    ]


def align_shingles(
    query: np.ndarray, target: np.ndarray, max_gap: int, min_matches: float = 1
) -> list[np.ndarray]:
    """Group the positions ``(i, j)`` where ``query[i] == target[j]`` into chains with gaps of at most ``max_gap``.

    Return no chains if fewer than ``min_matches`` query shingles match. When a shingle occurs more than once, a chain
    uses the occurrence closest to its diagonal. Each chain is also extended backwards over shingles that the previous
    chain aligned elsewhere, so chains may overlap.
    """
    order = np.argsort(target, kind="stable")
    low, high = (target[order].searchsorted(query, side) for side in ("left", "right"))
    i = np.flatnonzero(high > low)
    if len(i) < min_matches:
        return []
    low, high = low[i], high[i]
    j = order[low]
    for n in np.flatnonzero(high - low > 1).tolist():
        candidates = order[low[n] : high[n]]
        pos = (
            _find_next_position(candidates, j[n - 1], i[n] - i[n - 1], max_gap)
            if n
            else None
        )
        j[n] = (
            _find_best_start(query[i[n] : i[n] + _LOOK_AHEAD], target, candidates)
            if pos is None
            else pos
        )
    chains = []
    breaks = (np.flatnonzero(_gap_sizes(np.array([i, j])) > max_gap) + 1).tolist()
    for start, end in zip([0, *breaks], [*breaks, len(i)], strict=True):
        extension = [j[start]]
        for n in reversed(range(start)):
            if (
                pos := _find_next_position(
                    order[low[n] : high[n]], extension[-1], i[n] - i[n + 1], max_gap
                )
            ) is None:
                break
            extension.append(pos)
        chains.append(
            np.array(
                [
                    i[start + 1 - len(extension) : end],
                    np.concatenate([extension[::-1], j[start + 1 : end]]),
                ]
            )
        )
    return chains


def _split_at_gaps(chain: np.ndarray) -> np.ndarray:
    """Split a chain into segments: ranges with no gaps in either sequence."""
    breaks = np.flatnonzero(_gap_sizes(chain) > 1) + 1
    starts = np.concatenate([[0], breaks])
    lows = np.minimum.reduceat(chain, starts, axis=1)
    highs = np.maximum.reduceat(chain, starts, axis=1) + 1
    return np.array([lows[0], highs[0], lows[1], highs[1]]).T


def _find_covering_runs(
    segments: np.ndarray, min_length: int, threshold: float
) -> Iterator[np.ndarray]:
    """Select a small set of segment runs that covers every run meeting ``min_length`` and ``threshold``.

    Assuming all shingles are distinct, a run meets the threshold if its end score is at least its start score. Both
    scores are derived from prefix sums.
    """
    prefix_sums = (1 + threshold) * sizes_to_offsets(segments[:, 1] - segments[:, 0])
    start_scores = prefix_sums[:-1] - threshold * (segments[:, 0] + segments[:, 2])
    end_scores = prefix_sums[1:] - threshold * (segments[:, 1] + segments[:, 3])
    last_indices = (
        np.searchsorted(
            -np.maximum.accumulate(end_scores[::-1])[::-1],
            ROUNDING_TOLERANCE - start_scores,
            side="right",
        )
        - 1
    )
    first_indices = np.flatnonzero(
        (last_indices >= 0) & (segments[last_indices, 1] - segments[:, 0] >= min_length)
    )
    selected = []
    for first, last in zip(
        first_indices.tolist(), last_indices[first_indices].tolist(), strict=True
    ):
        if not selected or last > selected[-1][1]:
            if len(selected) > 1 and first <= selected[-2][1]:
                selected.pop()
            selected.append((first, last))
    return (segments[first : last + 1] for first, last in selected)


def _merge_neighbouring_segments(
    query: np.ndarray,
    target: np.ndarray,
    segments: list,
    min_length: int,
    threshold: float,
) -> Iterator[tuple]:
    """Yield similar ranges formed from a few neighbouring segments, possibly reordered or far apart in the target."""
    i = 0
    while i < len(segments):
        start, end, target_start, target_end = segments[i]
        n_shared, candidates = end - start, []
        for j, (low, high, target_low, target_high) in enumerate(
            segments[i + 1 : i + _MAX_NEIGHBOURS], i + 1
        ):
            if (
                max(low - end, target_low - target_end, target_start - target_high)
                <= min_length
            ):
                end = max(end, high)
                target_start = min(target_start, target_low)
                target_end = max(target_end, target_high)
                n_shared += high - low
                if end - start >= min_length and n_shared >= threshold * (
                    end - start + target_end - target_start - n_shared
                ):
                    candidates.append((j, end, target_start, target_end))
        for j, end, target_start, target_end in reversed(candidates):
            if (
                similarity := jaccard(query[start:end], target[target_start:target_end])
            ) >= threshold:
                yield start, end, target_start, target_end, similarity
                i = j
                break
        i += 1


def _find_unmatched_segments(segments: np.ndarray, matches: list[tuple]) -> list[tuple]:
    """Return the segments that are not fully covered by matches in either sequence.

    This prevents a phrase that only repeats already matched text from extending a match.
    """
    is_unmatched = np.ones(len(segments), bool)
    for start_col in (0, 2):
        uncovered = np.ones(segments[:, start_col + 1].max(), bool)
        for match in matches:
            uncovered[match[start_col] : match[start_col + 1]] = False
        uncovered = sizes_to_offsets(uncovered)
        is_unmatched &= (
            uncovered[segments[:, start_col + 1]] > uncovered[segments[:, start_col]]
        )
    return list(map(tuple, segments[is_unmatched].tolist()))


def drop_nested_matches(matches: list[tuple]) -> list[tuple]:
    """Drop matches that are contained in another match. Each tuple must begin with ``(start, end)``."""
    outermost = []
    for match in sorted(matches, key=lambda match: (match[0], -match[1])):
        if not outermost or match[1] > outermost[-1][1]:
            outermost.append(match)
    return outermost


def find_similar_ranges(
    query: np.ndarray,
    target: np.ndarray,
    min_length: int,
    threshold: float,
    max_gap: int,
) -> list[tuple]:
    """Find ranges of at least ``min_length`` query shingles with a Jaccard similarity of at least ``threshold``.

    Each range is returned with its similarity appended. Candidates are selected using prefix sums of aligned shingles,
    so the cost is roughly linear even for texts with a very small vocabulary. Only the candidates are verified with
    exact Jaccard similarity, and any that fall below the threshold are split in half and retried.
    """
    if len(query) >= min_length and np.array_equal(query, target):
        return [(0, len(query), 0, len(query), 1.0)]
    chains = align_shingles(
        query, target, max_gap, threshold * min_length - ROUNDING_TOLERANCE
    )
    if not chains or chains[-1][0, -1] + 1 - chains[0][0, 0] < min_length:
        return []
    chains, matches = list(map(_split_at_gaps, chains)), []
    pending = [
        run
        for chain in chains
        if chain[-1, 1] - chain[0, 0] >= min_length
        for run in _find_covering_runs(chain, min_length, threshold)
    ]
    while pending:
        start, end, target_start, target_end = bounding_range(run := pending.pop())
        if end - start < min_length:
            continue
        if (
            similarity := jaccard(query[start:end], target[target_start:target_end])
        ) >= threshold:
            matches.append((start, end, target_start, target_end, similarity))
        elif len(run) > 1:
            pending += np.array_split(run, 2)
    if len(chains) > 1 and (
        unmatched := _find_unmatched_segments(np.vstack(chains), matches)
    ):
        segments = sorted([*unmatched, *(match[:4] for match in matches)])
        matches += _merge_neighbouring_segments(
            query, target, segments, min_length, threshold
        )
    if len(chains) > 1 and not matches:
        start, end, target_start, target_end = full_range = bounding_range(
            np.vstack(chains)
        )
        if (
            similarity := jaccard(query[start:end], target[target_start:target_end])
        ) >= threshold:
            matches.append((*full_range, similarity))
    return drop_nested_matches(matches)
