"""Find duplicate passages missed by matching only each MinHash's first document, with no limit on source documents.

A minimum-length passage in a region becomes a *query* if it has a word not yet covered by a match, and if earlier
regions collectively contain its first and last shingles and enough of the rest for one of them to reach the similarity
threshold. This filters out passages that merely extend past a duplicate, contain a common line, or are too heavily
edited. A single edit cannot remove two shingles that are far apart, so any match must contain one of two *probes*.
These are the passage's shingles with the latest first occurrence, which tend to be its rarest.

Regions are partitioned into tiles of bounded size, and tiles that receive many queries are salted and replicated. A
region with queries first searches the tile of the earliest document containing one of its probes, which resolves most
near-duplicates, and then every tile containing a probe of its remaining queries. Within a tile, passages are looked up
by each half combined with the shingle at the opposite end, since a single edit leaves one half intact.

This finds every exact duplicate, and every minimum-length passage that appears in an earlier document with one span
replaced, or one word inserted or deleted. With the default settings, no second edit fits between the same endpoints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentloom.llm.alignment import ROUNDING_TOLERANCE, bounding_range, jaccard
from talentloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_starts,
)
from talentloom.llm.compact_windows import overlap_depth
from talentloom.llm.corpus import Batches, StepStore, map_batches
from talentloom.llm.first_holders import FirstOccurrenceSearch
from talentloom.runtime import broadcast_if_small, repartition_for_parallelism

if TYPE_CHECKING:
    from talentloom.llm.passages import PassageMatchConfig, WordSpan

PASSAGE_SCHEMA = "start long, end long, source_id long, source_start long, source_end long, jaccard double"

# Shingle hash, document id, region start byte, position in the region, and whether the shingle has an uncovered word.
_SHINGLE_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("id", "<i8"),
        ("start", "<i4"),
        ("place", "<i4"),
        ("is_open", "?"),
    ]
)
_REGION_KEYS = ["doc_id", "start"]
_SALTED_TILE_KEYS = ["tile", "lane"]
_MAX_EXTRA_SHINGLES = 2
_QUERIES_PER_SALT = 1024
_COMPARISON_BATCH_SIZE = 1 << 14


def _may_reach_threshold(n_common, n_query_only, n_source_only, threshold: float):
    return n_common + ROUNDING_TOLERANCE >= threshold * (
        n_common + n_query_only + n_source_only
    )


def _core_length(matching: PassageMatchConfig) -> int:
    """Return the shingle count of an indexed core: one below the minimum passage, as a source may lack one word."""
    return max(matching.min_shingles - 1, 1)


def _max_edit_length(matching: PassageMatchConfig) -> int:
    """Return the maximum number of shingles by which two similar minimum-length passages can differ."""
    return int(
        matching.min_shingles * (1 - matching.threshold) / (1 + matching.threshold)
    )


def _half_core_length(matching: PassageMatchConfig) -> int:
    """Return the number of core shingles guaranteed to be intact on one side of an edit."""
    return max((_core_length(matching) - _max_edit_length(matching)) // 2, 1)


def _half_keys(
    shingles: np.ndarray, heads: np.ndarray, tails: np.ndarray, half_length: int
) -> np.ndarray:
    """Return two consecutive hash keys per passage: first half with last shingle, then last half with first shingle."""
    prefix_sums = np.cumulative_sum(shingles, include_initial=True)
    half_hashes = np.column_stack(
        [
            prefix_sums[heads + half_length] - prefix_sums[heads],
            prefix_sums[tails + 1] - prefix_sums[tails + 1 - half_length] + 1,
        ]
    )
    return (
        half_hashes * GOLDEN_RATIO_64 + shingles[np.column_stack([tails, heads])]
    ).ravel()


def _select_probes(
    positions: np.ndarray,
    recency: np.ndarray,
    heads: np.ndarray,
    matching: PassageMatchConfig,
) -> np.ndarray:
    """Select two probes per passage from the previously seen shingles at ``positions``, so no single edit removes both.

    An unseen shingle marks the location of the edit, in which case one probe far enough from it serves as both.
    """
    offsets = np.arange(matching.min_shingles)
    passage_indices = np.arange(len(heads))
    shingle_indices = positions.searchsorted(positions[heads, None] + offsets)
    is_seen = positions[shingle_indices] == positions[heads, None] + offsets
    first_probe = np.where(is_seen, recency[shingle_indices], -1).argmax(axis=1)
    is_far = abs(offsets - first_probe[:, None]) >= _max_edit_length(matching)
    second_probe = np.where(is_seen & is_far, recency[shingle_indices], -1).argmax(
        axis=1
    )
    return np.column_stack(
        [
            shingle_indices[passage_indices, first_probe],
            shingle_indices[
                passage_indices,
                np.where((is_far & ~is_seen).any(axis=1), first_probe, second_probe),
            ],
        ]
    )


def _row_jaccards(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    def count_distinct(rows: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)

    union_sizes = count_distinct(np.hstack([left, right]))
    return (count_distinct(left) + count_distinct(right) - union_sizes) / union_sizes


def _uncovered_word_mask(region: WordSpan, passages: Iterable[dict]) -> np.ndarray:
    starts, ends = (
        np.array([(passage["start"], passage["end"]) for passage in passages], np.int64)
        .reshape(-1, 2)
        .T
    )
    return overlap_depth(starts, ends - 1, region.starts) == 0


def _build_shingle_entries(
    matching: PassageMatchConfig, regions: pa.RecordBatch
) -> np.ndarray:
    shingles, has_uncovered_word = [], []
    for row, region in matching.stretches([regions]):
        uncovered_cumsum = sizes_to_offsets(
            _uncovered_word_mask(region, row["passages"])
        )
        shingles.append(region.shingles)
        has_uncovered_word.append(
            uncovered_cumsum[matching.width :] > uncovered_cumsum[: -matching.width]
        )
    bounds = sizes_to_offsets(list(map(len, shingles)))
    entries, row = np.empty(bounds[-1], _SHINGLE_DTYPE), offsets_to_row_indices(bounds)
    entries["key"], entries["is_open"] = np.concatenate(shingles).view(
        np.int64
    ), np.concatenate(has_uncovered_word)
    entries["id"], entries["start"] = (
        regions[name].to_numpy()[row] for name in _REGION_KEYS
    )
    entries["place"] = np.arange(bounds[-1]) - bounds[row]
    return entries


def _find_unmatched_passages(
    matching: PassageMatchConfig, tile: int, shingles: np.ndarray, first_ids: np.ndarray
) -> dict:
    """Return the regions of a tile that could be either side of a match.

    ``held`` lists the candidate source shingles that first occur in that region within the tile. ``asks`` has three
    values per query: its two probes and the position of its first shingle. ``leader`` is the earliest document
    containing any of those probes.
    """
    order = np.lexsort([shingles[name] for name in ("place", "start", "id")])
    order = order[
        run_starts(*(shingles[name][order] for name in ("place", "start", "id")))
    ]
    keys, ids, starts, positions, has_uncovered_word = (
        shingles[name][order] for name in _SHINGLE_DTYPE.names
    )
    bounds = np.append(run_starts(ids, starts), len(ids))
    min_length = matching.min_shingles
    core_length = _core_length(matching)
    keys = keys >> 1
    first_ids = first_ids[order]
    region_indices = offsets_to_row_indices(bounds)
    key_order = np.argsort(keys, kind="stable")
    global_positions = (region_indices << 32) + positions
    repeat_indices = np.flatnonzero(np.diff(keys[key_order]) == 0)
    earlier_positions = global_positions[key_order[repeat_indices]]
    later_positions = global_positions[key_order[repeat_indices + 1]]

    def find_candidates(
        indices: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the endpoints of passages whose first, last and enough other shingles are in ``indices``."""
        subset_positions = global_positions[indices]
        max_offset = length - 1
        last = subset_positions.searchsorted(subset_positions + max_offset)
        first = np.flatnonzero(
            subset_positions.take(last, mode="clip") == subset_positions + max_offset
        )
        n_present = last[first] + 1 - first
        is_near = later_positions - earlier_positions <= max_offset
        n_distinct = n_present - overlap_depth(
            later_positions[is_near] - max_offset,
            earlier_positions[is_near],
            subset_positions[first],
        )
        # The one shingle omitted from a core may also be shared.
        n_common = n_distinct + min_length - length
        is_candidate = _may_reach_threshold(
            n_common,
            length - n_present,
            (core_length - n_present).clip(0),
            matching.threshold,
        )
        return indices[first[is_candidate]], indices[last[first[is_candidate]]]

    is_source = (
        overlap_depth(
            *find_candidates(np.arange(len(keys)), core_length), np.arange(len(keys))
        )
        > 0
    )
    source_indices = key_order[is_source[key_order]]
    source_indices = np.sort(source_indices[run_starts(keys[source_indices])])
    seen_indices = np.flatnonzero(first_ids < ids)
    uncovered_cumsum = sizes_to_offsets(has_uncovered_word & (first_ids < ids))
    heads, tails = find_candidates(seen_indices, min_length)
    heads = heads[uncovered_cumsum[tails + 1] > uncovered_cumsum[heads]]
    seen_positions = global_positions[seen_indices]
    recency = np.unique(first_ids[seen_indices], return_inverse=True)[1]
    head_chunks = np.array_split(
        seen_indices.searchsorted(heads), len(heads) // _COMPARISON_BATCH_SIZE + 1
    )
    probes = seen_indices[
        np.vstack(
            [
                _select_probes(seen_positions, recency, chunk, matching)
                for chunk in head_chunks
            ]
        )
    ]
    earliest_doc_ids = ids[bounds[:-1]]
    np.minimum.at(
        earliest_doc_ids, region_indices[heads], first_ids[probes].min(axis=1)
    )
    candidate_regions = np.union1d(region_indices[is_source], region_indices[heads])
    queries = np.column_stack([keys[probes], positions[heads]])
    return {
        "doc_id": ids[bounds[candidate_regions]],
        "start": starts[bounds[candidate_regions]].astype(np.int64),
        "tile": np.full(len(candidate_regions), tile),
        "leader": earliest_doc_ids[candidate_regions],
        "held": to_list_array(
            keys[source_indices], source_indices.searchsorted(bounds)
        ).take(candidate_regions),
        "asks": to_list_array(queries.ravel(), 3 * heads.searchsorted(bounds)).take(
            candidate_regions
        ),
    }


class TileIndex:
    """An index over a tile's regions, sorted by document id, storing each passage's first occurrence under two keys."""

    def __init__(
        self, members: list[tuple[int, WordSpan]], matching: PassageMatchConfig
    ):
        self._members = members
        self._matching = matching
        core_length = _core_length(matching)
        self._ids = np.array([doc_id for doc_id, _ in members])
        self._shingles = np.concatenate([region.shingles for _, region in members])
        self._bounds = sizes_to_offsets([len(region.shingles) for _, region in members])
        heads = concat_ranges(
            self._bounds[:-1], np.maximum(np.diff(self._bounds) - core_length + 1, 0)
        )
        prefix_sums = np.cumulative_sum(self._shingles, include_initial=True)
        start_sums, end_sums = (
            prefix_sums.take(positions, mode="clip")
            for positions in (
                heads - _MAX_EXTRA_SHINGLES,
                heads + core_length + _MAX_EXTRA_SHINGLES,
            )
        )
        content_hashes = end_sums - start_sums + self._shingles[heads] * GOLDEN_RATIO_64
        heads = np.sort(heads[np.unique(content_hashes, return_index=True)[1]])
        keys = _half_keys(
            self._shingles, heads, heads + core_length - 1, _half_core_length(matching)
        )
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._heads = heads[order // 2]

    def _similar(
        self,
        query_shingles: np.ndarray,
        query_starts: np.ndarray,
        source_starts: np.ndarray,
        extra_shingles: np.ndarray,
    ) -> np.ndarray:
        """Return the query and source ranges that reach the threshold and share their first and last shingles.

        ``extra_shingles`` extends each source passage after its core or, if negative, before it.
        """
        min_length = self._matching.min_shingles
        threshold = self._matching.threshold
        source_ends = (
            source_starts + _core_length(self._matching) + extra_shingles.clip(min=0)
        )
        ranges = np.column_stack(
            [
                query_starts,
                query_starts + min_length,
                source_starts + extra_shingles.clip(max=0),
                source_ends,
            ]
        )
        # Pad the shorter passage by repeating its last shingle, which leaves its shingle set unchanged.
        query_windows = query_shingles.take(
            np.minimum(ranges[:, :1] + np.arange(min_length + 1), ranges[:, 1:2] - 1)
        )
        source_windows = self._shingles.take(
            np.minimum(ranges[:, 2:3] + np.arange(min_length + 1), ranges[:, 3:] - 1),
            mode="clip",
        )
        return ranges[
            (query_windows == source_windows)[:, [0, -1]].all(axis=1)
            & (_row_jaccards(query_windows, source_windows) >= threshold)
        ]

    def _fused(
        self, query_shingles: np.ndarray, matches: np.ndarray
    ) -> Iterator[tuple]:
        """Merge overlapping matches from one source region, yielding each range with its exact Jaccard similarity."""
        pending = np.split(
            matches, np.flatnonzero(matches[1:, 0] > matches[:-1, 1]) + 1
        )
        while pending:
            start, end, source_start, source_end = bounding_range(
                group := pending.pop()
            )
            similarity = jaccard(
                query_shingles[start:end], self._shingles[source_start:source_end]
            )
            if similarity >= self._matching.threshold:
                yield start, end, source_start, source_end, similarity
            elif len(group) > 1:
                pending += np.array_split(group, 2)

    def search(
        self,
        doc_id: int,
        region: WordSpan,
        queries: np.ndarray,
        uncovered_mask: np.ndarray,
    ) -> tuple[list, np.ndarray]:
        """Match a region's ``queries`` against earlier documents, returning the passages and the unresolved queries.

        Each query tries its earliest candidate first, then the rest in increasingly large batches.
        """

        def has_uncovered_word(starts: np.ndarray) -> np.ndarray:
            uncovered_cumsum = sizes_to_offsets(uncovered_mask)
            return (
                uncovered_cumsum[starts + self._matching.min_words]
                > uncovered_cumsum[starts]
            )

        passages = []
        batch_size = 1
        source_limit = self._bounds[self._ids.searchsorted(doc_id)]
        min_length = self._matching.min_shingles
        half_length = _half_core_length(self._matching)
        max_extra = min(_MAX_EXTRA_SHINGLES, min_length - half_length)
        extra_shingles, heads = (
            grid.ravel()
            for grid in np.meshgrid(np.arange(-max_extra, max_extra + 1), queries[:, 2])
        )
        keys = _half_keys(
            region.shingles,
            heads - extra_shingles.clip(max=0),
            heads + min_length - 1 - extra_shingles.clip(min=0),
            half_length,
        )
        extra_shingles = extra_shingles.repeat(2)
        heads = heads.repeat(2)
        low, high = (self._keys.searchsorted(keys, side) for side in ("left", "right"))
        pending = np.flatnonzero(low < high)
        while len(
            pending := pending[
                (self._heads[low[pending]] < source_limit)
                & has_uncovered_word(heads[pending])
            ]
        ):
            counts = np.minimum(
                (high - low)[pending],
                min(batch_size, _COMPARISON_BATCH_SIZE // len(pending) + 1),
            )
            lookup_indices = np.repeat(pending, counts)
            source_starts = self._heads[concat_ranges(low[pending], counts)]
            matches = self._similar(
                region.shingles,
                heads[lookup_indices],
                source_starts,
                extra_shingles[lookup_indices],
            )
            member_indices = self._bounds.searchsorted(matches[:, 2], "right") - 1
            is_eligible = matches[:, 3] <= np.minimum(
                self._bounds[member_indices + 1], source_limit
            )
            while (
                is_eligible := is_eligible & has_uncovered_word(matches[:, 0])
            ).any():
                earliest_member = member_indices[is_eligible].min()
                (source_id, source), source_offset = (
                    self._members[earliest_member],
                    self._bounds[earliest_member],
                )
                for start, end, *source_range, similarity in self._fused(
                    region.shingles,
                    matches[is_eligible & (member_indices == earliest_member)],
                ):
                    uncovered_mask[start : end + self._matching.width - 1] = False
                    source_span = source.byte_span(
                        *(position - source_offset for position in source_range)
                    )
                    passages.append(
                        (
                            *region.byte_span(start, end),
                            source_id,
                            *source_span,
                            similarity,
                        )
                    )
                is_eligible &= member_indices != earliest_member
            low[pending] += counts
            pending = pending[low[pending] < high[pending]]
            batch_size = min(32 * batch_size, _COMPARISON_BATCH_SIZE)
        return passages, queries[has_uncovered_word(queries[:, 2])]


def _probe_tiles(
    query_regions: DataFrame,
    assignments: DataFrame,
    members: DataFrame,
    matching: PassageMatchConfig,
) -> DataFrame:
    """Search each region's assigned tiles, returning the passages ``found`` and the unresolved ``asks`` per tile."""

    def search(batches: Batches):
        for _, rows in groupby(
            matching.stretches(batches),
            lambda item: [item[0][name] for name in _SALTED_TILE_KEYS],
        ):
            source_regions, index, results = [], None, []
            for row, region in rows:
                if row["asks"] is None:
                    source_regions.append((row["doc_id"], region))
                    continue
                index = index or TileIndex(source_regions, matching)
                queries = np.array(row["asks"]).reshape(-1, 3)
                matches, unresolved = index.search(
                    row["doc_id"],
                    region,
                    queries,
                    _uncovered_word_mask(region, row["passages"]),
                )
                results.append(
                    (row["doc_id"], row["start"], matches, unresolved.ravel())
                )
            if results:
                yield dict(
                    zip(
                        [*_REGION_KEYS, "found", "asks"],
                        zip(*results, strict=True),
                        strict=True,
                    )
                )

    salt_counts = assignments.groupBy("tile").agg(
        F.ceil(F.count("*") / _QUERIES_PER_SALT).alias("lanes")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    replicated_members = (
        members.select(*_REGION_KEYS, "tile", "text")
        .join(salt_counts, "tile")
        .withColumn("lane", all_salts)
    )
    assignments = assignments.join(salt_counts, "tile").withColumn(
        "lane", F.pmod(F.xxhash64(*_REGION_KEYS), "lanes")
    )
    combined = (
        query_regions.drop("tile")
        .join(assignments, _REGION_KEYS)
        .unionByName(replicated_members, allowMissingColumns=True)
    )
    combined = repartition_for_parallelism(
        combined, _SALTED_TILE_KEYS
    ).sortWithinPartitions(*_SALTED_TILE_KEYS, F.col("asks").isNotNull(), *_REGION_KEYS)
    return map_batches(
        combined,
        search,
        f"doc_id long, start long, found array<struct<{PASSAGE_SCHEMA}>>, asks array<long>",
    )


def find_additional_passages(
    regions: DataFrame, matching: PassageMatchConfig, buckets: int, steps: StepStore
) -> DataFrame:
    """Find the duplicate passages in ``regions`` that have not been matched yet.

    ``regions`` is a materialized table of ``doc_id``, ``start``, ``text`` and the ``passages`` found so far.
    """
    search = FirstOccurrenceSearch(
        _SHINGLE_DTYPE, partial(_build_shingle_entries, matching)
    )
    ddl = "doc_id long, start long, tile long, leader long, held array<long>, asks array<long>"
    candidates = steps.store(
        search.run(regions, buckets, partial(_find_unmatched_passages, matching), ddl)
    )
    has_queries = F.size("asks") > 0
    if candidates.filter(has_queries).isEmpty():
        return regions.select("doc_id", F.inline("passages")).limit(0)
    members = steps.store(
        regions.join(candidates.drop("held"), _REGION_KEYS).dropDuplicates(_REGION_KEYS)
    )

    doc_tiles = members.groupBy(F.col("doc_id").alias("leader")).agg(
        F.min("tile").alias("home")
    )
    query_regions = members.filter(has_queries)
    assignments = query_regions.join(doc_tiles, "leader", "left").select(
        *_REGION_KEYS, F.coalesce("home", "tile").alias("tile")
    )
    first_pass = steps.store(
        _probe_tiles(query_regions, assignments, members, matching)
    )

    probes = F.array_distinct(F.filter("asks", lambda _, i: i % 3 < 2))
    probe_keys = broadcast_if_small(
        first_pass.select(*_REGION_KEYS, F.explode(probes).alias("key"))
    )
    source_keys = candidates.select(
        "tile", F.col("doc_id").alias("holder"), F.explode("held").alias("key")
    )
    assignments = steps.store(
        source_keys.join(probe_keys, "key")
        .filter("holder < doc_id")
        .select(*_REGION_KEYS, "tile")
        .distinct()
    )
    query_regions = first_pass.filter(has_queries).join(
        members.drop("asks"), _REGION_KEYS
    )
    query_regions = query_regions.withColumn(
        "passages", F.concat("passages", "found")
    ).drop("found")
    return first_pass.union(
        _probe_tiles(query_regions, assignments, members, matching)
    ).select("doc_id", F.inline("found"))
