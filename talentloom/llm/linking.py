"""Link similar members within candidate groups without materializing all pairs.

The returned edges form only a spanning forest, but give the same connected components as an all-pairs comparison.

A small group is a single tile, which one task searches breadth-first. In a large group, every member is first compared
with the group's leader. Matches are already connected and are flagged ``settled``, so a group of near-duplicates costs
one comparison per member regardless of its size. While many members remain unmatched, a new leader is sampled from the
majority: a matched leader extends the component, and an unmatched one replaces a leader that was an outlier.

Members that match no leader are split into blocks and compared with each other and with the matched members in tiles
(pairs of blocks), so a task holds at most two blocks at a time. Leader comparisons are salted (the ``lane`` column)
for the same reason.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentloom.llm.arrays import (
    jaccard_at_least,
    run_starts,
    sorted_unique_per_row,
    chunk_text_batches,
    rebatch_by_key,
)
from talentloom.llm.corpus import (
    Batches,
    StepStore,
    skew_join_with_counts,
    map_batches,
    prepare_for_text_join,
)

# Takes the left and right row indices of candidate pairs and returns a mask of the similar pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a PairPredicate from the members' payloads.
Comparator = Callable[[pa.Array], PairPredicate]

_TILE_KEYS = ("group", "low", "high")
_SALTED_LEADER_KEYS = ("leader", "lane")
_TILE_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 512

# Members compared with only a few others are shuffled in smaller blocks, down to block_size / _BLOCK_PARTS.
_BLOCK_PARTS = 8

# Tiling shuffles a payload once per unmatched block in its group; a leader round shuffles each unmatched payload twice.
# Extra rounds therefore run only when their combined cost is below that of the tiles they could eliminate.
_MAX_LEADERS = 4
_MAX_UNMATCHED_BLOCKS = 2 * _MAX_LEADERS


def make_jaccard_comparator(
    shingle_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], threshold: float
) -> Comparator:
    """Return a comparator that tests the exact Jaccard similarity of the shingle sets from ``shingle_fn``."""

    def build_predicate(texts: pa.Array) -> PairPredicate:
        shingle_sets = []
        for chunk in chunk_text_batches([pa.record_batch({"text": texts})]):
            hashes, offsets = sorted_unique_per_row(*shingle_fn(chunk["text"]))
            shingle_sets += np.split(hashes, offsets[1:-1])

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pairs = zip(left.tolist(), right.tolist(), strict=True)
            return np.fromiter(
                (
                    jaccard_at_least(shingle_sets[a], shingle_sets[b], threshold)
                    for a, b in pairs
                ),
                bool,
                len(left),
            )

        return is_similar

    return build_predicate


def _split_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )


def _search_tiles(
    tiles: pa.RecordBatch, is_similar: PairPredicate
) -> Iterator[np.ndarray]:
    """Run a vectorized BFS over all tiles. Each iteration compares one member per tile with the unvisited members."""
    group, low, high, block = (
        tiles[name].to_numpy() for name in (*_TILE_KEYS, "block")
    )
    pending = np.arange(len(tiles))
    tile_ids = np.searchsorted(run_starts(group, low, high), pending, side="right")
    visited = np.zeros(len(tiles), bool)
    is_single_block = low == high
    while not visited[pending].all():
        # Expand visited members first so that each component is complete before the next one starts.
        pending = pending[
            np.argsort(2 * tile_ids[pending] - visited[pending], kind="stable")
        ]
        tile_starts = run_starts(tile_ids[pending])
        current = np.repeat(
            pending[tile_starts], np.diff(tile_starts, append=len(pending)) - 1
        )
        pending = np.delete(pending, tile_starts)
        is_candidate = ~visited[pending] & (
            is_single_block[pending] | (block[current] != block[pending])
        )
        pairs = np.stack([current[is_candidate], pending[is_candidate]])
        edges = pairs[:, is_similar(*pairs)]
        visited[edges[1]] = True
        yield edges


def _match_against_leaders(
    members: DataFrame, payloads: DataFrame, comparator: Comparator, bucket_size: float
) -> DataFrame:
    """Return the members that match their leader. Groups are salted, with the leader replicated first in each bucket."""

    def match_batches(batches: Batches):
        for batch in rebatch_by_key(
            _split_batches(batches), _SALTED_LEADER_KEYS, _TILE_BATCH_BYTES
        ):
            bucket_starts = run_starts(
                *(batch[name].to_numpy() for name in _SALTED_LEADER_KEYS)
            )
            member_indices = np.delete(np.arange(len(batch)), bucket_starts)
            leader_indices = bucket_starts[
                bucket_starts.searchsorted(member_indices) - 1
            ]
            matched = batch.take(
                member_indices[
                    comparator(batch["payload"])(member_indices, leader_indices)
                ]
            )
            yield {"leader": matched["leader"], "id": matched["id"]}

    n_buckets = F.ceil(F.max("count") / bucket_size).alias("lanes")
    member_payloads = (
        members.groupBy("leader", "id").agg(n_buckets).join(payloads, "id")
    )
    leader_payloads = (
        members.groupBy("leader")
        .agg(n_buckets)
        .withColumn("id", F.col("leader"))
        .join(payloads, "id")
    )
    salt = F.pmod(F.xxhash64("id"), "lanes")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    salted = member_payloads.select(
        "leader", salt.alias("lane"), F.lit(1).alias("place"), "id", "payload"
    ).union(
        leader_payloads.select(
            "leader", all_salts.alias("lane"), F.lit(0).alias("place"), "id", "payload"
        )
    )
    return map_batches(
        salted.repartition(*_SALTED_LEADER_KEYS).sortWithinPartitions(
            *_SALTED_LEADER_KEYS, "place"
        ),
        match_batches,
        "leader long, id long",
    )


def _build_unmatched_tiles(members: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Build a tile for each block pair that includes an unmatched block. Unmatched blocks are numbered first."""
    is_matched = F.col("settled")
    id_hash = F.xxhash64("id")
    n_unmatched = F.col("open_blocks")
    n_matched = F.col("settled_blocks")
    assigned = skew_join_with_counts(members, block_plan, "group").select(
        "group",
        "id",
        F.when(is_matched, n_unmatched + F.pmod(id_hash, n_matched))
        .otherwise(F.pmod(id_hash, n_unmatched))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_matched, n_unmatched).otherwise(n_unmatched + n_matched) - 1,
            )
        ).alias("other"),
    )
    return assigned.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")


def _plan_unmatched_blocks(
    members: DataFrame, block_size: int, round_num: int
) -> DataFrame:
    """Return the block counts and ``next_leader`` for each group with unmatched members.

    The next leader is sampled from the matched or unmatched members, whichever are the majority. Each unmatched block
    is replicated once per matched block, so fewer unmatched members allow smaller matched blocks.
    """
    is_matched = F.col("settled")
    id_hash = F.xxhash64(F.lit(round_num), "id")
    is_mostly_matched = F.count_if(is_matched) >= F.count_if(~is_matched)
    matched_leader, unmatched_leader = (
        F.min_by("id", F.when(condition, id_hash))
        for condition in (is_matched, ~is_matched)
    )
    matched_block_size = F.least(
        F.greatest(F.count_if(~is_matched), F.lit(block_size / _BLOCK_PARTS)),
        F.lit(block_size),
    )
    block_plan = members.groupBy("group").agg(
        F.count("*").alias("count"),
        F.ceil(F.count_if(~is_matched) / block_size).alias("open_blocks"),
        F.ceil(F.count_if(is_matched) / matched_block_size).alias("settled_blocks"),
        is_mostly_matched.alias("mostly_settled"),
        F.when(is_mostly_matched, matched_leader)
        .otherwise(unmatched_leader)
        .alias("next_leader"),
    )
    return block_plan.filter(F.col("open_blocks") > 0)


def _run_leader_rounds(
    members: DataFrame,
    payloads: DataFrame,
    comparator: Comparator,
    block_size: int,
    steps: StepStore,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each round's leader matches and the tiles for groups that do not continue to another round."""
    members = members.select(
        "group", "id", "leader", "count", F.lit(False).alias("settled")
    )
    bucket_size = max(block_size / _BLOCK_PARTS, 1)
    for round_num in range(1, _MAX_LEADERS + 1):
        matches = steps.store(
            _match_against_leaders(
                members.filter("NOT settled"), payloads, comparator, bucket_size
            )
        )
        flagged = members.join(
            matches.withColumn("matched", F.lit(True)), ["leader", "id"], "left"
        )
        flagged = steps.store(
            flagged.select(
                "group", "id", F.coalesce("matched", "settled").alias("settled")
            )
        )
        block_plan = steps.store(_plan_unmatched_blocks(flagged, block_size, round_num))
        needs_next_round = (F.col("open_blocks") > _MAX_UNMATCHED_BLOCKS) & F.lit(
            round_num < _MAX_LEADERS
        )
        yield matches, _build_unmatched_tiles(
            flagged, block_plan.filter(~needs_next_round)
        )
        if block_plan.filter(needs_next_round).count() == 0:
            return
        members = skew_join_with_counts(
            flagged, block_plan.filter(needs_next_round), "group"
        ).selectExpr(
            "group",
            "id",
            "next_leader AS leader",
            "count",
            "settled AND mostly_settled AS settled",
        )


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparator: Comparator,
    block_size: int,
    steps: StepStore,
) -> DataFrame:
    """Return edges (``left``, ``right``) connecting the members of each group that ``comparator`` finds similar.

    ``members`` must have distinct (``group``, ``id``) rows, and ``payloads`` one ``payload`` per ``id``. Both are read
    more than once, so they should be materialized. Groups with identical members are deduplicated before the search.
    """

    def search_batches(batches: Batches):
        for tiles in rebatch_by_key(
            _split_batches(batches), _TILE_KEYS, _TILE_BATCH_BYTES
        ):
            left, right = tiles["id"].to_numpy()[
                np.hstack(list(_search_tiles(tiles, comparator(tiles["payload"]))))
            ]
            yield {"left": left, "right": right}

    groups = (
        members.groupBy("group")
        .agg(
            F.count("*").alias("count"),
            F.min("id").alias("leader"),
            F.bit_xor(F.xxhash64("id")).alias("checksum"),
        )
        .filter(F.col("count") > 1)
        .groupBy("count", "leader", "checksum")
        .agg(F.min("group").alias("group"))
    )
    members = steps.store(
        skew_join_with_counts(members, steps.store(groups.drop("checksum")), "group")
    )
    small_groups = members.filter(F.col("count") <= block_size)
    large_groups = members.filter(F.col("count") > block_size)
    tiles = small_groups.select(
        "group",
        "id",
        *(F.lit(0).cast("long").alias(name) for name in ("block", "low", "high")),
    )
    edges = large_groups.select("leader", "id").limit(0)
    if large_groups.count() > 0:
        large_group_payloads = payloads.join(
            prepare_for_text_join(large_groups.select("id")), "id", "semi"
        )
        for matches, unmatched_tiles in _run_leader_rounds(
            large_groups, large_group_payloads, comparator, block_size, steps
        ):
            edges, tiles = edges.union(matches), tiles.unionByName(unmatched_tiles)
    tile_payloads = (
        tiles.join(payloads, "id")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "id")
    )
    return map_batches(tile_payloads, search_batches, "left long, right long").union(
        edges
    )
