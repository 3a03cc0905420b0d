"""Mine hard negatives by branch and bound over column-oriented vectors (BOND; de Vries et al., 2002).

Vectors are quantized to integers and stored in columnar blocks. For each anchor, a scan accumulates the inner product
dimension by dimension, starting with the anchor's largest components. Per-column minima and maxima bound what the
unread dimensions can still contribute. After every few dimensions, rows that can no longer reach the top k of any score
window are pruned from the candidate bitmap. The remaining rows have exact scores.

The first scan finds an anchor's positives using a single unbounded window. The second finds its negatives using one
window below each positive's score. Blocks are written once and never reshuffled; anchors are broadcast in batches of
bounded size instead. Each task uses its running top k to tighten the windows for its next block, and emits only its
local top k.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentloom.llm.arrays import chunk_bounds, concat_ranges, run_starts
from talentloom.llm.corpus import Batches, StepStore, map_batches
from talentloom.operators.ranking import top_k_per_group
from talentloom.operators.relational import union_in_batches

# Scores, and the sums of a score and its bounds, must fit in 64 bits.
MAX_SCORE = 1 << 61

_BLOCK_SCHEMA = "ids binary, labels array<string>, label_codes binary, value_type string, columns binary"
_HIT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")
_DIMENSIONS_PER_STEP = 8
# Gathering rows by index is slower than reading the full column until only about this fraction of rows remains.
_SPARSE_FRACTION = 0.2


@dataclass(frozen=True)
class MiningConfig:
    """Hard-negative selection criteria, and size limits for tasks and broadcasts.

    A component ``x`` is quantized to ``floor(scale * x)``. Each of an anchor's top ``positives`` is paired with the top
    ``negatives`` among rows scoring from ``low_percent`` to ``high_percent`` of its score, since a higher-scoring row
    may well be a mislabelled positive. Each block of rows and batch of anchors holds about ``block_values`` components.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    block_values: int = 1 << 20

    def window(self, positive_id: int, score: int) -> ScoreWindow:
        """Return the allowed score range for the negatives of a positive."""
        return ScoreWindow(
            -(-self.low_percent * score // 100),
            self.high_percent * score // 100,
            positive_id,
            score,
        )


class ScoreWindow(NamedTuple):
    """An inclusive score range from ``low`` to ``high``, and the positive it was derived from."""

    low: int = -MAX_SCORE
    high: int = MAX_SCORE
    positive_id: int = 0
    positive_score: int = 0


class Anchor(NamedTuple):
    """A query vector and the score windows in which to search for its top-scoring neighbours."""

    vec_id: int
    label: str
    vector: np.ndarray
    windows: Sequence[ScoreWindow] = (ScoreWindow(),)


class ColumnBlock:
    """A block of vectors stored as a matrix with one row per dimension. Ties are broken by index within the block."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self.extremes = np.array([columns.min(axis=1), columns.max(axis=1)], np.int64)
        self.values_read = 0

    def _steps(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield the next dimensions to read, with lower and upper bounds on the score from the remaining dimensions."""
        order = np.argsort(-np.abs(anchor), kind="stable")[: np.count_nonzero(anchor)]
        contributions = np.sort(anchor[order] * self.extremes[:, order], axis=0)
        remaining_bounds = (
            contributions.sum(axis=1, keepdims=True) - contributions.cumsum(axis=1)
        ).T
        for start in range(0, len(order), _DIMENSIONS_PER_STEP):
            dimensions = order[start : start + _DIMENSIONS_PER_STEP]
            yield dimensions, *remaining_bounds[start + len(dimensions) - 1].tolist()

    def scan(
        self,
        anchor: np.ndarray,
        candidates: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and scores of the top ``k`` rows per window, among those in the ``candidates`` bitmap."""
        anchor = anchor[: len(self.columns)]
        score_bound = np.abs(anchor, dtype=float) @ (
            np.abs(self.extremes[:, : len(anchor)]).max(axis=0) + 1
        )
        if score_bound >= MAX_SCORE:
            raise ValueError(
                "The vectors' inner products may not fit in 64 bits. Choose a smaller scale."
            )
        weights = anchor.astype(np.int32 if score_bound < 1 << 30 else np.int64)
        indices = np.arange(len(candidates))
        scores = np.zeros(len(candidates), weights.dtype)
        active = candidates
        for dimensions, min_remaining, max_remaining in self._steps(anchor):
            if np.count_nonzero(active) <= _SPARSE_FRACTION * len(candidates):
                indices = indices[active]
                scores = scores[active]
                active = active[active]
            if not len(indices):
                break
            is_dense = len(indices) == len(candidates)
            values = (
                self.columns[dimensions]
                if is_dense
                else self.columns[dimensions[:, None], indices]
            )
            self.values_read += values.size
            scores += np.einsum(
                "d,dr->r", weights[dimensions], values.astype(weights.dtype, copy=False)
            )
            active = active & _top_k_candidate_mask(
                scores, active, min_remaining, max_remaining, windows, k
            )
        score_order = np.flatnonzero(active)[np.argsort(-scores[active], kind="stable")]
        indices = indices[score_order]
        scores = scores[score_order]
        for window in windows:
            top_k = np.flatnonzero((window.low <= scores) & (scores <= window.high))[:k]
            yield indices[top_k], scores[top_k]


def _top_k_candidate_mask(
    scores: np.ndarray,
    active: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    windows: Sequence[ScoreWindow],
    k: int,
) -> np.ndarray:
    """Return a mask of the partial scores that can still reach the top ``k`` of any window.

    Each score will change by between ``min_remaining`` and ``max_remaining``. A row must be able to finish within the
    window, and to tie with the ``k``-th best of the rows that cannot exceed the window's upper bound.
    """
    sorted_scores = np.sort(scores[active]).astype(np.int64)
    mask = np.zeros(len(scores), bool)
    for low, high, *_ in windows:
        if (
            n_below_high := sorted_scores.searchsorted(high - max_remaining, "right")
        ) >= k:
            low = max(low, int(sorted_scores[n_below_high - k]) + min_remaining)
        mask |= (low - max_remaining <= scores) & (scores <= high - min_remaining)
    return mask


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    non_null_df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding"
    ).dropna()
    return non_null_df.filter(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
    )


def _quantize_vectors(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """Quantize vectors into the rows of an integer matrix, zero-padding the shorter ones."""
    sizes = vectors.value_lengths().to_numpy()
    values = np.floor(vectors.flatten().to_numpy().astype(float) * scale)
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values.clip(
        -MAX_SCORE, MAX_SCORE
    )
    return matrix


def _build_column_blocks(
    embeddings: DataFrame, n_values: int, config: MiningConfig
) -> DataFrame:
    def encode_blocks(batches: Batches):
        for batch in batches:
            for start, end in chunk_bounds(
                batch["embedding"].value_lengths().to_numpy() + 1, config.block_values
            ):
                block = batch.slice(start, end - start).sort_by("vec_id")
                matrix = _quantize_vectors(block["embedding"], config.scale)
                labels = block["label"].dictionary_encode()
                min_dtype = np.min_scalar_type(-1 - np.abs(matrix).max(initial=0))
                yield {
                    "ids": [block["vec_id"].to_numpy().tobytes()],
                    "labels": [labels.dictionary.to_pylist()],
                    "label_codes": [labels.indices.to_numpy().tobytes()],
                    "value_type": [min_dtype.str],
                    "columns": [matrix.T.astype(min_dtype).tobytes()],
                }

    partitioned_df = embeddings.repartition(
        max(math.ceil(n_values / config.block_values), 1), "vec_id"
    )
    return map_batches(_deduplicate_by_id(partitioned_df), encode_blocks, _BLOCK_SCHEMA)


def _search_block(
    block_row: dict,
    anchors: Sequence[Anchor],
    same_label: bool,
    k: int,
    min_scores: dict,
) -> list[np.ndarray]:
    """Return the block's top hits as ``_HIT_COLUMNS``. An entry in ``min_scores`` overrides a window's lower bound."""
    ids = np.frombuffer(block_row["ids"], np.int64)
    codes = np.frombuffer(block_row["label_codes"], np.int32)
    block = ColumnBlock(
        np.frombuffer(block_row["columns"], block_row["value_type"]).reshape(
            -1, len(ids)
        )
    )
    label_to_code = {label: code for code, label in enumerate(block_row["labels"])}
    hits = []
    for anchor in anchors:
        candidates = ((codes == label_to_code.get(anchor.label, -1)) == same_label) & (
            ids != anchor.vec_id
        )
        windows = [
            w._replace(low=min_scores.get((anchor.vec_id, w.positive_id), w.low))
            for w in anchor.windows
        ]
        for window, (indices, scores) in zip(
            windows, block.scan(anchor.vector, candidates, windows, k), strict=True
        ):
            window_key = anchor.vec_id, window.positive_id, window.positive_score
            hits.append(
                np.array(
                    np.broadcast_arrays(*window_key, ids[indices], scores), np.int64
                )
            )
    return hits


def _select_top_k_hits(hits: np.ndarray, k: int) -> tuple[np.ndarray, dict]:
    """Return the top ``k`` hits per window, and the ``k``-th best score of each window with at least ``k`` hits."""
    anchor_ids, positive_ids, _, ids, scores = hits
    hits = hits[:, np.lexsort((ids, -scores, positive_ids, anchor_ids))]
    starts = run_starts(hits[0], hits[1])
    sizes = np.minimum(np.diff(starts, append=hits.shape[1]), k)
    kth_hits = hits[:, starts[sizes == k] + k - 1].T.tolist()
    return hits[:, concat_ranges(starts, sizes)], {
        (anchor_id, positive_id): score
        for anchor_id, positive_id, *_, score in kth_hits
    }


def _search_top_k(
    blocks: DataFrame,
    anchors: Sequence[Anchor],
    same_label: bool,
    k: int,
    steps: StepStore,
) -> DataFrame:
    """Materialize the top ``k`` rows across all blocks for each anchor and window, with their ``rank``."""
    broadcast_anchors = blocks.sparkSession.sparkContext.broadcast(anchors)

    def search_partition(batches: Batches):
        top_hits = np.empty((len(_HIT_COLUMNS), 0), np.int64)
        min_scores = {}
        for block_row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            block_hits = _search_block(
                block_row, broadcast_anchors.value, same_label, k, min_scores
            )
            top_hits, min_scores = _select_top_k_hits(
                np.hstack([top_hits, *block_hits]), k
            )
        yield dict(zip(_HIT_COLUMNS, np.ascontiguousarray(top_hits), strict=True))

    hits = map_batches(
        blocks, search_partition, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )
    try:
        return steps.store(
            top_k_per_group(
                hits,
                ["anchor_id", "positive_id"],
                [F.desc("score"), "vec_id"],
                k,
                "rank",
            )
        )
    finally:
        broadcast_anchors.destroy()


def _mine_batch(
    blocks: DataFrame, batch: pa.Table, config: MiningConfig, steps: StepStore
) -> DataFrame:
    vectors = _quantize_vectors(batch["embedding"].combine_chunks(), config.scale)
    anchors = list(
        map(Anchor, batch["vec_id"].to_pylist(), batch["label"].to_pylist(), vectors)
    )
    windows = defaultdict(list)
    for positive in _search_top_k(
        blocks, anchors, True, config.positives, steps
    ).collect():
        windows[positive.anchor_id].append(
            config.window(positive.vec_id, positive.score)
        )
    anchors_with_positives = [
        anchor._replace(windows=windows[anchor.vec_id])
        for anchor in anchors
        if anchor.vec_id in windows
    ]
    return _search_top_k(blocks, anchors_with_positives, False, config.negatives, steps)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets by exact search: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``, and ``is_anchor`` is a predicate on those; other columns
    are ignored. A row's score is its inner product with the anchor after quantization. Rows are ranked by descending
    score, then by ascending id. Positives are other rows with the anchor's label; negatives have a different label.

    Rows with a null in those columns, or with a null or non-finite component, are dropped. Rows are deduplicated by id,
    keeping the smallest (label, embedding). Short or empty vectors are zero-padded. An anchor without positives, a
    positive with an empty window and an empty input produce no rows. Fails if scores could reach ``MAX_SCORE``.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    # For batch sizing, an anchor counts as at least the size of its score windows.
    width = F.greatest(
        F.max(F.size("embedding")), F.lit(len(ScoreWindow._fields) * config.positives)
    )
    n_values, n_anchor_values = valid_df.agg(
        F.count("*") * width, F.count_if(is_anchor) * width
    ).first()
    n_batches = max(math.ceil(n_anchor_values / config.block_values), 1)
    with StepStore(embeddings.sparkSession) as steps:
        blocks = steps.store(_build_column_blocks(valid_df, n_values, config))
        anchors = (
            _deduplicate_by_id(valid_df)
            .filter(is_anchor)
            .withColumn("batch", F.pmod(F.xxhash64("vec_id"), n_batches))
        )
        if n_batches > 1:
            anchors = steps.store(
                anchors.repartitionByRange("batch").sortWithinPartitions("batch")
            )
        batches = (
            anchors.filter(F.col("batch") == batch_id).toArrow()
            for batch_id in range(n_batches)
        )
        triplets = union_in_batches(
            [_mine_batch(blocks, batch, config, steps) for batch in batches]
        )
        columns = (
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id negative_id",
            "positive_score",
            "score negative_score",
        )
        return steps.result(triplets.selectExpr(*columns))
