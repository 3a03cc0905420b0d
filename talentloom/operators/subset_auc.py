"""Exact AUC for many overlapping subsets of the same scored rows, using a single sort.

Each row lists the subsets it belongs to and is ranked once for all of them. Each task aggregates its sorted partition
into three sets of counts per group: the lowest score, the highest score, and all scores in between. Only the first two
can cross a partition boundary, so a heavily tied score can be spread over any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentloom.functions.numbers import nan_to_null
from talentloom.runtime import materialize, ship_package

_COUNT_FIELDS = ("negatives", "positives", "lead")
_RANGES_SCHEMA = "group long, subset int, score double, negatives double, positives double, lead double"


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


class _ScoreRanges(NamedTuple):
    """Score ranges in ascending order, each with its lower bound and its ``_COUNT_FIELDS`` for every subset.

    ``lead`` is the number of concordant pairs in a range (the positive scores higher) minus the discordant pairs.
    """

    scores: np.ndarray
    tallies: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, n_subsets: int) -> _ScoreRanges:
        """Build score ranges from a sorted batch of rows belonging to one group."""
        scores = batch["score"].to_numpy()
        subsets = batch["subsets"]
        is_run_start = _run_start_mask(scores)
        shape = (np.count_nonzero(is_run_start), len(_COUNT_FIELDS), n_subsets)
        count_indices = (is_run_start.cumsum() - 1) * len(_COUNT_FIELDS) + batch[
            "label"
        ].to_numpy()
        flat_indices = (
            np.repeat(count_indices * n_subsets, subsets.value_lengths())
            + subsets.flatten().to_numpy()
        )
        return cls(
            scores[is_run_start],
            np.bincount(flat_indices, minlength=np.prod(shape)).reshape(shape),
        ).condensed()

    def condensed(self) -> _ScoreRanges:
        """Merge all ranges between the first and the last into one."""
        if len(self.scores) <= 3:
            return _ScoreRanges(self.scores, self.tallies.astype(float))
        negatives, positives, _ = self.tallies[1:-1].transpose(1, 0, 2)
        interior_counts = self.tallies[1:-1].sum(axis=0)
        net_negatives_below = (
            2 * negatives.cumsum(axis=0) - negatives - interior_counts[0]
        )
        interior_counts[-1] += (positives * net_negatives_below).sum(axis=0)
        return _ScoreRanges(
            self.scores[[0, 1, -1]],
            np.array([self.tallies[0], interior_counts, self.tallies[-1]], float),
        )

    def followed_by(self, other: _ScoreRanges) -> _ScoreRanges:
        """Merge with the subsequent ranges in ``other``, whose first score may equal the last score here."""
        scores, counts = (
            np.concatenate(arrays) for arrays in zip(self, other, strict=True)
        )
        run_starts = np.flatnonzero(_run_start_mask(scores))
        return _ScoreRanges(
            scores[run_starts], np.add.reduceat(counts, run_starts)
        ).condensed()


def _split_batches_by_group(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        groups = batch["group"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(_run_start_mask(groups)), len(groups)]
        ):
            yield groups[start], batch.slice(start, end - start)


def _aggregate_score_ranges(
    batches: Iterable[pa.RecordBatch], n_subsets: int
) -> Iterator[pa.RecordBatch]:
    for group, group_batches in groupby(
        _split_batches_by_group(batches), itemgetter(0)
    ):
        scores, counts = reduce(
            _ScoreRanges.followed_by,
            (_ScoreRanges.of(batch, n_subsets) for _, batch in group_batches),
        )
        keys = {
            "group": np.full(len(scores) * n_subsets, group),
            "subset": np.tile(np.arange(n_subsets, dtype=np.int32), len(scores)),
            "score": np.repeat(scores, n_subsets),
        }
        yield pa.record_batch(
            keys
            | {
                name: counts[:, index].ravel()
                for index, name in enumerate(_COUNT_FIELDS)
            }
        )


def auc_by_subset(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_col: str,
    subsets_col: str,
    n_subsets: int,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group and ``subset``, counting ties as half.

    ``group_col`` holds integers and ``subsets_col`` holds arrays of subset ids in ``[0, n_subsets)``; any other id
    raises an error. A row counts once per occurrence of an id. Rows with a missing group, score or subset array, or a
    label other than 0 or 1, are ignored. The AUC is null unless both classes are present.
    """
    ship_package(df.sparkSession)
    subset_ids = F.col(subsets_col).cast("array<int>")
    is_out_of_range = (F.array_min(subset_ids) < 0) | (
        F.array_max(subset_ids) >= n_subsets
    )
    range_error = F.raise_error(f"Subsets are numbered from 0 to {n_subsets - 1}.")
    scored_df = df.select(
        F.col(group_col).cast("long").alias("group"),
        F.col(score_col).cast("double").alias("score"),
        F.when(F.col(label_col).isin(0, 1), F.col(label_col).cast("int")).alias(
            "label"
        ),
        F.when(is_out_of_range, range_error).otherwise(subset_ids).alias("subsets"),
        F.monotonically_increasing_id().alias("tie_breaker"),
    )
    # Range partitioning takes an extra pass to sample its bounds, so materialize to avoid recomputing the scores.
    valid_df = (
        materialize(scored_df).withColumn("score", nan_to_null(F.col("score"))).dropna()
    )
    sorted_df = valid_df.repartitionByRange(
        "group", "score", "tie_breaker"
    ).sortWithinPartitions("group", "score")
    ranges_df = (
        sorted_df.mapInArrow(
            partial(_aggregate_score_ranges, n_subsets=n_subsets), _RANGES_SCHEMA
        )
        .groupBy("group", "subset", "score")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_FIELDS])
    )
    cumulative_window = (
        Window.partitionBy("group", "subset")
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    wins = (
        F.col("positives")
        * (F.sum("negatives").over(cumulative_window) - F.col("negatives") / 2)
        + F.col("lead") / 2
    )
    return (
        ranges_df.withColumn("wins", wins)
        .groupBy(
            F.col("group").cast(df.schema[group_col].dataType).alias(group_col),
            "subset",
        )
        .agg(
            *[
                F.sum(name).cast("long").alias(name)
                for name in ("positives", "negatives")
            ],
            F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
                "auc"
            ),
        )
    )
