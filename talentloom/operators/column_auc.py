"""Exact AUC for many score columns over the same rows, such as one column per boosting round.

Exploding to one row per score would cost far more than computing the score. Instead, each task sorts and counts its
scores as arrays and splits them into ranges. Each range of each column is ranked independently, so no task has to
hold an entire column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentloom.operators.metrics import auc_from_ranges
from talentloom.runtime import ship_package

# Returns a matrix of finite scores with one row per row of the batch.
Scorer = Callable[[pa.RecordBatch], np.ndarray]

_MAX_SCORES_PER_BATCH = 2_000_000
_SAMPLES_PER_RANGE = 20
_KEY_SCHEMA = "group long, column long, range long"


def _compute_range_bounds(
    df: DataFrame, scorer: Scorer, n_columns: int, rows_per_range: int
) -> np.ndarray:
    """Estimate each column's range split points from a sample. They affect only load balancing, not the AUC."""
    n_rows = df.count()
    if (n_ranges := math.ceil(n_rows / rows_per_range)) > 1:
        sample = df.sample(
            min(_SAMPLES_PER_RANGE * n_ranges / n_rows, 1.0), seed=0
        ).toArrow()
        if len(sample):
            scores = np.concatenate(
                [scorer(batch) for batch in sample.to_batches() if len(batch)]
            )
            return np.quantile(
                scores, np.arange(1, n_ranges) / n_ranges, axis=0, method="lower"
            ).T
    return np.empty((n_columns, 0))


def _count_scores_by_range(
    scores: np.ndarray, bounds: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Return the distinct ``scores`` and their ``counts`` for each ``column`` and non-empty ``range``."""
    sorted_scores = np.sort(np.ascontiguousarray(scores.T))
    is_run_start = np.ones(sorted_scores.shape, bool)
    is_run_start[:, 1:] = sorted_scores[:, 1:] != sorted_scores[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    n_ranges = bounds.shape[1] + 1
    range_ids = np.concatenate(
        [
            splits.searchsorted(col[mask], "right")
            for splits, col, mask in zip(bounds, sorted_scores, is_run_start)
        ]
    )
    bucket_ids = run_starts // len(scores) * n_ranges + range_ids
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    to_list_array = partial(
        pa.ListArray.from_arrays,
        np.append(bucket_starts, len(run_starts)).astype(np.int32),
    )
    return {
        "column": bucket_ids[bucket_starts] // n_ranges,
        "range": bucket_ids[bucket_starts] % n_ranges,
        "scores": to_list_array(sorted_scores[is_run_start]),
        "counts": to_list_array(
            np.diff(run_starts, append=sorted_scores.size).astype(np.int32)
        ),
    }


def _count_batch_scores(
    batches: Iterable[pa.RecordBatch], scorer: Scorer, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(_MAX_SCORES_PER_BATCH // len(bounds), 1)
    for chunk in (
        batch.slice(offset, chunk_size)
        for batch in batches
        for offset in range(0, len(batch), chunk_size)
    ):
        scores = scorer(chunk)
        group_label_keys = 2 * chunk["group"].to_numpy() + chunk["label"].to_numpy()
        for key in np.unique(group_label_keys):
            score_counts = _count_scores_by_range(
                scores[group_label_keys == key], bounds
            )
            group, label = (
                np.full(len(score_counts["column"]), value) for value in divmod(key, 2)
            )
            yield pa.record_batch({"group": group, **score_counts, "label": label})


def _compute_range_stats(parts: pa.Table) -> pa.Table:
    """Compute the class counts and the Mann-Whitney U statistic (``wins``) for one range."""
    scores, counts = (parts[name].combine_chunks() for name in ("scores", "counts"))
    labels, counts = (
        np.repeat(parts["label"].to_numpy(), counts.value_lengths()),
        counts.flatten().to_numpy(),
    )
    _, ranks = np.unique(scores.flatten().to_numpy(), return_inverse=True)
    negatives, positives = (
        np.bincount(ranks, counts * (labels == label)) for label in (0, 1)
    )
    u_stat = (positives * (negatives.cumsum() - negatives / 2)).sum()
    keys = {name: parts[name][:1] for name in ("group", "column", "range")}
    return pa.table(
        keys
        | {
            "positives": [int(positives.sum())],
            "negatives": [int(negatives.sum())],
            "wins": [u_stat],
        }
    )


def auc_by_column(
    df: DataFrame, scorer: Scorer, n_columns: int, rows_per_range: int = 500_000
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per ``group`` and zero-based score ``column``.

    ``df`` must have an integer ``group``, a ``label`` and the scorer's input columns. Rows with a null group or a label
    other than 0 or 1 are excluded. Ties count as half, and the AUC is null unless both classes are present.
    """
    ship_package(df.sparkSession)
    filtered_df = df.filter(F.col("group").isNotNull() & F.col("label").isin(0, 1))
    typed_df = filtered_df.withColumns(
        {name: F.col(name).cast("long") for name in ("group", "label")}
    )
    count_scores = partial(
        _count_batch_scores,
        scorer=scorer,
        bounds=_compute_range_bounds(typed_df, scorer, n_columns, rows_per_range),
    )
    range_stats_df = (
        typed_df.mapInArrow(
            count_scores,
            f"{_KEY_SCHEMA}, scores array<double>, counts array<int>, label long",
        )
        .groupBy("group", "column", "range")
        .applyInArrow(
            _compute_range_stats,
            f"{_KEY_SCHEMA}, positives long, negatives long, wins double",
        )
    )
    return auc_from_ranges(range_stats_df, ["group", "column"], "range")
