"""Ensembling of predictions across folds and runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def average_fold_scores(
    scores: DataFrame, keys: Sequence[str], score_col: str = "prediction"
) -> DataFrame:
    """Average each key's non-null scores across folds."""
    return scores.groupBy(*keys).agg(F.avg(score_col).alias(score_col))


def mean_ignoring_nulls(scores: Column) -> Column:
    """Return the mean of an array's non-null elements, summed in order so that the result is deterministic."""
    non_null_scores = F.array_compact(scores)
    return F.try_divide(
        F.aggregate(non_null_scores, F.lit(0.0), lambda acc, x: acc + x),
        F.size(non_null_scores),
    )


def pivot_run_scores(
    scores: DataFrame,
    keys: Sequence[str],
    run_col: str,
    run_suffixes: Mapping[str, str],
    score_col: str = "prediction",
) -> DataFrame:
    """Average each run's scores across folds in a single shuffle, keeping only keys scored by the first run.

    ``run_suffixes`` maps each value of ``run_col`` to the suffix of its two output columns: the fold
    count ``folds_{suffix}`` and the mean score ``score_{suffix}``.
    """
    aggs = []
    for run_name, suffix in run_suffixes.items():
        run_score = F.when(F.col(run_col) == run_name, F.col(score_col))
        aggs += [
            F.count(run_score).alias(f"folds_{suffix}"),
            F.avg(run_score).alias(f"score_{suffix}"),
        ]
    first_suffix = next(iter(run_suffixes.values()))
    return (
        scores.filter(F.col(run_col).isin(*run_suffixes))
        .groupBy(*keys)
        .agg(*aggs)
        .filter(F.col(f"folds_{first_suffix}") > 0)
    )


def blend(columns: Sequence[str], weights: Sequence[float] | None = None) -> Column:
    """Return the weighted mean of score columns, with equal weights by default. The result is null if any score is."""
    weights = weights or [1.0] * len(columns)
    return sum(
        F.col(column) * weight for column, weight in zip(columns, weights, strict=True)
    ) / sum(weights)
