"""Cross-validation, holdout and backtest splits.

Rows or groups are sorted by a seeded hash and assigned to folds round-robin. Fold sizes are
therefore exact, and assignments depend only on the keys and the seed, not on the partitioning.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentloom.functions.numbers import seeded_hash
from talentloom.functions.vectors import constant_array
from talentloom.operators.ranking import with_row_number
from talentloom.runtime import materialize

_LABEL_COUNT_COLUMNS = ["_positives", "_negatives"]


def _assign_folds_round_robin(
    df: DataFrame,
    keys: Sequence[str],
    n_folds: int,
    seed: int,
    strata: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    numbered_df = with_row_number(
        df, [*strata, seeded_hash(seed, *keys), *keys], "fold", by
    )
    return numbered_df.withColumn("fold", (F.col("fold") % n_folds).cast("int"))


def kfold(
    df: DataFrame, keys: Sequence[str], n_folds: int = 5, seed: int = 54
) -> DataFrame:
    """Assign each row a ``fold``. Fold sizes differ by at most one."""
    return _assign_folds_round_robin(df, keys, n_folds, seed)


def group_kfold(
    df: DataFrame, group: str, n_folds: int = 5, seed: int = 54
) -> DataFrame:
    """Assign each row its group's ``fold``. The number of groups per fold differs by at most one."""
    return df.join(
        _assign_folds_round_robin(df.select(group).distinct(), [group], n_folds, seed),
        group,
        "left",
    )


def stratified_kfold(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    n_folds: int = 5,
    seed: int = 54,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign each row a ``fold``. Fold sizes differ by at most one, both overall and per label.

    Each ``by`` segment is split independently.
    """
    return _assign_folds_round_robin(df, keys, n_folds, seed, [label], by)


def _compute_fold_assignment_orders(
    strata_df: DataFrame, n_folds: int, seed: int
) -> DataFrame:
    """Compute the ``_order`` in which folds receive each stratum's groups, least loaded fold first.

    A stratum is the set of groups with the same label counts. A single task streams through the strata in descending
    order of group size. A table of ``n`` rows has at most about ``n^(2/3)`` strata, and usually a few dozen.
    """

    def order_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = {
            fold: [0, 0] for fold in random.Random(seed).sample(range(n_folds), n_folds)
        }
        for batch in batches:
            orders = []
            for row in batch.to_pylist():
                label_counts = row["_positives"], row["_negatives"]
                costs = {
                    fold: (
                        sum(
                            current * added / total
                            for current, added, total in zip(
                                load, label_counts, row["totals"]
                            )
                        ),
                        sum(load),
                    )
                    for fold, load in loads.items()
                }
                orders.append(sorted(costs, key=costs.get))
                for position, fold in enumerate(orders[-1]):
                    n_assigned = len(range(position, row["n_groups"], n_folds))
                    loads[fold] = [
                        current + n_assigned * added
                        for current, added in zip(loads[fold], label_counts)
                    ]
            yield batch.select([*_LABEL_COUNT_COLUMNS, "_first"]).append_column(
                "_order", pa.array(orders, pa.list_(pa.int32()))
            )

    totals = F.array(
        *[
            F.expr(f"greatest(sum({count_col} * n_groups) OVER (), 1)")
            for count_col in _LABEL_COUNT_COLUMNS
        ]
    )
    largest_first = (F.col("_positives") + F.col("_negatives")).desc(), F.desc(
        "_positives"
    )
    sorted_df = (
        strata_df.withColumn("totals", totals)
        .coalesce(1)
        .sortWithinPartitions(*largest_first)
    )
    return sorted_df.mapInArrow(
        order_folds,
        "_positives bigint, _negatives bigint, _first bigint, _order array<int>",
    )


def assign_balanced_group_folds(
    df: DataFrame, group: str, label: str, n_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Return one row per group with its ``fold``, balancing both classes across folds.

    Groups with the same positive and negative counts form a stratum and are assigned round-robin. Each
    stratum's remainder goes to the least loaded folds, which can be determined from the list of strata alone.
    """
    groups_df = (
        df.groupBy(group)
        .agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0))
        .toDF(group, *_LABEL_COUNT_COLUMNS)
    )
    numbered_df = with_row_number(
        groups_df, [*_LABEL_COUNT_COLUMNS, seeded_hash(seed, group), group], "_place"
    )
    strata_df = numbered_df.groupBy(*_LABEL_COUNT_COLUMNS).agg(
        F.count("*").alias("n_groups"), F.min("_place").alias("_first")
    )
    position = (F.col("_place") - F.col("_first")) % n_folds
    orders_df = materialize(_compute_fold_assignment_orders(strata_df, n_folds, seed))
    return numbered_df.join(orders_df, _LABEL_COUNT_COLUMNS).select(
        group, F.col("_order")[position].alias("fold")
    )


def stratified_group_kfold(
    df: DataFrame, group: str, label: str, n_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Assign each row its group's ``fold`` from :func:`assign_balanced_group_folds`."""
    return df.join(
        assign_balanced_group_folds(df, group, label, n_folds, seed), group, "left"
    )


def split_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return a fold's training rows (all other folds) and validation rows."""
    return df.filter(F.col("fold") != fold), df.filter(F.col("fold") == fold)


def explode_fold_splits(df: DataFrame, n_folds: int) -> DataFrame:
    """Repeat each row once per ``fold``, with ``split`` set to 'train' or 'valid' as in :func:`split_fold`."""
    folds = F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1)))
    exploded = df.withColumnRenamed("fold", "_own").withColumn("fold", folds)
    return exploded.withColumn(
        "split", F.when(F.col("fold") == F.col("_own"), "valid").otherwise("train")
    ).drop("_own")


def holdout_condition(
    df: DataFrame, group_cols: Sequence[str], fraction: float, seed: int
) -> Column | None:
    """Return a predicate selecting about ``fraction`` of the groups by lowest hash, or None with fewer than two groups.

    The group with the lowest hash is always held out and the highest never is, so two groups are enough for a split.
    """
    group_hash = F.xxhash64(F.lit(seed), *group_cols)
    min_hash, max_hash = df.agg(F.min(group_hash), F.max(group_hash)).first()
    return (
        None
        if min_hash == max_hash
        else group_hash
        <= min(max(int((fraction - 0.5) * 2**64), min_hash), max_hash - 1)
    )


def backtest_folds(
    df: DataFrame, period: str, validation_periods: Sequence
) -> DataFrame:
    """Build expanding-window folds: fold i validates on the i-th validation period and trains only on earlier periods.

    Each row appears once per ``fold`` it belongs to, with ``split`` set to 'train' or 'valid'.
    """
    cutoffs = constant_array(
        validation_periods, df.schema[period].dataType.simpleString()
    )
    return (
        df.filter(F.col(period) <= F.array_max(cutoffs))
        .select("*", F.posexplode(cutoffs).alias("fold", "_cutoff"))
        .filter(F.col(period) <= F.col("_cutoff"))
        .withColumn(
            "split",
            F.when(F.col(period) == F.col("_cutoff"), "valid").otherwise("train"),
        )
        .drop("_cutoff")
    )
