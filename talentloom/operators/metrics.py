"""Exact and bounded binary classification metrics, computed over any number of groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentloom.functions.numbers import nan_to_null
from talentloom.operators.ranking import repartition_by_slice
from talentloom.operators.relational import with_overall_segment
from talentloom.runtime import materialize


def _class_counts(
    label_col: str, score_col: str, copies: str | None = None
) -> list[Column]:
    def count_class(class_value: int) -> Column:
        in_class = F.col(score_col).isNotNull() & (F.col(label_col) == class_value)
        return (
            F.count_if(in_class)
            if copies is None
            else F.sum(F.when(in_class, F.col(copies)).otherwise(0))
        )

    return [count_class(1).alias("positives"), count_class(0).alias("negatives")]


def _num_pairs() -> Column:
    return F.col("positives").cast("double") * F.col("negatives")


def _merge_score_ranges(
    ranges_df: DataFrame, by: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each group's score ranges, counting a range's positives as concordant with all lower-range negatives."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lower_negatives = F.sum("negatives").over(running_window) - F.col("negatives")
    pairs_df = ranges_df.withColumn(
        "_wins", F.col("_wins") + F.col("positives").cast("double") * lower_negatives
    )
    return pairs_df.groupBy(*by).agg(
        *[
            F.sum(name).alias(name)
            for name in ("positives", "negatives", "_wins", *sum_cols)
        ]
    )


def auc_from_ranges(
    ranges_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Compute ``auc`` per group from score ranges with ``positives``, ``negatives`` and within-range ``wins``."""
    group_totals_df = _merge_score_ranges(
        ranges_df.withColumnRenamed("wins", "_wins"), by, order_col, []
    )
    return group_totals_df.withColumn("auc", F.try_divide("_wins", _num_pairs())).drop(
        "_wins"
    )


def roc_auc(
    df: DataFrame,
    score_col: str,
    label_col: str,
    by: Sequence[str] = (),
    extra_aggs: dict[str, Column] | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group, with tied pairs counting as half.

    The AUC ignores rows without a score and is null unless both classes are present. ``extra_aggs`` defines
    additional sums or counts to compute over all rows in the same pass. For pre-aggregated input,
    ``copies`` names the frequency weight column.

    Tied scores are aggregated first. The distinct scores are then range-partitioned and ranked within each
    partition, so no single task has to sort an entire group.
    """
    extra_aggs = extra_aggs or {}
    score_counts_df = (
        df.withColumn("_score", nan_to_null(F.col(score_col)))
        .groupBy(*by, "_score")
        .agg(
            *_class_counts(label_col, "_score", copies),
            *[agg.alias(name) for name, agg in extra_aggs.items()],
        )
    )
    sliced_df = score_counts_df.repartitionByRange(*by, "_score").withColumns(
        {"_slice": F.spark_partition_id(), "_wins": _num_pairs() / 2}
    )
    slice_totals_df = _merge_score_ranges(
        repartition_by_slice(sliced_df), [*by, "_slice"], "_score", list(extra_aggs)
    )
    group_totals_df = _merge_score_ranges(
        slice_totals_df, by, "_slice", list(extra_aggs)
    )
    return group_totals_df.withColumn("auc", F.try_divide("_wins", _num_pairs())).drop(
        "_wins"
    )


def auc_by_segment(
    df: DataFrame,
    score_col: str,
    label_col: str,
    segment_col: str,
    by: Sequence[str] = (),
    extra_aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """Compute :func:`roc_auc` per segment and overall. Overall rows have ``scope`` set to 'all'."""
    return roc_auc(
        with_overall_segment(df, segment_col),
        score_col,
        label_col,
        [*by, "scope", segment_col],
        extra_aggs,
    )


def auc_and_accuracy(
    df: DataFrame,
    score_col: str,
    label_col: str,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute ``n_rows``, ``flagged`` (scores strictly above the threshold), ``auc`` and ``accuracy`` per group."""
    is_flagged = F.col(score_col) > threshold
    extra_aggs = {
        "n_rows": F.count(score_col),
        "flagged": F.count_if(is_flagged),
        "_right": F.count_if(is_flagged == (F.col(label_col) == 1)),
    }
    return roc_auc(df, score_col, label_col, by, extra_aggs).select(
        *by,
        "n_rows",
        "flagged",
        "auc",
        F.try_divide("_right", "n_rows").alias("accuracy"),
    )


def summarize_fold_auc(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``fold_auc`` per ``fold``, with the cross-fold mean, population standard deviation and pooled AUC."""
    with_pooled_df = df.withColumn("fold", F.explode(F.array("fold", F.lit(None))))
    group_window = Window.partitionBy(*by)
    fold_auc = F.when(F.col("fold").isNotNull(), F.col("auc"))
    return (
        roc_auc(with_pooled_df, score_col, label_col, [*by, "fold"])
        .select(
            *by,
            "fold",
            (F.col("positives") + F.col("negatives")).alias("n_rows"),
            "positives",
            F.col("auc").alias("fold_auc"),
            F.avg(fold_auc).over(group_window).alias("mean_auc"),
            F.stddev_pop(fold_auc).over(group_window).alias("std_auc"),
            F.max(F.when(F.col("fold").isNull(), F.col("auc")))
            .over(group_window)
            .alias("pooled_auc"),
        )
        .filter("fold IS NOT NULL")
    )


def estimate_auc_bounds(
    df: DataFrame,
    score_col: str,
    label_col: str,
    by: Sequence[str],
    max_gap: float = 0.002,
    bins: int = 8192,
) -> DataFrame:
    """Compute an ``auc_estimate`` per group, with guaranteed bounds ``auc_low`` and ``auc_high``.

    Probabilities are counted in equal-width bins, so the shuffle size does not grow with the row count. Only the
    order within a bin is lost. Groups whose bounds are more than ``max_gap`` apart fall back to the exact AUC.
    """
    scored_df = df.withColumn("_score", nan_to_null(F.col(score_col))).filter(
        "_score IS NOT NULL"
    )
    scored_df = scored_df.withColumn("_group", F.struct(*by))
    binned_df = (
        scored_df.groupBy(
            "_group",
            F.width_bucket("_score", F.lit(0.0), F.lit(1.0), bins).alias("_bin"),
        )
        .agg(
            *_class_counts(label_col, "_score"),
            (F.min("_score") < F.max("_score")).alias("_mixed"),
        )
        .withColumns(
            {
                "_wins": _num_pairs() / 2,
                "_open": F.when(F.col("_mixed"), _num_pairs()).otherwise(0.0),
            }
        )
    )
    estimates_df = materialize(
        _merge_score_ranges(binned_df, ["_group"], "_bin", ["_open"]).select(
            "_group",
            "positives",
            "negatives",
            F.try_divide("_wins", _num_pairs()).alias("auc_estimate"),
            F.try_divide(F.col("_wins") - F.col("_open") / 2, _num_pairs()).alias(
                "auc_low"
            ),
            F.try_divide(F.col("_wins") + F.col("_open") / 2, _num_pairs()).alias(
                "auc_high"
            ),
        )
    )
    exceeds_max_gap = F.coalesce(
        F.col("auc_high") - F.col("auc_low") > max_gap, F.lit(False)
    )
    imprecise_df = estimates_df.filter(exceeds_max_gap)
    result_df = estimates_df.filter(~exceeds_max_gap)
    if not imprecise_df.isEmpty():
        exact_df = roc_auc(
            scored_df.join(imprecise_df, "_group", "left_semi"),
            score_col,
            label_col,
            ["_group"],
        )
        result_df = result_df.union(
            exact_df.select("_group", "positives", "negatives", "auc", "auc", "auc")
        )
    return result_df.select("_group.*", *estimates_df.columns[1:])


def summarize_class_balance(
    df: DataFrame, label_col: str, entity_col: str, segment_col: str
) -> DataFrame:
    """Compute ``entities``, ``positives``, ``negatives`` and the negative-to-positive ratio per segment and overall."""
    return (
        with_overall_segment(df, segment_col)
        .groupBy("scope", segment_col)
        .agg(
            F.count_distinct(entity_col).alias("entities"),
            *_class_counts(label_col, label_col),
        )
        .withColumn("ratio", F.try_divide("negatives", "positives"))
    )
