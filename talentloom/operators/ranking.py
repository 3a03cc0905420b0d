"""Distributed row numbers and running totals that avoid shuffling a whole table or group to one task.

A window function sorts each window partition in a single task. These operators instead range-partition
the rows into slices, compute a local count in each slice, and offset it by the total of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentloom.functions.vectors import constant_array
from talentloom.runtime import broadcast_if_small, materialize, get_shuffle_partitions

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within the partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep the slices consistent across both reads.
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
            }
        )
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by ID for a window over ``_slice``. Hash partitioning so few large keys would cause skew."""
    return sliced_df.repartitionById(
        get_shuffle_partitions(sliced_df.sparkSession), "_slice"
    )


def _slice_offset(sliced_df: DataFrame, weight: Column) -> Column:
    totals = dict(sliced_df.groupBy("_slice").agg(F.sum(weight)).collect())
    sizes = [totals.get(index, 0) for index in range(max(totals, default=0))]
    return constant_array(list(accumulate(sizes, initial=0)), "bigint")[F.col("_slice")]


def _reset_per_group(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    if not by:
        return df
    keyed_df = df.withColumn("_group", F.struct(*by))
    offsets_df = broadcast_if_small(
        materialize(keyed_df.groupBy("_group").agg(F.min(column).alias("_start")))
    )
    return (
        keyed_df.join(offsets_df, "_group")
        .withColumn(column, F.col(column) - F.col("_start"))
        .drop("_group", "_start")
    )


def with_row_number(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    by: Sequence[str] = (),
    first: int = 0,
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order_by``, starting at ``first`` in each ``by`` group.

    The sort key should be unique; ties are broken arbitrarily.
    """
    sliced_df = _range_partition_and_sort(df, [*by, *order_by])
    numbered_df = sliced_df.withColumn(
        output_col, _slice_offset(sliced_df, F.lit(1)) + F.col("_row")
    )
    return (
        _reset_per_group(numbered_df, output_col, by)
        .withColumn(output_col, F.col(output_col) + first)
        .drop("_slice", "_row")
    )


def with_running_count(
    df: DataFrame,
    order_by: Order,
    count_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of ``count_col`` within each ``by`` group, excluding the current row."""
    sliced_df = _range_partition_and_sort(df, [*by, *order_by])
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        _slice_offset(sliced_df, F.col(count_col))
        + F.sum(count_col).over(running_window)
        - F.col(count_col)
    )
    return _reset_per_group(
        repartition_by_slice(sliced_df).withColumn(output_col, prefix_sum),
        output_col,
        by,
    ).drop("_slice", "_row")


def to_cumulative_distribution(df: DataFrame, column: str) -> DataFrame:
    """Replace each value with its empirical CDF: the fraction of non-null values less than or equal to it."""
    input_df = materialize(df.withColumn("_value", F.col(column)))
    non_null_df = input_df.filter(F.col("_value").isNotNull())
    counts_df = with_running_count(
        non_null_df.groupBy("_value").count(), ["_value"], "count", "_lower"
    )
    cdf = F.try_divide(
        F.col("_lower") + F.col("count"), F.lit(non_null_df.count())
    ).alias(column)
    return (
        input_df.drop(column)
        .join(materialize(counts_df.select("_value", cdf)), "_value", "left")
        .select(*df.columns)
    )


def top_k(
    df: DataFrame, order_by: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with 1-based row numbers."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows of each group, with 1-based row numbers.

    For small ``k``, Spark's window group limit trims each group to ``k`` rows before the shuffle, so skewed
    groups are safe. Above that optimization's threshold, this falls back to :func:`with_row_number`.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            output_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    else:
        ranked_df = with_row_number(df, order_by, output_col, by, first=1)
    return ranked_df.filter(F.col(output_col) <= k).withColumn(
        output_col, F.col(output_col).cast("int")
    )
