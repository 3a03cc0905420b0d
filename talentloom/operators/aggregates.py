"""Per-entity aggregations over event logs, questionnaires and state histories.

Functions that return a list of aggregate columns can be combined in one ``groupBy().agg()``, so a
feature block needs only one shuffle regardless of how many aggregates it computes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentloom.functions.names import quoted
from talentloom.functions.times import to_date_key, elapsed_days

_STATISTICS = {
    "mean": F.avg,
    "median": F.median,
    "min": F.min,
    "max": F.max,
    "std": F.stddev_samp,
    "count": F.count,
}


def value_stats(
    value: Column | str,
    prefix: str,
    statistics: Sequence[str] = ("mean", "min", "max", "std", "count"),
) -> list[Column]:
    """Return aggregates named ``{prefix}_{statistic}`` over the non-null values.

    'median' is exact and keeps a group's distinct values in memory, so use it on bounded groups
    such as one value per month.
    """
    return [
        _STATISTICS[statistic](value).alias(f"{prefix}_{statistic}")
        for statistic in statistics
    ]


def time_span(start: str, end: str, output_col: str) -> list[Column]:
    """Return aggregates for ``first_day`` and ``last_day`` (yyyymmdd), and the days between them as ``output_col``."""
    min_start, max_end = F.min(start), F.max(end)
    return [
        to_date_key(min_start).alias("first_day"),
        to_date_key(max_end).alias("last_day"),
        elapsed_days(min_start, max_end).alias(output_col),
    ]


def distinct_summary(name_col: str, category_col: str) -> list[Column]:
    """Return aggregates that count non-null names, distinct names and distinct categories."""
    return [
        F.count(name_col).alias("named"),
        F.count_distinct(name_col).alias("distinct_names"),
        F.count_distinct(category_col).alias("distinct_categories"),
    ]


def interval_summary(start: str, end: str) -> list[Column]:
    """Return aggregates for the total interval duration in days (endpoints inclusive) and the overall time span.

    An interval that has a null date or ends before it starts counts as one day.
    """
    duration_days = F.greatest(elapsed_days(F.col(start), F.col(end)) + 1, F.lit(1))
    return [
        F.sum(duration_days).alias("total_days"),
        *time_span(start, end, "active_days"),
    ]


def conditional_stats(
    df: DataFrame, entity: str, condition: Column, value: str
) -> DataFrame:
    """Compute each entity's value count (``scored``) and mean (``mean_score``) over rows matching ``condition``."""
    return (
        df.filter(condition)
        .groupBy(entity)
        .agg(F.count(value).alias("scored"), F.avg(value).alias("mean_score"))
    )


def count_by_period(
    df: DataFrame,
    keys: Sequence[str],
    period: Column,
    period_col: str,
    item: str | None = None,
) -> DataFrame:
    """Count rows (``n_events``) and, optionally, non-null ``item`` values (``n_items``) per key and non-null period."""
    item_aggs = [F.count(item).alias("n_items")] if item else []
    counts_df = (
        df.withColumn(period_col, period)
        .groupBy(*keys, period_col)
        .agg(F.count(period_col).alias("n_events"), *item_aggs)
    )
    # Drop null periods after aggregating: filtering first would make Spark parse each timestamp twice.
    return counts_df.filter("n_events > 0")


def cohort_activity(
    counts_df: DataFrame,
    members_df: DataFrame,
    entity: str,
    period: str,
    count_col: str,
) -> DataFrame:
    """Compute overall and cohort activity per period: ``all_events``, ``cohort_events`` and ``cohort_entities``.

    ``counts_df`` has one row per entity and period. An entity's cohort events count once for each of its
    rows in ``members_df``. That row count is applied as a weight, which avoids join fan-out.
    """
    weights_df = members_df.groupBy(entity).agg(F.count("*").alias("_weight"))
    return (
        counts_df.join(weights_df, entity, "left")
        .groupBy(period)
        .agg(
            F.sum(count_col).alias("all_events"),
            F.coalesce(F.sum(F.col(count_col) * F.col("_weight")), F.lit(0)).alias(
                "cohort_events"
            ),
            F.count("_weight").alias("cohort_entities"),
        )
    )


def first_and_last_state(state: str, period: str) -> tuple[Column, Column]:
    """Return aggregates for the earliest and latest non-null state."""
    period_with_state = F.when(F.col(state).isNotNull(), F.col(period))
    return F.min_by(state, period_with_state), F.max_by(state, period_with_state)


def with_answer_sentiment(
    df: DataFrame,
    questions: Sequence[str],
    min_positive: int = 4,
    max_negative: int = 2,
    answers_only: bool = False,
) -> DataFrame:
    """Add the ``positive`` and ``negative`` answer counts and the ``positive_share``.

    By default, each derived count is treated as another answer: ``negative`` also evaluates the ``positive``
    column, and the share's denominator is the number of questions plus two. ``answers_only`` excludes the counts.
    """
    answer_cols = [quoted(question) for question in questions]
    negative_inputs = answer_cols if answers_only else [*answer_cols, "positive"]
    denominator = len(answer_cols) if answers_only else len(answer_cols) + 2
    return (
        df.withColumn(
            "positive",
            F.expr(
                f"size(filter(array({', '.join(answer_cols)}), x -> x >= {min_positive}))"
            ),
        )
        .withColumn(
            "negative",
            F.expr(
                f"size(filter(array({', '.join(negative_inputs)}), x -> x <= {max_negative}))"
            ),
        )
        .withColumn("positive_share", F.col("positive") / denominator)
    )
