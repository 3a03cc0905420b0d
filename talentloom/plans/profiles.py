"""Data profiling of the raw source tables and cohort analysis of interested employees (those with a positive pair)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.functions.times import calendar_month, calendar_year
from talentloom.operators import profiling
from talentloom.operators.aggregates import cohort_activity, count_by_period
from talentloom.plans.career import latest_position
from talentloom.plans.tables import read_typed_table
from talentloom.runtime import map_concurrently
from talentloom.sources.staff import (
    CATEGORY,
    EMPLOYEE,
    SOURCE_COLUMNS,
    TARGET,
    read_raw_table,
)

LARGE_NUMERIC_COLUMNS = {
    "lesson_activity": ("course_id", "lesson_id", "completion_pct", "quiz_score"),
    "overtime_months": ("hours",),
}
NUMERIC_COLUMNS = {
    "train_pairs": (TARGET,),
    **LARGE_NUMERIC_COLUMNS,
    "position_history": ("short_year",),
}
LABEL_COLUMNS = {
    "train_pairs": (CATEGORY,),
    "test_pairs": (CATEGORY,),
    "lesson_activity": (
        "course_title",
        "lesson_type",
        "lesson_title",
        "course_category",
    ),
    "digital_trainings": ("training_category", "training_name"),
    "hr_programs": ("program_category", "program_name", "held_on"),
    "position_history": ("work_type", "job_title"),
}
_COHORT_COLUMN_RENAMES = {
    "all_events": "all_lessons",
    "cohort_events": "cohort_lessons",
    "cohort_entities": "cohort_employees",
}


def _read_tables(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Iterable[str]]
) -> dict[str, DataFrame]:
    tables = map_concurrently(
        spark,
        lambda name: read_raw_table(spark, data_dir, name).select(*columns[name]),
        columns,
    )
    return dict(zip(columns, tables, strict=True))


def _read_positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed_table(spark, data_dir, "train_pairs").filter(F.col(TARGET) == 1)


def source_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each source table."""
    return profiling.table_shapes(_read_tables(spark, data_dir, SOURCE_COLUMNS))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's data type, exact distinct count and percentage of missing values."""
    return profiling.column_profile(_read_tables(spark, data_dir, SOURCE_COLUMNS))


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's missing count and approximate distinct count, without shuffling raw values."""
    return profiling.approximate_profile(_read_tables(spark, data_dir, SOURCE_COLUMNS))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of the numeric source columns."""
    return profiling.numeric_summary(_read_tables(spark, data_dir, NUMERIC_COLUMNS))


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of the large numeric columns, with a rank error of at most 0.01%."""
    return profiling.approximate_quartiles(
        _read_tables(spark, data_dir, LARGE_NUMERIC_COLUMNS)
    )


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical source columns, ranked by frequency within each column."""
    return profiling.label_frequencies(_read_tables(spark, data_dir, LABEL_COLUMNS))


def course_titles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank course titles by lesson count within each course category, to show what the category covers."""
    lessons = read_typed_table(spark, data_dir, "lesson_activity").filter(
        "course_category IS NOT NULL"
    )
    return profiling.value_counts(lessons, "course_title", ["course_category"])


def overtime_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Return a histogram and kernel density estimate of monthly overtime hours, without deduplication."""
    return profiling.histogram(
        read_typed_table(spark, data_dir, "overtime_months"),
        "hours",
        bins,
        density=True,
    )


def overtime_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct employees and non-null hours per month, to detect incomplete or duplicate loads."""
    grouped_by_month = read_typed_table(spark, data_dir, "overtime_months").groupBy(
        "work_month"
    )
    return grouped_by_month.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(EMPLOYEE).alias("employees"),
        F.count("hours").alias("with_hours"),
    )


def _count_lessons_by_period(
    spark: SparkSession, data_dir: str, period: Callable[[Column], Column], name: str
) -> DataFrame:
    lessons = read_typed_table(spark, data_dir, "lesson_activity")
    return count_by_period(lessons, [EMPLOYEE], period(F.col("started_at")), name)


def employee_lessons_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lessons per employee and year, and flag employees with at least one positive pair.

    The ``interested`` flag is null for employees with no labelled pairs.
    """
    counts = _count_lessons_by_period(
        spark, data_dir, calendar_year, "calendar_year"
    ).withColumnRenamed("n_events", "lessons")
    pairs_by_employee = read_typed_table(spark, data_dir, "train_pairs").groupBy(
        EMPLOYEE
    )
    return counts.join(
        pairs_by_employee.agg(F.bool_or(F.col(TARGET) == 1).alias("interested")),
        EMPLOYEE,
        "left",
    )


def _count_cohort_lessons(
    spark: SparkSession, data_dir: str, period: Callable[[Column], Column], name: str
) -> DataFrame:
    counts = _count_lessons_by_period(spark, data_dir, period, name)
    activity = cohort_activity(
        counts, _read_positive_pairs(spark, data_dir), EMPLOYEE, name, "n_events"
    )
    return activity.withColumnsRenamed(_COHORT_COLUMN_RENAMES)


def cohort_lessons_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly lesson counts for all employees and the interested cohort.

    A cohort member's lessons are counted once per positive pair.
    """
    return _count_cohort_lessons(spark, data_dir, calendar_year, "calendar_year")


def cohort_lessons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`cohort_lessons_by_year` at monthly grain, to show seasonality and activity before a job posting."""
    return _count_cohort_lessons(spark, data_dir, calendar_month, "start_month")


def cohort_position_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, count employees with a position record, their positive pairs, and employees last seen that year."""
    employee_years = read_typed_table(spark, data_dir, "position_history").select(
        EMPLOYEE, "short_year", F.lit(1).alias("n")
    )
    yearly_counts = cohort_activity(
        employee_years.distinct(),
        _read_positive_pairs(spark, data_dir),
        EMPLOYEE,
        "short_year",
        "n",
    )
    last_seen_counts = latest_position(spark, data_dir).groupBy("short_year").count()
    return yearly_counts.join(last_seen_counts, "short_year", "left").selectExpr(
        "short_year",
        "all_events AS employees",
        "cohort_events AS positive_pairs",
        "coalesce(count, 0) AS last_seen",
    )
