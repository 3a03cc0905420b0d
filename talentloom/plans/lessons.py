"""Features built from the online lesson activity log. Duplicate rows are included in the aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.functions.times import calendar_year
from talentloom.operators.aggregates import (
    conditional_stats,
    count_by_period,
    time_span,
    value_stats,
)
from talentloom.operators.labels import (
    unpivot_label_counts,
    label_counts,
    pivot_label_counts,
)
from talentloom.operators.series import (
    with_growth_ratios,
    build_lag_snapshot,
    get_latest_periods,
    find_rows_outside_calendar,
    compute_trailing_features,
    trailing_count,
    trailing_slope,
)
from talentloom.plans.tables import StaffTables, build_label_encoding, read_typed_table
from talentloom.runtime import materialize
from talentloom.sources.blocks import Block
from talentloom.sources.staff import EMPLOYEE
from talentloom.sources.store import TableStore

LOOKBACK_YEARS = 8
COMMON_LESSON_TYPES = {
    "Lecture": "type_lecture",
    "Quiz": "type_quiz",
    "Exercise": "type_exercise",
}


def _build_lesson_features(tables: StaffTables) -> DataFrame:
    return (
        tables["lesson_activity"]
        .groupBy(EMPLOYEE)
        .agg(
            *value_stats("completion_pct", "completion"),
            *value_stats("quiz_score", "quiz"),
            *value_stats("completed", "done"),
            *time_span("started_at", "started_at", "span_days"),
            *label_counts(tables.vocabulary("lesson_type"), "course_id"),
        )
    )


def _get_yearly_counts(tables: StaffTables) -> DataFrame:
    year = calendar_year(F.col("started_at"))
    counts = count_by_period(
        tables["lesson_activity"], [EMPLOYEE], year, "year", item="course_id"
    )
    return tables.once("yearly lessons", lambda: materialize(counts))


def _get_latest_years(tables: StaffTables) -> DataFrame:
    return get_latest_periods(_get_yearly_counts(tables), "year", LOOKBACK_YEARS)


def _count_rows_outside_calendar(tables: StaffTables, calendar: DataFrame) -> int:
    years = tables["lesson_activity"].select(
        calendar_year(F.col("started_at")).alias("year")
    )
    return find_rows_outside_calendar(calendar, years, "year", LOOKBACK_YEARS).count()


def _build_yearly_lags(tables: StaffTables) -> DataFrame:
    return build_lag_snapshot(
        _get_yearly_counts(tables),
        EMPLOYEE,
        "year",
        "n_items",
        LOOKBACK_YEARS,
        tables.encoding(_YEAR_CALENDAR),
    )


def _build_lesson_year_growth(tables: StaffTables) -> DataFrame:
    return with_growth_ratios(_build_yearly_lags(tables), LOOKBACK_YEARS)


_LESSON_SOURCES = ("lesson_activity",)
_YEAR_CALENDAR = Block(
    "lesson_years",
    ("year",),
    _get_latest_years,
    sources=_LESSON_SOURCES,
    count_unknown=_count_rows_outside_calendar,
)
LESSON_FEATURES = Block(
    "lesson_features",
    (EMPLOYEE,),
    _build_lesson_features,
    sources=_LESSON_SOURCES,
    encodings=(build_label_encoding("lesson_type"),),
)
LESSON_YEAR_GROWTH = Block(
    "lesson_year_growth",
    (EMPLOYEE,),
    _build_lesson_year_growth,
    sources=_LESSON_SOURCES,
    encodings=(_YEAR_CALENDAR,),
)


def lesson_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return completion, quiz and time-span statistics per employee, plus counts of the three common lesson types.

    The persisted block has a count column for every lesson type in the data.
    """
    tables = StaffTables(spark, data_dir)
    features_df = TableStore.at(spark, output_dir).write(
        LESSON_FEATURES.name, LESSON_FEATURES.build(tables)
    )
    column_by_type = {
        label.label: label.feature_name
        for label in tables.vocabulary("lesson_type").labels
    }
    common_type_columns = {
        name: (
            F.col(column_by_type[lesson_type])
            if lesson_type in column_by_type
            else F.lit(None).cast("long")
        )
        for lesson_type, name in COMMON_LESSON_TYPES.items()
    }
    return features_df.withColumns(common_type_columns).drop(*column_by_type.values())


def lesson_category_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lesson counts pivoted by course category and return the non-null counts in long format."""
    tables = StaffTables(spark, data_dir)
    vocabulary = tables.vocabulary("course_category")
    wide_df = pivot_label_counts(
        tables["lesson_activity"], EMPLOYEE, vocabulary, "course_id"
    )
    long_df = unpivot_label_counts(
        TableStore.at(spark, output_dir).write("lesson_category_counts", wide_df),
        EMPLOYEE,
        vocabulary,
    )
    return long_df.select(
        EMPLOYEE, F.col("label").alias("course_category"), F.col("n").alias("lessons")
    )


def lesson_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's lesson counts for the latest eight years, with year-over-year growth features.

    These are the ratios between consecutive years and the number of increases and decreases.
    """
    return LESSON_YEAR_GROWTH.build(StaffTables(spark, data_dir))


def lesson_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope of each employee's yearly lesson counts. The latest year is excluded because it is incomplete."""
    lags = _build_yearly_lags(StaffTables(spark, data_dir))
    features = trailing_count(LOOKBACK_YEARS, first_age=1) | trailing_slope(
        LOOKBACK_YEARS, chronological=True, first_age=1
    )
    return compute_trailing_features(lags, EMPLOYEE, features).toDF(
        EMPLOYEE, "points", "slope"
    )


def quiz_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of each employee's quiz scores."""
    lessons = read_typed_table(spark, data_dir, "lesson_activity")
    return conditional_stats(
        lessons, EMPLOYEE, F.col("lesson_type") == "Quiz", "quiz_score"
    )
