"""Features and reports built from monthly overtime, deduplicated by employee and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.functions.numbers import round_to_multiple
from talentloom.functions.times import calendar_year
from talentloom.operators.aggregates import value_stats
from talentloom.operators.profiling import coverage_distribution
from talentloom.operators.ranking import top_k
from talentloom.operators.series import (
    fill_missing_periods,
    build_lag_snapshot,
    get_latest_periods,
    deduplicate_periods,
    find_rows_outside_calendar,
    compute_series_features,
    compute_trailing_features,
    trailing_flags,
    value_at,
)
from talentloom.plans.career import latest_position
from talentloom.plans.tables import StaffTables, read_typed_table
from talentloom.sources.blocks import Block
from talentloom.sources.staff import EMPLOYEE

SERIES_COLUMNS = (EMPLOYEE, "work_month", "hours")
LOOKBACK_MONTHS = 36
BUCKET_WIDTH_HOURS = 5


def _load_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed_table(spark, data_dir, "overtime_months")


def _build_overtime_summary(tables: StaffTables) -> DataFrame:
    agg_exprs = value_stats(
        "hours", "hours", ["mean", "median", "max", "min", "std", "count"]
    )
    return (
        deduplicate_periods(tables["overtime_months"], *SERIES_COLUMNS)
        .groupBy(EMPLOYEE)
        .agg(*agg_exprs)
    )


def _build_recent_month_calendar(tables: StaffTables) -> DataFrame:
    return get_latest_periods(tables["overtime_months"], "work_month", LOOKBACK_MONTHS)


def _count_rows_missing_from_calendar(tables: StaffTables, calendar: DataFrame) -> int:
    return find_rows_outside_calendar(
        calendar, tables["overtime_months"], "work_month", LOOKBACK_MONTHS
    ).count()


def _build_overtime_series_features(tables: StaffTables) -> DataFrame:
    return compute_series_features(
        tables["overtime_months"],
        *SERIES_COLUMNS,
        calendar=tables.encoding(_CALENDAR_ENCODING),
    )


_SOURCE_TABLES = ("overtime_months",)
_CALENDAR_ENCODING = Block(
    "overtime_calendar",
    ("work_month",),
    _build_recent_month_calendar,
    sources=_SOURCE_TABLES,
    count_unknown=_count_rows_missing_from_calendar,
)
OVERTIME_SUMMARY = Block(
    "overtime_summary", (EMPLOYEE,), _build_overtime_summary, sources=_SOURCE_TABLES
)
OVERTIME_SERIES_FEATURES = Block(
    "overtime_series_features",
    (EMPLOYEE,),
    _build_overtime_series_features,
    sources=_SOURCE_TABLES,
    encodings=(_CALENDAR_ENCODING,),
)


def compute_yearly_hour_bands(overtime_df: DataFrame) -> DataFrame:
    """Compute mean, max and min hours per employee and calendar year, rounded to a multiple of ``BUCKET_WIDTH_HOURS``."""
    agg_exprs = {
        "mean_band": F.avg("hours"),
        "max_band": F.max("hours"),
        "min_band": F.min("hours"),
    }
    return (
        deduplicate_periods(overtime_df.filter("hours IS NOT NULL"), *SERIES_COLUMNS)
        .groupBy(EMPLOYEE, calendar_year(F.col("work_month")).alias("calendar_year"))
        .agg(
            F.count("*").alias("n_months"),
            *[
                round_to_multiple(expr, BUCKET_WIDTH_HOURS).alias(name)
                for name, expr in agg_exprs.items()
            ],
        )
    )


def overtime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, exact median, max, min, standard deviation and count of each employee's monthly hours."""
    return OVERTIME_SUMMARY.build(StaffTables(spark, data_dir))


def overtime_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 69 features per employee that compare the latest month with trailing windows of 3 to 36 months."""
    return OVERTIME_SERIES_FEATURES.build(StaffTables(spark, data_dir))


def overtime_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row for every employee and every month in the table, with null hours for missing months."""
    return fill_missing_periods(_load_overtime(spark, data_dir), *SERIES_COLUMNS)


def overtime_lag_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's hours for the table's latest 36 months, with one lag column per month."""
    return build_lag_snapshot(
        _load_overtime(spark, data_dir), *SERIES_COLUMNS, LOOKBACK_MONTHS
    )


def overtime_year_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's mean, max and min hours per calendar year, rounded to a multiple of five."""
    return compute_yearly_hour_bands(_load_overtime(spark, data_dir))


def overtime_flags_by_job_title(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Count employees per current job title whose latest month is over 30% above or below their trailing mean."""
    snapshot = build_lag_snapshot(
        _load_overtime(spark, data_dir), *SERIES_COLUMNS, months
    )
    flags = compute_trailing_features(
        snapshot, EMPLOYEE, {"newest": value_at(0), **trailing_flags(months)}
    )
    return (
        flags.join(latest_position(spark, data_dir), EMPLOYEE, "left")
        .groupBy(F.coalesce("job_title", F.lit("")).alias("job_title"))
        .agg(
            F.count("*").alias("employees"),
            F.count("newest").alias("reporting"),
            F.sum(f"over_{months}").alias("n_over"),
            F.sum(f"under_{months}").alias("n_under"),
            F.avg("newest").alias("mean_hours"),
        )
    )


def overtime_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by their number of months with non-null hours."""
    deduplicated_df = deduplicate_periods(
        _load_overtime(spark, data_dir), *SERIES_COLUMNS
    )
    return coverage_distribution(deduplicated_df, EMPLOYEE, "hours").toDF(
        "n_months", "employees"
    )


def top_overtime_employees(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` employees by mean monthly hours, breaking ties by ascending employee ID."""
    deduplicated_df = deduplicate_periods(
        _load_overtime(spark, data_dir).filter("hours IS NOT NULL"), *SERIES_COLUMNS
    )
    mean_hours_df = deduplicated_df.groupBy(EMPLOYEE).agg(
        F.avg("hours").alias("mean_hours"), F.count("*").alias("n_months")
    )
    return top_k(mean_hours_df, [F.desc("mean_hours"), EMPLOYEE], k).select(
        "place", *mean_hours_df.columns
    )
