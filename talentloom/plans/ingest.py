"""Ingest raw source files into typed tables, and report every value that fails to parse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.functions.names import clean_header, deduplicate_names
from talentloom.functions.numbers import leading_digit
from talentloom.functions.times import (
    parse_dashed_time,
    parse_slashed_time,
    range_start,
    parse_range_end,
)
from talentloom.functions.vectors import constant_array
from talentloom.operators.aggregates import with_answer_sentiment
from talentloom.operators.cleaning import (
    VIOLATIONS_COL,
    blanks_to_null,
    count_violations,
    sanitize_columns,
    with_violations,
)
from talentloom.operators.relational import unpivot_columns, union_all, union_with_tag
from talentloom.plans.tables import cast_source
from talentloom.runtime import create_local_df, map_concurrently
from talentloom.sources import files
from talentloom.sources.csv import infer_column_types, read_csv_text
from talentloom.sources.staff import (
    EMPLOYEE,
    QUESTIONS,
    SINGLE_LINE_SOURCES,
    SOURCE_COLUMNS,
    read_raw_table,
    read_csv_source,
)
from talentloom.sources.store import TableStore

UNREADABLE = "unreadable"
END_ASSUMED = "end_assumed"

_RESPONSE_FEATURES = ("positive", "negative", "positive_share")
_PARSED_SOURCES = (
    "lesson_activity",
    "digital_trainings",
    "hr_programs",
    "career_survey",
)


class StoredSource(NamedTuple):
    """A stored typed table and its data quality report. Sources that need no parsing have no report."""

    table: DataFrame
    problems: DataFrame | None


def _build_quality_checks(
    name: str, raw_df: DataFrame
) -> dict[tuple[str, str], Column]:
    parsers = {
        "lesson_activity": {
            "started_at": parse_slashed_time,
            "ended_at": parse_slashed_time,
        },
        "digital_trainings": {"held_at": parse_dashed_time},
        "hr_programs": {"held_on": range_start},
        "career_survey": {
            column: leading_digit for column in raw_df.columns if column != EMPLOYEE
        },
    }[name]
    checks = {
        (column, UNREADABLE): parse(F.col(column)).isNull()
        for column, parse in parsers.items()
    }
    if name == "hr_programs":
        held_on = F.col("held_on")
        checks["held_on", END_ASSUMED] = (
            range_start(held_on).isNotNull() & parse_range_end(held_on).isNull()
        )
    return checks


def ingest_source(store: TableStore, name: str, raw_df: DataFrame) -> StoredSource:
    """Cast a raw source and write it as ``name``, with its data quality report under ``problems``.

    Event logs are parsed only once: their stored rows retain the raw values that failed to parse in
    ``VIOLATIONS_COL``, which is almost always empty, and the report is aggregated from that column.
    """
    cleaned_df = blanks_to_null(sanitize_columns(raw_df))
    if name not in _PARSED_SOURCES:
        return StoredSource(store.write(name, cast_source(name, cleaned_df)), None)
    checked_df = with_violations(cleaned_df, _build_quality_checks(name, cleaned_df))
    if name == "career_survey":
        stored_df = store.write(name, cast_source(name, cleaned_df))
    else:
        stored_df = checked_df = store.write(name, cast_source(name, checked_df))
    violations_df = count_violations(checked_df).select(
        F.lit(name).alias("table_name"), "*"
    )
    return StoredSource(
        stored_df.drop(VIOLATIONS_COL),
        store.substore("problems").write(name, violations_df),
    )


def prepare_sources(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    single_line: Sequence[str] = SINGLE_LINE_SOURCES,
    n_questions: int = len(QUESTIONS),
) -> DataFrame:
    """Write the eight CSV sources as typed tables, and report row, employee and unparseable value counts for each.

    A missing file fails the job before anything is written. Missing columns and malformed records also fail it.
    ``single_line`` lists the sources without multiline fields, which can be read in a single pass.
    """
    store = TableStore.at(spark, output_dir)
    read_source = partial(
        read_csv_source,
        spark,
        csv_dir,
        single_line=single_line,
        n_questions=n_questions,
    )
    raw_dfs = map_concurrently(spark, read_source, SOURCE_COLUMNS)
    stored_sources = map_concurrently(
        spark,
        lambda source: ingest_source(store, *source),
        zip(SOURCE_COLUMNS, raw_dfs),
    )
    sources_by_name = dict(zip(SOURCE_COLUMNS, stored_sources, strict=True))

    count_exprs = [
        F.count("*").alias("n_rows"),
        F.count_distinct(EMPLOYEE).alias("employees"),
    ]
    counts_df = union_with_tag(
        {
            name: source.table.agg(*count_exprs)
            for name, source in sources_by_name.items()
        },
        "table_name",
    )
    unreadable_df = (
        union_all(sources_by_name[name].problems for name in _PARSED_SOURCES)
        .filter(F.col("problem") == UNREADABLE)
        .groupBy("table_name")
        .agg(F.sum("n_rows").alias("unreadable"))
    )
    return counts_df.join(unreadable_df, "table_name", "left").fillna(0, ["unreadable"])


def _clean_csv_source(
    spark: SparkSession, csv_dir: str, output_dir: str | None, name: str, **reading
) -> DataFrame:
    return ingest_source(
        TableStore.at(spark, output_dir),
        name,
        read_csv_source(spark, csv_dir, name, **reading),
    ).table


def clean_lesson_activity(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    split: bool | None = None,
) -> DataFrame:
    """Write and return the lesson log with timezone-naive start and end times and ``completed`` as 1 or 0.

    Although titles contain line breaks, a file is split across tasks if it exceeds one partition or ``split`` is true.
    """
    return _clean_csv_source(spark, csv_dir, output_dir, "lesson_activity", split=split)


def clean_digital_trainings(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the digital training log with timezone-naive timestamps."""
    return _clean_csv_source(spark, csv_dir, output_dir, "digital_trainings")


def clean_career_survey(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the survey with one integer column per cleaned header, and return one row per employee and question."""
    survey_df = _clean_csv_source(spark, csv_dir, output_dir, "career_survey")
    question_cols = survey_df.drop(EMPLOYEE).columns
    question_number = F.array_position(
        constant_array(question_cols, "string"), F.col("column_name")
    )
    return unpivot_columns(survey_df, question_cols, "int", keep=[EMPLOYEE]).select(
        EMPLOYEE,
        constant_array(QUESTIONS, "string")[question_number - 1].alias("question"),
        "column_name",
        F.col("value").alias("answer"),
    )


def ingest_survey_forms(
    spark: SparkSession,
    csv_dir: str,
    forms: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Write surveys of any schema with numeric answers and response features, and return the answers as arrays.

    Each form is read from ``FORM.csv``. The first column is the employee ID and the remaining columns are questions.
    """
    store = TableStore.at(spark, output_dir).substore("surveys")

    def ingest_form(form: str) -> DataFrame:
        raw_df = read_csv_text(
            spark, files.child_path(csv_dir, f"{form}.csv"), clean=clean_header
        )
        reserved_cols = [EMPLOYEE, *_RESPONSE_FEATURES]
        question_cols = deduplicate_names([*reserved_cols, *raw_df.columns[1:]])[
            len(reserved_cols) :
        ]
        answers_df = cast_source("career_survey", raw_df.toDF(EMPLOYEE, *question_cols))
        return store.write(
            form, with_answer_sentiment(answers_df, question_cols)
        ).select(
            EMPLOYEE,
            F.lit(len(question_cols)).alias("n_questions"),
            F.array(*question_cols).cast("array<int>").alias("answers"),
            *_RESPONSE_FEATURES,
        )

    return union_with_tag(
        dict(zip(forms, map_concurrently(spark, ingest_form, forms), strict=True)),
        "form",
    )


def clean_hr_programs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the HR log with start and end times parsed from the free-form ``held_on`` column."""
    raw_df = read_raw_table(spark, data_dir, "hr_programs")
    return ingest_source(TableStore.at(spark, output_dir), "hr_programs", raw_df).table


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every raw value that fails to parse or needs a fallback, with its table, column and row count."""
    raw_dfs = {
        name: blanks_to_null(read_raw_table(spark, data_dir, name))
        for name in _PARSED_SOURCES
    }
    reports = {
        name: count_violations(with_violations(df, _build_quality_checks(name, df)))
        for name, df in raw_dfs.items()
    }
    return union_with_tag(reports, "table_name")


def infer_csv_types(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read the CSV sources without their schemas, and report each column's inferred type and completeness."""

    def profile_source(name: str) -> list[tuple]:
        raw_df = read_csv_text(
            spark,
            files.child_path(csv_dir, f"{name}.csv"),
            multi_line=name not in SINGLE_LINE_SOURCES,
        )
        return [
            (name, *column_profile) for column_profile in infer_column_types(raw_df)
        ]

    rows = [
        row
        for source_rows in map_concurrently(spark, profile_source, SOURCE_COLUMNS)
        for row in source_rows
    ]
    report_schema = "table_name string, column_name string, column_no int, kind string, n_rows bigint, filled bigint"
    return create_local_df(spark, rows, f"{report_schema}, data_type string").drop(
        "data_type"
    )
