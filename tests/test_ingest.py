"""Tests for the ingest jobs, using CSV files generated from the edge-case tables with Python's csv writer."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from talentloom.operators.keys import MissingColumnError
from talentloom.plans import career, career_sql, ingest, lessons, lessons_sql, profiles
from talentloom.plans.tables_sql import DIGITAL_TRAININGS, LESSONS
from talentloom.runtime import settings
from talentloom.sources.staff import SOURCE_COLUMNS, read_csv_source
from talentloom.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    collect_records,
    run_sql,
    read_table_records,
)


def write_source_files(
    data_dir: str, output_dir: Path, table_names=SOURCE_COLUMNS
) -> str:
    headers = {
        row["question"]: row["raw_header"]
        for row in read_table_records(data_dir, "survey_questions")
    }
    output_dir.mkdir()
    for name in table_names:
        with (output_dir / f"{name}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(
                headers.get(column, column) for column in SOURCE_COLUMNS[name]
            )
            for row in read_table_records(data_dir, name):
                writer.writerow(
                    "NaN" if value != value else value for value in row.values()
                )
    return str(output_dir)


@pytest.fixture
def delivery(odd_dir, tmp_path):
    return write_source_files(odd_dir, tmp_path / "delivery")


def test_prepare_sources_stores_all_rows_and_is_idempotent(
    spark, odd_dir, delivery, store
):
    ingest.prepare_sources(spark, delivery, store.folder)
    report = {
        row["table_name"]: row
        for row in collect_records(
            ingest.prepare_sources(spark, delivery, store.folder)
        )
    }
    for name in SOURCE_COLUMNS:
        rows = read_table_records(odd_dir, name)
        assert (report[name]["n_rows"], report[name]["employees"]) == (
            len(rows),
            len({row["employee_id"] for row in rows}),
        )
    unparsed_count_sql = f"SELECT (SELECT count(nullif(held_at, '')) FROM digital_trainings) - count(held_at) FROM {DIGITAL_TRAININGS}"
    assert (
        report["digital_trainings"]["unreadable"]
        == run_sql(unparsed_count_sql, odd_dir)[0][0].as_py()
        > 0
    )
    assert report["overtime_months"]["unreadable"] == 0
    assert store.read("overtime_months").filter("isnan(hours)").isEmpty()

    problems = {
        (row.column_name, row.problem, row.value)
        for row in store.substore("problems").read("hr_programs").collect()
    }
    assert {
        ("held_on", "unreadable", "未定"),
        ("held_on", "end_assumed", "2023/3/5,2023/7/83"),
    } <= problems
    assert not any(value in ("", "2024/5/17") for _, _, value in problems)


def test_missing_source_file_raises_before_any_write(spark, odd_dir, tmp_path, store):
    incomplete_dir = write_source_files(
        odd_dir,
        tmp_path / "delivery",
        [name for name in SOURCE_COLUMNS if name != "hr_programs"],
    )
    with pytest.raises(FileNotFoundError, match="hr_programs"):
        ingest.prepare_sources(spark, incomplete_dir, store.folder)
    assert not Path(store.folder).exists()


def test_survey_with_missing_question_column_raises(spark, tmp_path):
    (tmp_path / "career_survey.csv").write_text("employee_id,only one\na,1\n")
    with pytest.raises(MissingColumnError):
        ingest.clean_career_survey(spark, str(tmp_path))


def test_cleaning_activity_logs_casts_types_and_preserves_values(
    spark, odd_dir, delivery
):
    def nullify_empty_strings(relation, *columns):
        replacements = ", ".join(
            f"nullif({column}, '') AS {column}" for column in columns
        )
        return f"SELECT * REPLACE ({replacements}) FROM {relation}"

    lessons_query = nullify_empty_strings(
        LESSONS, "course_title", "lesson_title", "course_category"
    )
    assert_matches_sql(
        ingest.clean_lesson_activity(spark, delivery), lessons_query, odd_dir
    )
    trainings_query = nullify_empty_strings(
        DIGITAL_TRAININGS, "training_category", "training_name"
    )
    assert_matches_sql(
        ingest.clean_digital_trainings(spark, delivery), trainings_query, odd_dir
    )


def test_survey_is_stored_with_cleaned_column_names(spark, odd_dir, delivery, tmp_path):
    rows = collect_records(
        ingest.clean_career_survey(spark, delivery, str(tmp_path / "out"))
    )
    column_names = dict(sorted({(row["question"], row["column_name"]) for row in rows}))
    assert list(column_names.values())[:8] == [
        *(
            "今の職場で学べる",
            "興味_社内_",
            "興味_社内__2",
            "1on1",
            "1ON1_2",
            "_引用__と10_",
            "a_b_c_",
            "全角_空白",
        )
    ]
    assert TableStore(spark, str(tmp_path / "out")).read("career_survey").columns == [
        "employee_id",
        *column_names.values(),
    ]
    expected = run_sql(career_sql.SURVEY_FEATURES, odd_dir).to_pylist()
    assert {(row["employee_id"], row["question"]): row["answer"] for row in rows} == {
        (row["employee_id"], question): row[question]
        for row in expected
        for question in column_names
    }


def test_infers_csv_types_without_schema(spark, odd_dir, delivery):
    inferred = {
        row["column_name"]: row
        for row in collect_records(ingest.infer_csv_types(spark, delivery))
    }
    expected_types = {
        "course_id": "integer",
        "hours": "float",
        "completed": "boolean",
        "work_month": "text",
        "held_at": "text",
    }
    assert {name: inferred[name]["kind"] for name in expected_types} == expected_types
    hours = [row["hours"] for row in read_table_records(odd_dir, "overtime_months")]
    assert inferred["hours"]["n_rows"] == len(hours)
    assert inferred["hours"]["filled"] == sum(
        value is not None and value == value for value in hours
    )


def test_feature_jobs_read_raw_csv_sources(spark, odd_dir, delivery):
    assert_matches_sql(
        career.survey_features(spark, delivery), career_sql.SURVEY_FEATURES, odd_dir
    )


def test_feature_jobs_read_prepared_tables(spark, odd_dir, delivery, store):
    ingest.prepare_sources(spark, delivery, store.folder)
    assert_matches_sql(
        career.survey_features(spark, store.folder), career_sql.SURVEY_FEATURES, odd_dir
    )
    assert_matches_sql(
        lessons.lesson_features(spark, store.folder),
        lessons_sql.LESSON_FEATURES,
        odd_dir,
    )
    with pytest.raises(ValueError, match="as it was delivered"):
        profiles.profile_columns(spark, store.folder)


def test_csv_without_multiline_records_is_split_across_partitions(
    spark, odd_dir, delivery
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        overtime_df = read_csv_source(spark, delivery, "overtime_months").withColumn(
            "task", F.spark_partition_id()
        )
        rows = collect_records(overtime_df)
    assert (
        len(rows) == len(read_table_records(odd_dir, "overtime_months"))
        and len({row["task"] for row in rows}) > 8
    )


def test_survey_ingest_supports_any_number_of_questions(spark, tmp_path, store):
    csv_text = 'who,"a\nb",A b,positive\nx,５ yes," 4",1\ny,,"4, ""sure""",4\n'
    (tmp_path / "short.csv").write_text(csv_text, encoding="utf-8")
    rows = sorted(
        ingest.ingest_survey_forms(
            spark, str(tmp_path), ["short"], store.folder
        ).collect()
    )
    assert rows == [
        ("short", "x", 3, [5, None, 1], 1, 2, 0.2),
        ("short", "y", 3, [None, 4, 4], 2, 1, 0.4),
    ]
    assert store.substore("surveys").read("short").columns[1:5] == [
        "ab",
        "Ab_2",
        "positive_2",
        "positive",
    ]
