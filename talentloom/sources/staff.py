"""Schemas and readers for the raw staff source tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from talentloom.functions.names import clean_header
from talentloom.operators.keys import MissingColumnError, require_columns
from talentloom.sources import files
from talentloom.sources.csv import read_csv_text, read_csv_typed

EMPLOYEE = "employee_id"
CATEGORY = "category"
PAIR = (EMPLOYEE, CATEGORY)
TARGET = "target"
QUESTIONS = tuple(f"q{number:02}" for number in range(1, 13))

SOURCE_COLUMNS = {
    "train_pairs": {EMPLOYEE: "string", CATEGORY: "string", TARGET: "int"},
    "test_pairs": {"row_no": "bigint", EMPLOYEE: "string", CATEGORY: "string"},
    "lesson_activity": {
        EMPLOYEE: "string",
        "course_id": "bigint",
        "course_title": "string",
        "lesson_type": "string",
        "lesson_id": "bigint",
        "lesson_title": "string",
        "started_at": "string",
        "ended_at": "string",
        "completion_pct": "double",
        "quiz_score": "double",
        "completed": "boolean",
        "course_category": "string",
    },
    "digital_trainings": {
        EMPLOYEE: "string",
        "held_at": "string",
        "training_category": "string",
        "training_name": "string",
    },
    "hr_programs": {
        EMPLOYEE: "string",
        "program_category": "string",
        "program_name": "string",
        "held_on": "string",
    },
    "overtime_months": {EMPLOYEE: "string", "work_month": "date", "hours": "double"},
    "position_history": {
        EMPLOYEE: "string",
        "short_year": "int",
        "work_type": "string",
        "job_title": "string",
    },
    "career_survey": dict.fromkeys([EMPLOYEE, *QUESTIONS], "string"),
}

MODEL_OUTPUT_COLUMNS = {
    "run_scores": {
        "run_name": "string",
        EMPLOYEE: "string",
        CATEGORY: "string",
        "fold": "int",
        "prediction": "double",
    },
    "text_logits": {
        EMPLOYEE: "string",
        CATEGORY: "string",
        "fold": "int",
        "logit_0": "float",
        "logit_1": "float",
    },
    "token_vectors": {"token": "string", "vector": "array<float>"},
}

# Sources with no free-text columns, so their CSV records never span multiple lines.
SINGLE_LINE_SOURCES = ("overtime_months",)

_TABLE_COLUMNS = SOURCE_COLUMNS | MODEL_OUTPUT_COLUMNS


def get_declared_schema(name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in _TABLE_COLUMNS[name].items()
    )


def read_survey(spark: SparkSession, path: str, split: bool | None = None) -> DataFrame:
    """Read a survey CSV with cleaned headers: the employee ID first, then all other columns as questions."""
    survey_df = read_csv_text(spark, path, clean=clean_header, split=split)
    require_columns(survey_df, [EMPLOYEE], path)
    return survey_df.select(EMPLOYEE, *survey_df.drop(EMPLOYEE).columns)


def rename_question_columns(survey_df: DataFrame) -> DataFrame:
    """Rename all question columns by position to ``q01``, ``q02`` and so on."""
    return survey_df.toDF(
        EMPLOYEE, *(f"q{number:02}" for number in range(1, len(survey_df.columns)))
    )


def _read_csv(
    spark: SparkSession,
    path: str,
    name: str,
    single_line: Collection[str],
    split: bool | None,
) -> DataFrame:
    if name == "career_survey":
        return read_survey(spark, path, split)
    return read_csv_typed(
        spark,
        path,
        get_declared_schema(name),
        multi_line=name not in single_line,
        split=split,
    )


def read_csv_source(
    spark: SparkSession,
    folder: str,
    name: str,
    single_line: Collection[str] = SINGLE_LINE_SOURCES,
    n_questions: int = len(QUESTIONS),
    split: bool | None = None,
) -> DataFrame:
    """Read ``{name}.csv``, which may be a file or a directory. Question columns are named after their headers.

    Large files are read in parallel, in a single pass for ``single_line`` sources. ``split`` overrides the
    size-based choice. Fails if a survey does not have exactly ``n_questions`` questions.
    """
    path = files.child_path(folder, f"{name}.csv")
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The source {name} is missing from {folder}.")
    df = _read_csv(spark, path, name, single_line, split)
    if name == "career_survey" and len(df.columns) != n_questions + 1:
        raise MissingColumnError(
            f"{name} has {len(df.columns) - 1} question columns instead of {n_questions}."
        )
    return df


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the first existing path of ``{name}.parquet`` (raw), ``{name}`` (prepared) and ``{name}.csv`` (raw)."""
    paths = (
        files.child_path(data_dir, name + suffix) for suffix in (".parquet", "", ".csv")
    )
    return next((path for path in paths if files.exists(spark, path)), None)


def require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path from :func:`find_table`, raising ``FileNotFoundError`` if the table is missing."""
    path = find_table(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(f"The table {name} is missing from {data_dir}.")
    return path


def read_source_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw Parquet or CSV table with its declared schema, without cleaning its values."""
    column_types = _TABLE_COLUMNS[name]
    if path.endswith(".csv"):
        df = _read_csv(spark, path, name, SINGLE_LINE_SOURCES, split=None)
        return rename_question_columns(df) if name == "career_survey" else df
    if not path.endswith(".parquet"):
        raise ValueError(
            f"This job needs {name} as it was delivered, but {path} is already typed."
        )
    df = spark.read.parquet(path)
    require_columns(df, list(column_types), name)
    return df.selectExpr(
        *[
            f"CAST({column} AS {data_type})"
            for column, data_type in column_types.items()
        ]
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Locate a table in ``data_dir`` and read it with :func:`read_source_file`."""
    return read_source_file(spark, require_table_path(spark, data_dir, name), name)
