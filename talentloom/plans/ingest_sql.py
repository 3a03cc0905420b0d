"""DuckDB reference queries for the ingestion jobs."""

from talentloom.plans.tables_sql import (
    HR_PROGRAMS,
    survey_answer_sql,
    dashed_timestamp_sql,
    held_on_boundary_sql,
    slashed_timestamp_sql,
)
from talentloom.sources.staff import QUESTIONS

CLEAN_HR_PROGRAMS = f"""
SELECT employee_id, nullif(program_category, '') AS program_category, nullif(program_name, '') AS program_name,
       nullif(held_on, '') AS held_on, starts_at, ends_at
FROM {HR_PROGRAMS}
"""

_QUALITY_CHECKS = [
    (
        "lesson_activity",
        "started_at",
        "unreadable",
        f"{slashed_timestamp_sql('started_at')} IS NULL",
    ),
    (
        "lesson_activity",
        "ended_at",
        "unreadable",
        f"{slashed_timestamp_sql('ended_at')} IS NULL",
    ),
    (
        "digital_trainings",
        "held_at",
        "unreadable",
        f"{dashed_timestamp_sql('held_at')} IS NULL",
    ),
    ("hr_programs", "held_on", "unreadable", f"{held_on_boundary_sql(1)} IS NULL"),
    (
        "hr_programs",
        "held_on",
        "end_assumed",
        f"{held_on_boundary_sql(1)} IS NOT NULL AND {held_on_boundary_sql(-1)} IS NULL",
    ),
    *(
        (
            "career_survey",
            question,
            "unreadable",
            f"{survey_answer_sql(question)} IS NULL",
        )
        for question in QUESTIONS
    ),
]

UNREADABLE_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{problem}' AS problem, {column} AS value,
               count(*) AS n_rows
        FROM {table} WHERE {column} != '' AND {condition} GROUP BY {column}"""
    for table, column, problem, condition in _QUALITY_CHECKS
)
