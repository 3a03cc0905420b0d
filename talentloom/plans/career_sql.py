"""DuckDB reference queries for the career survey and position jobs."""

from talentloom.plans.tables_sql import POSITIONS, survey_answer_sql
from talentloom.sources.staff import QUESTIONS


def _count_answers_sql(condition: str) -> str:
    return " + ".join(
        f"CASE WHEN {question} {condition} THEN 1 ELSE 0 END" for question in QUESTIONS
    )


SURVEY_FEATURES = f"""
SELECT *, {_count_answers_sql(">= 4")} AS positive, {_count_answers_sql("<= 2")} + CAST(positive <= 2 AS INT) AS negative,
       positive / 14 AS positive_share
FROM (SELECT employee_id, {", ".join(f"{survey_answer_sql(question)} AS {question}" for question in QUESTIONS)} FROM career_survey)
"""

POSITION_LABEL_COUNTS = """
SELECT employee_id, attribute, label, count(DISTINCT short_year) AS n_years
FROM position_history UNPIVOT (label FOR attribute IN (work_type, job_title))
GROUP BY ALL
"""

LATEST_POSITION = f"SELECT * FROM {POSITIONS} QUALIFY short_year = max(short_year) OVER (PARTITION BY employee_id)"

POSITION_STATE_HISTORY = """
SELECT employee_id, count(DISTINCT job_title) AS distinct_titles,
       first(job_title ORDER BY short_year) FILTER (job_title IS NOT NULL) AS first_title,
       last(job_title ORDER BY short_year) FILTER (job_title IS NOT NULL) AS last_title,
       max(code) FILTER (short_year = 22) AS code_22,
       max(code) FILTER (short_year = 23) AS code_23,
       max(code) FILTER (short_year = 24) AS code_24
FROM (SELECT *, CASE WHEN job_title IS NOT NULL
                     THEN CAST(dense_rank() OVER (ORDER BY job_title NULLS LAST) - 1 AS INT) END AS code
      FROM position_history)
GROUP BY employee_id
"""

POSITION_ONE_HOT = f"""
WITH history AS ({POSITION_STATE_HISTORY}),
sides AS (
    SELECT employee_id, 'first' AS side, first_title AS job_title FROM history WHERE distinct_titles > 0
    UNION ALL SELECT employee_id, 'last', last_title FROM history WHERE distinct_titles > 0),
levels AS (SELECT side, list_sort(list(DISTINCT job_title))[2:] AS titles FROM sides GROUP BY side)
SELECT employee_id, side, job_title, [CAST(title = job_title AS INT) FOR title IN titles] AS indicators
FROM sides JOIN levels USING (side)
"""
