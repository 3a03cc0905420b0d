"""DuckDB reference queries for the lesson jobs."""

from talentloom.plans.tables_sql import LESSONS, date_key_sql, elapsed_days_sql


def _statistics_sql(column: str, prefix: str) -> str:
    agg_functions = {
        "mean": "avg",
        "min": "min",
        "max": "max",
        "std": "stddev_samp",
        "count": "count",
    }
    return ", ".join(
        f"{function}({column}) AS {prefix}_{suffix}"
        for suffix, function in agg_functions.items()
    )


def _type_count_sql(lesson_type: str) -> str:
    count_expr = f"sum(CAST(course_id IS NOT NULL AS INT)) FILTER (lesson_type = '{lesson_type}')"
    return f"CAST({count_expr} AS BIGINT) AS type_{lesson_type.lower()}"


LESSON_FEATURES = f"""
SELECT employee_id, {_statistics_sql("completion_pct", "completion")}, {_statistics_sql("quiz_score", "quiz")},
       {_statistics_sql("completed", "done")},
       {date_key_sql("min(started_at)")} AS first_day, {date_key_sql("max(started_at)")} AS last_day,
       {elapsed_days_sql("min(started_at)", "max(started_at)")} AS span_days,
       {_type_count_sql("Lecture")}, {_type_count_sql("Quiz")}, {_type_count_sql("Exercise")}
FROM {LESSONS} GROUP BY employee_id
"""

LESSON_CATEGORY_COUNTS = """
SELECT employee_id, course_category, count(course_id) AS lessons
FROM lesson_activity WHERE course_category IS NOT NULL GROUP BY ALL
"""

_YEARLY_COUNTS_SQL = f"""(
    SELECT employee_id, dense_rank() OVER (ORDER BY year(started_at) DESC) - 1 AS age, count(course_id) AS n
    FROM {LESSONS} WHERE started_at IS NOT NULL GROUP BY employee_id, year(started_at))"""

LESSON_YEAR_GROWTH = f"""
SELECT *, {", ".join(f"lag_{i} / nullif(lag_{i + 1}, 0) AS ratio_{i}" for i in range(7))},
       {" + ".join(f"CASE WHEN lag_{i} > lag_{i + 1} THEN 1 ELSE 0 END" for i in range(7))} AS rises,
       {" + ".join(f"CASE WHEN lag_{i} < lag_{i + 1} THEN 1 ELSE 0 END" for i in range(7))} AS falls
FROM (SELECT employee_id, {", ".join(f"max(n) FILTER (age = {i}) AS lag_{i}" for i in range(8))}
      FROM {_YEARLY_COUNTS_SQL} GROUP BY employee_id)
"""

LESSON_YEAR_TREND = f"""
SELECT employee_id, CAST(count(*) FILTER (age BETWEEN 1 AND 7) AS INT) AS points,
       CASE WHEN points = 1 THEN 0 ELSE regr_slope(n, 8 - age) FILTER (age BETWEEN 1 AND 7) END AS slope
FROM {_YEARLY_COUNTS_SQL} GROUP BY employee_id
"""

QUIZ_STATS = f"""
SELECT employee_id, count(quiz_score) AS scored, avg(quiz_score) AS mean_score
FROM {LESSONS} WHERE lesson_type = 'Quiz' GROUP BY employee_id
"""
