"""DuckDB reference queries for the document jobs."""

from talentloom.plans.overtime_sql import OVERTIME_YEAR_BANDS
from talentloom.plans.tables_sql import (
    DIGITAL_TRAININGS,
    FIRST_DATE,
    LESSONS,
    PAIRS,
    POSITIONS,
    fiscal_year_sql,
)

_EVENTS_SQL = f"""(
    SELECT log_name, employee_id, label, completed, {fiscal_year_sql("happened")} AS fiscal_year
    FROM (SELECT 'lesson' AS log_name, employee_id, course_category AS label, completed, ended_at AS happened
          FROM {LESSONS}
          UNION ALL SELECT 'digital', employee_id, training_category, 1, held_at FROM {DIGITAL_TRAININGS}
          UNION ALL SELECT 'hr', employee_id, program_category, 1, {FIRST_DATE}
                    FROM (SELECT DISTINCT * FROM hr_programs))
    WHERE fiscal_year BETWEEN 2022 AND CASE log_name WHEN 'digital' THEN 2024 ELSE 2025 END)"""

_LABEL_COUNTS_SQL = f"""(
    SELECT log_name, employee_id, fiscal_year, label, count(*) AS n
    FROM {_EVENTS_SQL} WHERE completed = 1 AND label IS NOT NULL GROUP BY ALL)"""

FISCAL_YEAR_EVENTS = f"SELECT log_name, employee_id, fiscal_year, count(*) AS n_events FROM {_EVENTS_SQL} GROUP BY ALL"

YEARLY_LABEL_LINES = f"""
SELECT employee_id, fiscal_year,
       CAST(row_number() OVER (PARTITION BY employee_id, fiscal_year ORDER BY n DESC, label) AS INT) AS place,
       label AS course_category, n AS lessons, label || ': ' || n || '回' AS line
FROM {_LABEL_COUNTS_SQL} WHERE log_name = 'lesson' QUALIFY place <= 5
"""

EMPLOYEE_DOCUMENTS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY log_name, employee_id, fiscal_year ORDER BY label DESC) AS place
    FROM {_LABEL_COUNTS_SQL}),
learning AS (
    SELECT employee_id, fiscal_year AS year,
           string_agg('\n' || replace(label, '_', ' ') || ': ' || n || '回', '' ORDER BY place)
               FILTER (log_name = 'digital' AND place <= 5) AS digital,
           string_agg('\n' || label, '' ORDER BY n DESC, label) FILTER (log_name = 'hr') AS hr,
           string_agg('\n' || label || ': ' || n || '回', '' ORDER BY place)
               FILTER (log_name = 'lesson' AND place <= 5) AS lessons
    FROM ranked GROUP BY ALL),
overtime AS (
    SELECT employee_id, calendar_year AS year,
           '\n平均残業時間: 約' || mean_band || '時間\n最大残業時間: 約' || max_band
               || '時間\n最小残業時間: 約' || min_band || '時間' AS hours
    FROM ({OVERTIME_YEAR_BANDS})),
held AS (SELECT employee_id, 2000 + short_year AS year, concat(work_type, '(', job_title, ')') AS post FROM {POSITIONS})
SELECT employee_id,
       string_agg(year || '年\n' || coalesce(post || concat(hours, '\n---\nDX研修', digital, '\n---\n人事研修', hr,
                                                           '\n---\n動画研修', lessons), '情報なし'),
                  '\n\n' ORDER BY year) AS text
FROM (SELECT employee_id, unnest([2022, 2023, 2024]) AS year FROM (SELECT DISTINCT employee_id FROM {PAIRS}))
LEFT JOIN held USING (employee_id, year)
LEFT JOIN overtime USING (employee_id, year)
LEFT JOIN learning USING (employee_id, year)
GROUP BY employee_id
"""
