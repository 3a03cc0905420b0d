"""DuckDB reference queries for the digital training and HR program jobs."""

from talentloom.plans.tables_sql import (
    DIGITAL_TRAININGS,
    HR_PROGRAMS,
    date_key_sql,
    elapsed_days_sql,
)

DIGITAL_FEATURES = f"""
WITH trainings AS {DIGITAL_TRAININGS}
SELECT * FROM (
    SELECT employee_id, 'named' AS feature, count(training_name) AS n FROM trainings GROUP BY employee_id
    UNION ALL SELECT employee_id, 'distinct_names', count(DISTINCT training_name) FROM trainings GROUP BY employee_id
    UNION ALL SELECT employee_id, 'distinct_categories', count(DISTINCT training_category)
              FROM trainings GROUP BY employee_id
    UNION ALL SELECT employee_id, 'category:' || training_category, count(held_at) FROM trainings GROUP BY ALL
    UNION ALL SELECT employee_id, 'name:' || training_name, count(held_at) FROM trainings GROUP BY ALL)
WHERE feature IS NOT NULL
"""

HR_LABEL_COUNTS = f"""
SELECT employee_id, attribute, label, count(starts_at) AS n
FROM {HR_PROGRAMS} UNPIVOT (label FOR attribute IN (program_category, program_name))
GROUP BY ALL
"""

HR_INTERVAL_SUMMARY = f"""
SELECT employee_id, count(program_name) AS named, count(DISTINCT program_name) AS distinct_names,
       count(DISTINCT program_category) AS distinct_categories,
       CAST(sum(greatest(coalesce({elapsed_days_sql("starts_at", "ends_at")} + 1, 1), 1)) AS BIGINT) AS total_days,
       {date_key_sql("min(starts_at)")} AS first_day, {date_key_sql("max(ends_at)")} AS last_day,
       {elapsed_days_sql("min(starts_at)", "max(ends_at)")} AS active_days
FROM {HR_PROGRAMS} GROUP BY employee_id
"""
