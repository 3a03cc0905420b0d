"""DuckDB reference query for the model table overview."""

from talentloom.plans import (
    affinity_sql,
    career_sql,
    lessons_sql,
    overtime_sql,
    pairs_sql,
)
from talentloom.plans.tables_sql import PAIRS

# For each source table, the number of employee-level blocks that have a row for every employee in that table.
_BLOCKS_PER_TABLE = {
    "career_survey": 1,
    "lesson_activity": 3,
    "digital_trainings": 3,
    "hr_programs": 3,
    "overtime_months": 2,
    "position_history": 1,
}
_EMPLOYEE_BLOCK_COUNT_SQL = " + ".join(
    f"{n_blocks} * CAST(employee_id IN (SELECT employee_id FROM {table}) AS INT)"
    for table, n_blocks in _BLOCKS_PER_TABLE.items()
)

ASSEMBLE_MODEL_TABLE = f"""
SELECT employee_id, category, target, category_code, positive, completion_count, rises, digital_named, hours_median,
       mean_12, titles.sim_mean AS title_sim_mean, digital.name_sim_max AS digital_name_sim_max,
       hr.name_sim_max AS hr_name_sim_max, CAST(rises IS NOT NULL AS INT) + {_EMPLOYEE_BLOCK_COUNT_SQL} AS employee_blocks
FROM {PAIRS}
LEFT JOIN ({pairs_sql.CATEGORY_CODES}) USING (category)
LEFT JOIN ({career_sql.SURVEY_FEATURES}) USING (employee_id)
LEFT JOIN ({lessons_sql.LESSON_FEATURES}) USING (employee_id)
LEFT JOIN ({lessons_sql.LESSON_YEAR_GROWTH}) USING (employee_id)
LEFT JOIN (SELECT employee_id, count(training_name) AS digital_named
           FROM digital_trainings GROUP BY ALL) USING (employee_id)
LEFT JOIN ({overtime_sql.OVERTIME_SUMMARY}) USING (employee_id)
LEFT JOIN ({overtime_sql.OVERTIME_SERIES_FEATURES}) USING (employee_id)
LEFT JOIN ({affinity_sql.LESSON_TITLE_AFFINITY}) AS titles USING (employee_id, category)
LEFT JOIN ({affinity_sql.DIGITAL_AFFINITY}) AS digital USING (employee_id, category)
LEFT JOIN ({affinity_sql.HR_AFFINITY}) AS hr USING (employee_id, category)
"""
