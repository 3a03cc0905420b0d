"""DuckDB reference query for the basic model's input feature vectors."""

from talentloom.plans import career_sql, overtime_sql, pairs_sql
from talentloom.plans.tables_sql import PAIRS
from talentloom.sources.staff import QUESTIONS

MODEL_INPUT_VECTORS = f"""
SELECT employee_id, category, target,
       CAST([category_code, hours_count, hours_max, hours_mean, hours_median, hours_min, hours_std,
             negative, positive, positive_share, {", ".join(QUESTIONS)}] AS DOUBLE[]) AS features
FROM {PAIRS}
LEFT JOIN ({pairs_sql.CATEGORY_CODES}) USING (category)
LEFT JOIN ({career_sql.SURVEY_FEATURES}) USING (employee_id)
LEFT JOIN ({overtime_sql.OVERTIME_SUMMARY}) USING (employee_id)
"""
