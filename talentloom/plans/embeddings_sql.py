"""DuckDB reference query for the interaction matrix. The embeddings themselves are tested against NumPy."""

from talentloom.plans.tables_sql import LESSONS

COURSE_INTERACTIONS = f"""
SELECT employee_id, course_id, dense_rank() OVER (ORDER BY employee_id) - 1 AS employee_index,
       dense_rank() OVER (ORDER BY course_id) - 1 AS course_index,
       count(*) AS n_events, sum(coalesce(completion_pct, 0)) AS weight
FROM {LESSONS} WHERE course_id IS NOT NULL GROUP BY employee_id, course_id
"""
