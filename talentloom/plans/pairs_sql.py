"""DuckDB reference queries for the pair and key jobs."""

from talentloom.plans.tables import LABEL_TABLES
from talentloom.plans.tables_sql import PAIRS

PAIR_SPINE = f"SELECT * FROM {PAIRS}"

CATEGORY_CODES = f"""
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INT) AS category_code
FROM (SELECT DISTINCT category FROM {PAIRS})
"""

_LABELS = " UNION ".join(
    f"SELECT '{attribute}' AS attribute, {attribute} AS label FROM {table}"
    for attribute, table in LABEL_TABLES.items()
)

LABEL_VOCABULARY = rf"""
SELECT attribute, label, CAST(row_number() OVER (PARTITION BY attribute ORDER BY label) - 1 AS INT) AS code, clean_name,
       clean_name || coalesce('_' || nullif(row_number() OVER (PARTITION BY lower(clean_name) ORDER BY label), 1), '')
           AS feature_name
FROM (SELECT *, regexp_replace(attribute || '_' || label, '[^\pL\pN_]', '_', 'g') AS clean_name
      FROM ({_LABELS}) WHERE label IS NOT NULL)
"""

KEY_VIOLATIONS = f"""
SELECT check_name, employee_id, sub_key, count(*) AS copies
FROM (SELECT 'pairs' AS check_name, employee_id, category AS sub_key FROM {PAIRS}
      UNION ALL SELECT 'career_survey', employee_id, '' FROM career_survey
      UNION ALL SELECT 'overtime_months', employee_id, CAST(work_month AS VARCHAR) FROM overtime_months
      UNION ALL SELECT 'position_history', employee_id, CAST(short_year AS VARCHAR) FROM position_history)
GROUP BY ALL HAVING count(*) > 1
"""

CLASS_BALANCE = """
SELECT scope, category, count(DISTINCT employee_id) AS employees, count(*) FILTER (target = 1) AS positives,
       count(*) FILTER (target = 0) AS negatives, negatives / nullif(positives, 0) AS ratio
FROM (SELECT 'category' AS scope, * FROM train_pairs
      UNION ALL SELECT 'all', * REPLACE ('all' AS category) FROM train_pairs)
GROUP BY scope, category
"""
