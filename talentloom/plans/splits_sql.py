"""DuckDB reference query for the backtest folds. The random folds are tested against their invariants instead."""

from talentloom.plans.tables_sql import OVERTIME

TIME_FOLDS = f"""
SELECT fold, employee_id, work_month,
       CASE WHEN work_month = make_date(2021, 5 - fold, 1) THEN 'valid' ELSE 'train' END AS split, hours
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM {OVERTIME})
WHERE work_month <= make_date(2021, 5 - fold, 1)
"""
