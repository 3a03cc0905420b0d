"""DuckDB reference queries for the overtime jobs."""

from talentloom.plans.career_sql import LATEST_POSITION
from talentloom.plans.tables_sql import OVERTIME

OVERTIME_SUMMARY = f"""
SELECT employee_id, avg(hours) AS hours_mean, median(hours) AS hours_median, max(hours) AS hours_max,
       min(hours) AS hours_min, stddev_samp(hours) AS hours_std, count(hours) AS hours_count
FROM {OVERTIME} GROUP BY employee_id
"""

OVERTIME_MONTH_GRID = f"""
WITH months AS {OVERTIME},
grid AS (
    SELECT employee_id,
           unnest((SELECT list(DISTINCT {{'work_month': work_month, 'age': age}}) FROM months), recursive := true)
    FROM (SELECT DISTINCT employee_id FROM months))
SELECT employee_id, work_month, grid.age, months.age IS NOT NULL AS reported, hours
FROM grid LEFT JOIN months USING (employee_id, work_month)
"""

OVERTIME_LAG_SNAPSHOT = f"""
SELECT employee_id, {", ".join(f"max(hours) FILTER (age = {i}) AS lag_{i}" for i in range(36))}
FROM {OVERTIME} GROUP BY employee_id
"""


def _window_features_sql(w: int) -> str:
    window_filter = f"FILTER (age < {w} AND hours IS NOT NULL)"
    latest_hours = "max(hours) FILTER (age = 0)"
    return f"""
        avg(hours) {window_filter} AS mean_{w}, stddev_samp(hours) {window_filter} AS std_{w},
        max(hours) {window_filter} AS max_{w}, min(hours) {window_filter} AS min_{w}, max_{w} - min_{w} AS range_{w},
        CAST({w} - count(*) {window_filter} AS INT) AS missing_{w},
        {latest_hours} - mean_{w} AS diff_mean_{w}, diff_mean_{w} / (std_{w} + 1e-6) AS zscore_{w},
        {latest_hours} - max(hours) FILTER (age = {w - 1}) AS change_{w},
        CASE WHEN count(*) {window_filter} = 1 THEN 0 ELSE regr_slope(hours, age) {window_filter} END AS slope_{w},
        CASE WHEN {latest_hours} / (mean_{w} + 1e-6) > 1.3 THEN 1 ELSE 0 END AS over_{w},
        CASE WHEN {latest_hours} / (mean_{w} + 1e-6) < 0.7 THEN 1 ELSE 0 END AS under_{w},
        sum(hours * 2 ** age) {window_filter} / sum(2 ** age) {window_filter} AS ewm_{w}"""


OVERTIME_SERIES_FEATURES = f"""
SELECT employee_id, {", ".join(map(_window_features_sql, (3, 6, 12, 24, 36)))},
       mean_3 - mean_36 AS cross_3_36, mean_6 - mean_36 AS cross_6_36,
       CAST(count(*) FILTER (age BETWEEN 1 AND 34 AND abs(step) > 20) AS INT) AS spikes,
       CAST(coalesce(sign(sum(sign(step)) FILTER (age < 5)), 0) AS INT) AS direction_6
FROM (SELECT *, hours - lead(hours) OVER (PARTITION BY employee_id ORDER BY age) AS step FROM ({OVERTIME_MONTH_GRID}))
GROUP BY employee_id
"""

OVERTIME_YEAR_BANDS = f"""
SELECT employee_id, CAST(year(work_month) AS INT) AS calendar_year, count(*) AS n_months,
       CAST(round_even(avg(hours) / 5, 0) * 5 AS BIGINT) AS mean_band,
       CAST(round_even(max(hours) / 5, 0) * 5 AS BIGINT) AS max_band,
       CAST(round_even(min(hours) / 5, 0) * 5 AS BIGINT) AS min_band
FROM {OVERTIME} WHERE hours IS NOT NULL GROUP BY ALL
"""

OVERTIME_FLAGS_BY_JOB_TITLE = f"""
SELECT coalesce(position.job_title, '') AS job_title, count(*) AS employees, count(newest) AS reporting,
       count(*) FILTER (ratio > 1.3) AS n_over, count(*) FILTER (ratio < 0.7) AS n_under, avg(newest) AS mean_hours
FROM (SELECT employee_id, max(hours) FILTER (age = 0) AS newest, newest / (avg(hours) FILTER (age < 12) + 1e-6) AS ratio
      FROM {OVERTIME} GROUP BY employee_id)
LEFT JOIN ({LATEST_POSITION}) AS position USING (employee_id)
GROUP BY ALL
"""

OVERTIME_COVERAGE = f"""
SELECT n_months, count(*) AS employees
FROM (SELECT count(hours) AS n_months FROM {OVERTIME} GROUP BY employee_id) GROUP BY n_months
"""

TOP_OVERTIME_EMPLOYEES = f"""
SELECT CAST(row_number() OVER (ORDER BY avg(hours) DESC, employee_id) AS INT) AS place, employee_id,
       avg(hours) AS mean_hours, count(*) AS n_months
FROM {OVERTIME} WHERE hours IS NOT NULL GROUP BY employee_id QUALIFY place <= 5
"""
