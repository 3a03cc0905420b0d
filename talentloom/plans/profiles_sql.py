"""DuckDB reference queries for the profiling jobs."""

from talentloom.plans.profiles import LABEL_COLUMNS, NUMERIC_COLUMNS
from talentloom.plans.tables_sql import LESSONS, POSITIONS, number
from talentloom.sources.staff import SOURCE_COLUMNS


def histogram_sql(query: str, bins: int) -> str:
    """Build SQL for a histogram and kernel density estimate of column ``x`` in ``query``."""
    return f"""
    WITH present AS (SELECT x FROM ({query}) WHERE x IS NOT NULL),
    placed AS (
        SELECT least(coalesce(floor({bins} * (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0)), 0),
                     {bins - 1}) AS own_bin
        FROM present),
    slots AS (
        SELECT CAST(unnest(range({bins})) AS INT) AS bin, lo, width, bandwidth
        FROM (SELECT min(x) AS lo, (max(x) - min(x)) / {bins} AS width,
                     nullif(stddev_samp(x), 0) * count(*) ** (-1 / 5) AS bandwidth
              FROM present HAVING count(*) > 0))
    SELECT bin, lo + bin * width AS lower_edge, lo + (bin + 1) * width AS upper_edge,
           (SELECT count(*) FROM placed WHERE own_bin = bin) AS n_rows,
           (SELECT avg(exp(-(((x - lo - (bin + 0.5) * width) / bandwidth) ** 2) / 2)) FROM present)
               / (bandwidth * sqrt(2 * pi())) AS density
    FROM slots"""


SOURCE_SHAPES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows, {len(columns)} AS n_columns FROM {table}"
    for table, columns in SOURCE_COLUMNS.items()
)

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, {len(columns)} AS n_columns,
               '{data_type}' AS data_type, count(DISTINCT x) AS distinct_values, count(*) - count(x) AS missing,
               100 * missing / nullif(n_rows, 0) AS missing_pct
        FROM (SELECT {number(column) if data_type == "double" else column} AS x FROM {table})"""
    for table, columns in SOURCE_COLUMNS.items()
    for column, data_type in columns.items()
)

SUMMARY_STATS_SQL = """count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum"""

DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {SUMMARY_STATS_SQL}
        FROM (SELECT {number(f"CAST({column} AS DOUBLE)")} AS x FROM {table})"""
    for table, columns in NUMERIC_COLUMNS.items()
    for column in columns
)

LABEL_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS label, count(*) AS n_rows,
               row_number() OVER (ORDER BY count(*) DESC, {column}) AS place
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, columns in LABEL_COLUMNS.items()
    for column in columns
)

COURSE_TITLES_BY_CATEGORY = """
SELECT course_category, course_title, count(*) AS n_rows,
       row_number() OVER (PARTITION BY course_category ORDER BY count(*) DESC, course_title) AS place
FROM lesson_activity WHERE course_category IS NOT NULL AND course_title IS NOT NULL
GROUP BY course_category, course_title
"""

OVERTIME_ROWS_BY_MONTH = f"""
SELECT work_month, count(*) AS n_rows, count(DISTINCT employee_id) AS employees, count({number("hours")}) AS with_hours
FROM overtime_months GROUP BY work_month
"""

OVERTIME_HISTOGRAM = histogram_sql(
    f"SELECT {number('hours')} AS x FROM overtime_months", 30
)


def _cohort_lessons_sql(period_expr: str, period_col: str) -> str:
    return f"""
    WITH dated AS (SELECT employee_id, {period_expr} AS {period_col} FROM {LESSONS} WHERE started_at IS NOT NULL)
    SELECT {period_col}, all_lessons, coalesce(lessons, 0) AS cohort_lessons, coalesce(employees, 0) AS cohort_employees
    FROM (SELECT {period_col}, count(*) AS all_lessons FROM dated GROUP BY ALL)
    LEFT JOIN (SELECT {period_col}, count(*) AS lessons, count(DISTINCT employee_id) AS employees
               FROM dated JOIN train_pairs USING (employee_id) WHERE target = 1 GROUP BY ALL) USING ({period_col})"""


COHORT_LESSONS_BY_YEAR = _cohort_lessons_sql(
    "CAST(year(started_at) AS INT)", "calendar_year"
)
COHORT_LESSONS_BY_MONTH = _cohort_lessons_sql(
    "CAST(date_trunc('month', started_at) AS DATE)", "start_month"
)

EMPLOYEE_LESSONS_BY_YEAR = f"""
SELECT employee_id, CAST(year(started_at) AS INT) AS calendar_year, count(*) AS lessons, interested
FROM {LESSONS}
LEFT JOIN (SELECT employee_id, max(target) = 1 AS interested FROM train_pairs GROUP BY employee_id) USING (employee_id)
WHERE started_at IS NOT NULL GROUP BY ALL
"""

COHORT_POSITION_YEARS = f"""
SELECT short_year, count(DISTINCT employee_id) AS employees, count(target) AS positive_pairs,
       count(DISTINCT employee_id) FILTER (short_year = last_year) AS last_seen
FROM (SELECT *, max(short_year) OVER (PARTITION BY employee_id) AS last_year FROM {POSITIONS})
LEFT JOIN (SELECT * FROM train_pairs WHERE target = 1) USING (employee_id)
GROUP BY short_year
"""
