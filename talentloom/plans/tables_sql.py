"""The typed source tables as DuckDB subqueries, shared by the other ``*_sql`` modules."""


def _parse_timestamp_sql(expr: str, template: str, time_format: str) -> str:
    pattern = template.replace("Y", "[0-9]{4}").replace("n", "[0-9]{1,2}")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '{time_format}') END"


def slashed_timestamp_sql(expr: str) -> str:
    """Return SQL that parses ``year/month/day hour:minute``, yielding null for invalid input."""
    return _parse_timestamp_sql(expr, "Y/n/n n:n", "%Y/%m/%d %H:%M")


def dashed_timestamp_sql(expr: str) -> str:
    """Return SQL that parses ``year-month-day hour:minute:second``, yielding null for invalid input."""
    return _parse_timestamp_sql(expr, "Y-n-n n:n:n", "%Y-%m-%d %H:%M:%S")


def _parse_date_sql(expr: str) -> str:
    return _parse_timestamp_sql(expr, "Y/n/n", "%Y/%m/%d")


def held_on_boundary_sql(part_index: int) -> str:
    """Return SQL that parses the start (``part_index`` 1) or end (-1) of the ``held_on`` date range."""
    return f"""CASE
        WHEN contains(held_on, '-') AND contains(held_on, '/') THEN {_parse_date_sql(f"split_part(held_on, '-', {part_index})")}
        WHEN contains(held_on, '-') THEN {dashed_timestamp_sql("held_on")}
        ELSE {_parse_date_sql(f"split_part(held_on, ',', {part_index})")} END"""


def number(column: str) -> str:
    """Return SQL that replaces NaN with null in a floating-point column."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def survey_answer_sql(column: str) -> str:
    """Return SQL that extracts a survey answer's leading digit, ASCII or full-width."""
    digit = f"translate(left({column}, 1), '０１２３４５６７８９', '0123456789')"
    return f"CASE WHEN regexp_full_match({digit}, '[0-9]') THEN TRY_CAST({digit} AS INT) END"


def fiscal_year_sql(timestamp: str) -> str:
    """Return SQL for the fiscal year (April to March) of a timestamp."""
    return f"CAST(year({timestamp}) - CASE WHEN month({timestamp}) < 4 THEN 1 ELSE 0 END AS INT)"


def date_key_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to an integer yyyymmdd date key."""
    return f"CAST(strftime({timestamp}, '%Y%m%d') AS INT)"


def elapsed_days_sql(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods between two timestamps, rounded down."""
    return f"CAST(floor((epoch({end}) - epoch({start})) / 86400) AS INT)"


FIRST_DATE = _parse_date_sql(
    "replace(regexp_extract(held_on, '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}'), '-', '/')"
)

PAIRS = """(
    SELECT employee_id, category, 'train' AS split, target, CAST(NULL AS BIGINT) AS row_no FROM train_pairs
    UNION ALL SELECT employee_id, category, 'test', NULL, row_no FROM test_pairs)"""

LESSONS = f"""(
    SELECT * REPLACE (
        {slashed_timestamp_sql("started_at")} AS started_at, {slashed_timestamp_sql("ended_at")} AS ended_at,
        {number("completion_pct")} AS completion_pct, {number("quiz_score")} AS quiz_score,
        CAST(completed AS INT) AS completed)
    FROM lesson_activity)"""

DIGITAL_TRAININGS = f"(SELECT * REPLACE ({dashed_timestamp_sql('held_at')} AS held_at) FROM digital_trainings)"

HR_PROGRAMS = f"""(
    SELECT *, CASE WHEN starts_at IS NOT NULL
                   THEN coalesce({held_on_boundary_sql(-1)}, starts_at + INTERVAL 10 DAY) END AS ends_at
    FROM (SELECT *, {held_on_boundary_sql(1)} AS starts_at FROM hr_programs))"""

OVERTIME = f"""(
    SELECT *, CAST(dense_rank() OVER (ORDER BY work_month DESC) - 1 AS INT) AS age
    FROM (SELECT DISTINCT employee_id, work_month, {number("hours")} AS hours FROM overtime_months))"""

POSITIONS = "(SELECT DISTINCT * FROM position_history)"
