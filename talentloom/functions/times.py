"""Strict timestamp parsing and date arithmetic, independent of the session time zone.

A string parses only if it fully matches the expected format and represents a valid timestamp. Anything else
returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = "(?!0000)[0-9]{4}"
_FIELD = "[0-9]{1,2}"
_SLASHED_DATE = f"{_YEAR}/{_FIELD}/{_FIELD}"
_SECONDS_PER_DAY = 86_400


def _parse_if_matches(text: Column, pattern: str) -> Column:
    timestamp = F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")
    return F.when(text.rlike(rf"\A{pattern}\z"), timestamp)


def parse_slashed_date(text: Column) -> Column:
    """Parse a date like ``2023/4/5`` into a timestamp at midnight."""
    return _parse_if_matches(text, _SLASHED_DATE)


def parse_slashed_time(text: Column) -> Column:
    """Read ``2023/4/5 9:03``."""
    return _parse_if_matches(text, f"{_SLASHED_DATE} {_FIELD}:{_FIELD}")


def parse_dashed_time(text: Column) -> Column:
    """Read ``2023-04-05 09:03:00``."""
    return _parse_if_matches(
        text, f"{_YEAR}-{_FIELD}-{_FIELD} {_FIELD}:{_FIELD}:{_FIELD}"
    )


def _parse_range_bound(text: Column, part_index: int) -> Column:
    return (
        F.when(
            ~text.contains("-"),
            parse_slashed_date(F.substring_index(text, ",", part_index)),
        )
        .when(
            text.contains("/"),
            parse_slashed_date(F.substring_index(text, "-", part_index)),
        )
        .otherwise(parse_dashed_time(text))
    )


def range_start(text: Column) -> Column:
    """Parse the start of a dashed timestamp, a date, a ``date-date`` range or a ``date,date,...`` list."""
    return _parse_range_bound(text, 1)


def parse_range_end(text: Column) -> Column:
    """Parse the end of a range in any format accepted by :func:`range_start`, or return null if it is invalid."""
    return _parse_range_bound(text, -1)


def parse_date_range(text: Column, default_days: int = 10) -> tuple[Column, Column]:
    """Parse the start and end of a range. An invalid end falls back to the start plus ``default_days``."""
    start = range_start(text)
    default_end = start + F.make_dt_interval(F.lit(default_days))
    return start, F.when(
        start.isNotNull(), F.coalesce(parse_range_end(text), default_end)
    )


def first_date(text: Column) -> Column:
    """Extract the first date from free text, or return null if there is none or it is invalid."""
    date_str = F.regexp_extract(text, f"[0-9]{{4}}[-/]{_FIELD}[-/]{_FIELD}", 0)
    return parse_slashed_date(F.replace(date_str, F.lit("-"), F.lit("/"))).cast("date")


def fiscal_year(
    time: Column, years: range | None = None, first_month: int = 4
) -> Column:
    """Return the fiscal year, labeled by the calendar year it starts in, or null if it is outside ``years``."""
    year = F.year(F.add_months(time.cast("date"), 1 - first_month))
    return year if years is None else F.when(year.isin(*years), year)


def calendar_year(time: Column) -> Column:
    """Return the calendar year of a date or timestamp."""
    return F.year(time.cast("date"))


def calendar_month(time: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def to_date_key(time: Column) -> Column:
    """Convert a date or timestamp to an integer date key (yyyymmdd)."""
    date = time.cast("date")
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``, rounding down: 23:00 to 01:00 the next day is 0."""
    return F.floor((end - start).cast("long") / _SECONDS_PER_DAY).cast("int")
