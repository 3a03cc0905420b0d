"""Column expressions for string formatting and substring extraction."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_template(template: str, *values: Column) -> Column:
    """Substitute values into the template's ``{}`` placeholders in order. Nulls render as empty strings."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [value.cast("string"), F.lit(suffix)]
    return F.concat_ws("", *parts)


def distinct_substrings(text: Column, lengths: Iterable[int]) -> Column:
    """Extract the distinct substrings of the given lengths (in code points), using one regex scan per length."""
    substrings = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in lengths
    ]
    return F.array_distinct(F.concat(*substrings))


def char_ngrams(text: Column, max_length: int = 3) -> Column:
    """Extract all n-grams of 1 to ``max_length`` code points that contain no newline, keeping duplicates."""
    patterns = [rf"(?=([^\n]{{{length}}}))[^\n]" for length in range(1, max_length + 1)]
    return F.concat(
        *[F.regexp_extract_all(text, F.lit(pattern), 1) for pattern in patterns]
    )
