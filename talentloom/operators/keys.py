"""Validation of required columns and key uniqueness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


class DuplicateKeyError(ValueError):
    """Raised when a table that must have one row per key contains duplicate keys."""


def require_columns(df: DataFrame, columns: Sequence[str], table_name: str) -> None:
    """Raise :class:`MissingColumnError`, naming the table and the missing columns, if ``df`` lacks any ``columns``."""
    existing_cols = set(df.columns)
    if missing_cols := [column for column in columns if column not in existing_cols]:
        raise MissingColumnError(
            f"{table_name} lacks the column(s) {', '.join(missing_cols)}."
        )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], table_name: str = "The table"
) -> DataFrame:
    """Return the keys that occur in more than one row, with their row count as ``copies``."""
    require_columns(df, keys, table_name)
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).filter("copies > 1")


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise :class:`DuplicateKeyError` with an example key if any key is duplicated."""
    if duplicates := find_duplicate_keys(df, keys, table_name).take(1):
        raise DuplicateKeyError(
            f"{table_name} repeats a key, for example {duplicates[0].asDict()}."
        )
