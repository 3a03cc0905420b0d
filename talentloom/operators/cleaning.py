"""Table-wide cleaning of column names and missing values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentloom.functions.names import clean_name, deduplicate_names, quoted
from talentloom.functions.numbers import nan_to_null

VIOLATIONS_COL = "_findings"


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Sanitize and deduplicate the column names."""
    return df.toDF(*deduplicate_names([clean_name(name) for name in df.columns]))


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: nan_to_null(F.col(quoted(name))) for name in float_cols}
    )


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace-only strings are preserved."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.expr(f"nullif({quoted(name)}, '')") for name in string_cols}
    )


def with_violations(
    df: DataFrame, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Add a ``_findings`` array of the row's non-null values that fail a check, in their raw form before type casting.

    ``checks`` maps ``(column name, problem name)`` to a condition that is true for a violation.
    """
    violations = [
        F.when(
            F.col(quoted(column)).isNotNull() & condition,
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(problem).alias("problem"),
                F.col(quoted(column)).cast("string").alias("value"),
            ),
        )
        for (column, problem), condition in checks.items()
    ]
    violation_arrays = [
        F.array_repeat(violation, violation.isNotNull().cast("int"))
        for violation in violations
    ]
    return df.withColumn(VIOLATIONS_COL, F.concat(*violation_arrays))


def count_violations(df: DataFrame) -> DataFrame:
    """Count :func:`with_violations` entries as ``n_rows`` per ``column_name``, ``problem`` and ``value``."""
    violations_df = df.select(F.inline_outer(VIOLATIONS_COL)).dropna()
    return violations_df.groupBy(*violations_df.columns).agg(
        F.count("*").alias("n_rows")
    )
