"""Shared test helpers: Spark session setup, result comparisons and brute-force reference implementations."""

from __future__ import annotations

import csv
import math
import os
import tempfile
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def get_sample_dir(scale: str) -> str:
    """Return the directory of the sample tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def start_session() -> SparkSession:
    """Start a local session in a time zone with daylight saving, to expose time-zone-dependent results."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="talentloom-tests-"))
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .getOrCreate()
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a source table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_records(output_dir: Path | str) -> list[dict]:
    """Read the records of a CSV output directory without Spark, in file name order."""
    rows = []
    for path in sorted(Path(output_dir).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def run_sql(sql: str, data_dir: str):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _row_sort_key(row: dict) -> list[str]:
    return [
        repr(value)
        for value in sorted(
            row.values(), key=lambda value: isinstance(value, (float, list))
        )
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    for left, right in zip(actual.schema, expected.schema, strict=True):
        assert getattr(left.type, "value_type", left.type) == getattr(
            right.type, "value_type", right.type
        ), left.name
    assert actual.num_rows == expected.num_rows
    for left, right in zip(
        *(sorted(table.to_pylist(), key=_row_sort_key) for table in (actual, expected)),
        strict=True,
    ):
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not mismatches, f"{mismatches} in {left}"


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    concordance = (positives > negatives) + (positives == negatives) / 2
    concordance[np.isnan(positives) | np.isnan(negatives)] = np.nan
    return float(concordance.mean()) if concordance.size else None


def labelled_auc(rows: Sequence[dict], score_col: str = "prediction") -> float | None:
    """Compute AUC over the rows with a non-null target."""
    labelled = [row for row in rows if row["target"] is not None]
    return pairwise_auc(
        [row["target"] for row in labelled], [row[score_col] for row in labelled]
    )


def gram_counts(text: str) -> Counter:
    """Count the character n-grams of length 1 to 3 that contain no line feed."""
    return Counter(
        line[i : i + n]
        for line in text.split("\n")
        for n in (1, 2, 3)
        for i in range(len(line) - n + 1)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
