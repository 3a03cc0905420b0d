"""Scheduler entry points for the streaming tables. Each job processes the available files and then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentloom.plans.stored_runs import KNOWN_BLOCKS
from talentloom.sources.store import TableStore
from talentloom.streaming.logs import (
    start_hr_programs_stream,
    start_lesson_features_stream,
    start_monthly_lessons_stream,
)
from talentloom.streaming.scoring import start_scoring_stream
from talentloom.streaming.tables import FileStreamSource


def catch_up_lesson_features(
    spark: SparkSession, inbox: str, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Update the stored per-employee lesson statistics from the new lesson files in ``inbox``."""
    return start_lesson_features_stream(
        TableStore(spark, output_dir), FileStreamSource(inbox, file_format)
    ).wait()


def update_monthly_lessons(
    spark: SparkSession, inbox: str, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Update the stored monthly lesson counts from the new lesson files in ``inbox``."""
    return start_monthly_lessons_stream(
        TableStore(spark, output_dir), FileStreamSource(inbox, file_format)
    ).wait()


def update_hr_programs(
    spark: SparkSession, inbox: str, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Append new, deduplicated rows from the HR files in ``inbox`` to the stored HR records."""
    return start_hr_programs_stream(
        TableStore(spark, output_dir), FileStreamSource(inbox, file_format)
    ).wait()


def score_new_requests(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    run_name: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Score the new requests in ``inbox`` using a run and the feature blocks stored in ``output_dir``."""
    store = TableStore(spark, output_dir)
    return start_scoring_stream(
        store, run_name, KNOWN_BLOCKS, FileStreamSource(inbox, file_format)
    ).wait()
