"""Streaming tables derived from the lesson and HR logs.

Rows can arrive months late and none may be dropped, so there is no watermark. State is about one small entry
per output row, and each batch is pre-aggregated or salted before the shuffle to avoid skew from hot keys.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentloom.functions.times import (
    calendar_month,
    elapsed_days,
    first_date,
    fiscal_year,
)
from talentloom.operators.aggregates import value_stats
from talentloom.plans.documents import FISCAL_YEARS
from talentloom.plans.tables import cast_source
from talentloom.sources.staff import EMPLOYEE, get_declared_schema
from talentloom.sources.store import TableStore
from talentloom.streaming.tables import (
    FileStreamSource,
    StreamingTable,
    UpsertSink,
    append_batch,
    stored_or_empty,
)

_SHARES_OF_A_ROW = 256


def _read_lesson_stream(store: TableStore, source: FileStreamSource) -> DataFrame:
    return cast_source(
        "lesson_activity",
        source.read(store.spark, get_declared_schema("lesson_activity")),
    )


def _lesson_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("lessons"),
        F.count_if(F.col("completed") == 1).alias("done"),
    ]


def _start_upsert_stream(
    df: DataFrame,
    store: TableStore,
    name: str,
    keys: list[str],
    source: FileStreamSource,
) -> StreamingTable:
    sink = UpsertSink(store, name, keys, df.schema)
    return StreamingTable(
        source.start(
            df.writeStream.outputMode("update").foreachBatch(sink), store, name
        ),
        sink.read,
    )


def start_lesson_features_stream(
    store: TableStore, source: FileStreamSource
) -> StreamingTable:
    """Upsert each employee's lesson counts, completion and quiz statistics, and time span into ``lesson_totals``."""
    first_start = F.min("started_at")
    last_start = F.max("started_at")
    totals_df = (
        _read_lesson_stream(store, source)
        .groupBy(EMPLOYEE)
        .agg(
            *_lesson_count_aggregates(),
            *value_stats("completion_pct", "completion", ["mean", "std"]),
            *value_stats("quiz_score", "quiz", ["mean"]),
            first_start.alias("first_start"),
            last_start.alias("last_start"),
            elapsed_days(first_start, last_start).alias("span_days"),
        )
    )
    return _start_upsert_stream(totals_df, store, "lesson_totals", [EMPLOYEE], source)


def start_monthly_lessons_stream(
    store: TableStore, source: FileStreamSource
) -> StreamingTable:
    """Upsert lesson counts per month and course category into ``monthly_lessons``.

    Lessons without a start date are excluded, and a null category becomes ''.
    """
    keys = {
        "start_month": calendar_month(F.col("started_at")),
        "course_category": F.coalesce("course_category", F.lit("")),
    }
    lessons_df = (
        _read_lesson_stream(store, source)
        .withColumns(keys)
        .filter("start_month IS NOT NULL")
    )
    return _start_upsert_stream(
        lessons_df.groupBy(*keys).agg(*_lesson_count_aggregates()),
        store,
        "monthly_lessons",
        list(keys),
        source,
    )


def start_hr_programs_stream(
    store: TableStore, source: FileStreamSource
) -> StreamingTable:
    """Append deduplicated HR rows to ``hr_records``, each with its first date and fiscal year."""
    name = "hr_records"
    records_df = source.read(store.spark, get_declared_schema("hr_programs"))
    # Salt by input split and deduplicate in two stages, so that no single task receives every duplicate of a row.
    salt = F.pmod(
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start"),
        F.lit(_SHARES_OF_A_ROW),
    )
    deduplicated_df = (
        records_df.withColumn("share", salt)
        .dropDuplicates()
        .drop("share")
        .dropDuplicates()
    )
    enriched_df = deduplicated_df.withColumn("first_date", first_date(F.col("held_on")))
    enriched_df = enriched_df.withColumn(
        "fiscal_year", fiscal_year(F.col("first_date"), FISCAL_YEARS["hr"])
    )
    writer = enriched_df.writeStream.foreachBatch(partial(append_batch, store, name))
    return StreamingTable(
        source.start(writer, store, name),
        partial(stored_or_empty, store, name, enriched_df.schema),
    )
