"""Tests that streaming tables match batch results regardless of file arrival order, crashes or restarts."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from talentloom.plans.tables_sql import LESSONS
from talentloom.runtime import create_local_df
from talentloom.streaming import jobs, logs
from talentloom.streaming.tables import FileStreamSource, UpsertSink
from tests.support import assert_matches_sql, collect_records, read_table_records


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_input_files(
    source_dir: str, table_name: str, input_dir: Path, *shard_ids: int
) -> FileStreamSource:
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    for shard_id in shard_ids:
        pq.write_table(
            table.take(list(range(shard_id, table.num_rows, 3))),
            input_dir / f"{shard_id}.parquet",
        )
    return FileStreamSource(str(input_dir), files_per_batch=1)


def fail_once_after(monkeypatch, target, attr_name: str):
    """Patch a sink to raise once after writing, so the batch is replayed on restart."""
    original_write = getattr(target, attr_name)

    def write_then_fail(*args):
        original_write(*args)
        monkeypatch.undo()
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(target, attr_name, write_then_fail)


def test_lesson_aggregates_do_not_double_count_after_crash(
    odd_dir, store, inbox, monkeypatch
):
    logs.start_lesson_features_stream(
        store, write_input_files(odd_dir, "lesson_activity", inbox, 2)
    ).wait()
    source = write_input_files(odd_dir, "lesson_activity", inbox, 0, 1)
    fail_once_after(monkeypatch, UpsertSink, "__call__")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        logs.start_lesson_features_stream(store, source).wait()
    result_df = logs.start_lesson_features_stream(store, source).wait()
    expected_sql = f"""
        SELECT employee_id, count(*) AS lessons, stddev_samp(completion_pct) AS completion_std,
               min(started_at) AS first_start, max(started_at) AS last_start
        FROM {LESSONS} GROUP BY ALL"""
    assert_matches_sql(
        result_df.select(
            "employee_id", "lessons", "completion_std", "first_start", "last_start"
        ),
        expected_sql,
        odd_dir,
    )


def test_late_data_updates_monthly_aggregates(odd_dir, store, inbox):
    assert jobs.update_monthly_lessons(store.spark, str(inbox), store.folder).isEmpty()
    logs.start_monthly_lessons_stream(
        store, write_input_files(odd_dir, "lesson_activity", inbox, 1, 2)
    ).wait()
    result_df = logs.start_monthly_lessons_stream(
        store, write_input_files(odd_dir, "lesson_activity", inbox, 0)
    ).wait()
    expected_sql = f"""
        SELECT CAST(date_trunc('month', started_at) AS DATE) AS start_month,
               coalesce(course_category, '') AS course_category,
               count(*) AS lessons, count(*) FILTER (completed = 1) AS done
        FROM {LESSONS} WHERE started_at IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(result_df, expected_sql, odd_dir)


def test_hr_rows_are_deduplicated_across_batches_and_crashes(
    odd_dir, store, inbox, monkeypatch
):
    logs.start_hr_programs_stream(
        store, write_input_files(odd_dir, "hr_programs", inbox, 0)
    ).wait()
    source = write_input_files(odd_dir, "hr_programs", inbox, 1, 2)
    fail_once_after(monkeypatch, logs, "append_batch")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        logs.start_hr_programs_stream(store, source).wait()
    stored_rows = collect_records(logs.start_hr_programs_stream(store, source).wait())
    distinct_rows = {
        tuple(row.values()) for row in read_table_records(odd_dir, "hr_programs")
    }
    assert Counter(tuple(row.values())[:4] for row in stored_rows) == Counter(
        distinct_rows
    )


def test_stream_reads_csv_input(store, inbox):
    (inbox / "a.csv").write_text(
        "employee_id,program_category,program_name,held_on\n"
        + 'a,,"x\ny",2023/3/31\n' * 2
    )
    (row,) = (
        logs.start_hr_programs_stream(store, FileStreamSource(str(inbox), "csv"))
        .wait()
        .collect()
    )
    assert (row.program_name, row.fiscal_year) == ("x\ny", 2022)


def test_upsert_writes_only_changes_and_recovers_from_interrupted_compaction(
    spark, store
):
    def make_df(*rows):
        return create_local_df(spark, rows, "id int, value int")

    sink = UpsertSink(store, "table", ["id"], make_df().schema, compact_every=2)
    sink(make_df(*((key, 0) for key in range(50))), 0)
    for batch_id in range(1, 6):
        slot_dir = Path(store.path("table"), f"slot={batch_id % 4}")
        # Simulate a truncated Parquet file left behind by a killed writer.
        slot_dir.mkdir(exist_ok=True)
        (slot_dir / "part-torn.parquet").write_bytes(b"PAR1")
        assert sink.read().count() == 50
        sink(make_df((batch_id % 3, 100 - batch_id)), batch_id)
        assert pq.read_table(slot_dir).num_rows == (1 if batch_id % 2 else 50)
    assert dict(sink.read().collect()) == dict.fromkeys(range(50), 0) | {
        0: 97,
        1: 96,
        2: 95,
    }
