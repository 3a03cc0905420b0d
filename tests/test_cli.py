from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from talentloom import cli
from tests.support import read_table_records


def test_passes_options_to_job(spark, sample_dir, tmp_path):
    cli.main(
        [
            "top_overtime_employees",
            "--data-dir",
            sample_dir,
            "--k",
            "2",
            "--save-as",
            str(tmp_path / "top"),
        ]
    )
    assert sorted(pq.read_table(tmp_path / "top")["place"].to_pylist()) == [1, 2]


def test_streaming_catch_up_processes_pending_files(spark, sample_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(
        f"{sample_dir}/lesson_activity.parquet", tmp_path / "inbox" / "first.parquet"
    )
    cli.main(
        [
            "catch_up_lesson_features",
            "--inbox",
            str(tmp_path / "inbox"),
            "--output-dir",
            str(tmp_path / "out"),
        ]
    )
    lesson_totals = pq.read_table(tmp_path / "out" / "lesson_totals")
    assert sum(lesson_totals["lessons"].to_pylist()) == len(
        read_table_records(sample_dir, "lesson_activity")
    )
