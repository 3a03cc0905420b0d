"""Run the corpus jobs on the sample tables with their production settings."""

from __future__ import annotations

import pytest

from talentloom.llm import queries
from tests.support import read_table_records


@pytest.mark.parametrize(
    "job",
    [
        queries.passage_dedup,
        queries.license_scan,
        queries.source_mix,
        queries.quality_rules,
        queries.token_round_trip,
        queries.weak_label_quality,
        queries.fuzzy_line_dedup,
    ],
)
def test_job_returns_one_row_per_document(spark, sample_dir, job):
    expected = sorted(
        row["doc_id"] for row in read_table_records(sample_dir, "documents")
    )
    assert sorted(job(spark, sample_dir).toArrow()["doc_id"].to_pylist()) == expected
