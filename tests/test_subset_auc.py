"""Tests for AUC over overlapping subsets, checked against a brute-force pairwise implementation."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import SparkRuntimeException

from talentloom.operators.subset_auc import auc_by_subset
from talentloom.runtime import create_local_df, settings
from tests.support import pairwise_auc

SCHEMA = "model int, prediction double, target int, samples array<int>"


def compute_subset_aucs(spark, rows: list[tuple], n_subsets: int) -> dict:
    auc_df = auc_by_subset(
        create_local_df(spark, rows, SCHEMA),
        "prediction",
        "target",
        "model",
        "samples",
        n_subsets,
    )
    return {
        (row.model, row.subset): (row.positives, row.negatives, row.auc)
        for row in auc_df.collect()
    }


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_ties_across_batches_and_partitions_get_half_credit(
    spark, many_tasks, batch_rows
):
    rng = random.Random(3)
    rows = []
    for _ in range(1500):
        score = rng.choice(
            [
                0.5,
                0.5,
                rng.random(),
                round(rng.random(), 1),
                rng.choice([-0.0, math.inf, -math.inf]),
            ]
        )
        samples = rng.choices(range(4), k=rng.randrange(5))
        rows.append(
            (
                rng.choice([-1, 7, 7, 7]),
                score,
                int(rng.random() < 0.3 + 0.4 * (score > 0.6)),
                samples,
            )
        )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        results = compute_subset_aucs(spark, rows, 4)
    assert len(results) == 8
    for (model, subset), result in results.items():
        subset_rows = [
            row for row in rows if row[0] == model for _ in range(row[3].count(subset))
        ]
        _, scores, labels, _ = zip(*subset_rows, strict=True)
        assert result == pytest.approx(
            (labels.count(1), labels.count(0), pairwise_auc(labels, scores)), abs=1e-12
        )


def test_invalid_rows_are_ignored_and_single_class_auc_is_null(spark):
    valid = [(1, 0.2, 0, [0, 1]), (1, 0.9, 0, [0]), (1, 0.9, 1, [0])]
    invalid = [
        (None, 0.1, 1, [0]),
        (1, None, 1, [0]),
        (1, math.nan, 1, [0]),
        (1, 0.1, 2, [0]),
        (1, 0.1, 1, None),
    ]
    assert compute_subset_aucs(spark, valid + invalid, 3) == {
        (1, 0): (1, 2, 0.75),
        (1, 1): (0, 1, None),
        (1, 2): (0, 0, None),
    }
    assert compute_subset_aucs(spark, [], 3) == {}


def test_out_of_range_subset_raises(spark):
    with pytest.raises(SparkRuntimeException, match="from 0 to 2"):
        compute_subset_aucs(spark, [(1, 0.2, 0, [3])], 3)
