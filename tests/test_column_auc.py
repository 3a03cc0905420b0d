from __future__ import annotations

import numpy as np
import pytest

from talentloom.operators.column_auc import auc_by_column
from talentloom.runtime import create_local_df
from tests.support import pairwise_auc

SCHEMA = "group int, label int, scores array<double>"


def compute_aucs(df, **options) -> dict:
    auc_df = auc_by_column(
        df,
        lambda batch: batch["scores"].flatten().to_numpy().reshape(-1, 3),
        3,
        **options,
    )
    return {(row.group, row.column): row.auc for row in auc_df.collect()}


@pytest.mark.parametrize("rows_per_range", [40, 10_000])
def test_column_auc_matches_pairwise_auc(spark, many_tasks, rows_per_range):
    rng = np.random.default_rng(1)
    groups = rng.integers(-1, 2, 500)
    labels = rng.integers(0, 2, 500)
    scores = np.column_stack(
        [
            rng.normal(labels),
            rng.integers(0, 4, 500) + labels,
            rng.choice([0.0, -0.0], 500),
        ]
    )
    df = create_local_df(
        spark, zip(groups.tolist(), labels.tolist(), scores.tolist()), SCHEMA
    ).repartition(3)
    assert compute_aucs(df, rows_per_range=rows_per_range) == {
        (group, column): pairwise_auc(
            labels[groups == group], scores[groups == group, column]
        )
        for group in (-1, 0, 1)
        for column in range(3)
    }


def test_single_class_auc_is_null_and_invalid_rows_are_ignored(spark):
    df = create_local_df(
        spark,
        [(*row, [1.0, 2.0, 3.0]) for row in [(0, 1), (0, None), (0, 2), (None, 0)]],
        SCHEMA,
    )
    assert compute_aucs(df) == {(0, column): None for column in range(3)}
    assert compute_aucs(df.limit(0)) == {}
