from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentloom.llm import queries, queries_sql
from talentloom.llm.hard_negatives import (
    ColumnBlock,
    MiningConfig,
    ScoreWindow,
    mine_hard_negatives,
)
from tests.llm.corpora import make_partitioned_df
from tests.support import assert_matches_sql

SCHEMA = "vec_id long, embedding array<float>, label int"
COLUMNS = [
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
]


def brute_force_triplets(rows, is_anchor, config=MiningConfig()):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            quantized = [
                math.floor(config.scale * float(np.float32(x))) for x in vector
            ]
            valid_rows[vec_id] = min(
                valid_rows.get(vec_id, (label, quantized)), (label, quantized)
            )
    triplets = []
    for anchor in filter(is_anchor, valid_rows):
        anchor_label, anchor_vector = valid_rows[anchor]
        scores = {
            other: sum(a * b for a, b in zip(anchor_vector, vector))
            for other, (_, vector) in valid_rows.items()
        }
        ranked = sorted(
            valid_rows.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [
            other for other in ranked if valid_rows[other][0] == anchor_label
        ][: config.positives]:
            low, high = (
                config.low_percent * scores[positive],
                config.high_percent * scores[positive],
            )
            candidates = [
                other
                for other in ranked
                if valid_rows[other][0] != anchor_label
                and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(candidates[: config.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def run_mining(spark, rows, anchor_stride, config=MiningConfig()):
    result_df = mine_hard_negatives(
        make_partitioned_df(spark, rows, SCHEMA),
        F.col("vec_id") % anchor_stride == 0,
        config,
    )
    assert result_df.columns == COLUMNS
    return sorted(map(tuple, result_df.collect()))


def make_synthetic_rows(count=600, dimensions=20):
    """Generate random vectors, a third of them identical, followed by edge-case rows."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (count, dimensions))
    vectors[::3] = vectors[0]
    rows = [
        (vec_id - 50, vector.tolist(), int(rng.integers(4)))
        for vec_id, vector in enumerate(vectors)
    ]
    base_vector = vectors[1].tolist()
    edge_cases = [
        None,
        [None, *base_vector[1:]],
        [math.nan, *base_vector[1:]],
        [-math.inf, *base_vector[1:]],
        [],
        base_vector[:3],
        base_vector * 2,
    ]
    edge_cases += [[0.0] * dimensions, [900 * x for x in base_vector]]
    rows += [(1000 + 25 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    return [
        *rows,
        *rows[:30],
        (rows[25][0], base_vector, 3),
        (2000, base_vector, None),
        (None, base_vector, 1),
        (2025, base_vector, 9),
    ]


@pytest.mark.parametrize(
    "block_values", [1 << 20, 700], ids=["one block", "many blocks and batches"]
)
def test_triplets_match_brute_force(spark, many_tasks, block_values):
    rows = make_synthetic_rows()
    expected = brute_force_triplets(rows, lambda vec_id: vec_id % 25 == 0)
    assert len(expected) > 1000
    assert (
        run_mining(spark, rows, 25, MiningConfig(block_values=block_values)) == expected
    )


def test_score_window_is_inclusive_and_ties_break_by_smaller_id(spark):
    scores = {1: 100, 2: 91, 3: 90, 4: 90, 5: 30, 6: 29}
    rows = [
        (0, [1.0], 0),
        *(
            (vec_id, [float(score)], int(vec_id > 1))
            for vec_id, score in scores.items()
        ),
    ]
    assert run_mining(spark, rows, 100, MiningConfig(scale=1)) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 4, 100, 90),
        (0, 1, 3, 5, 100, 30),
    ]


def test_no_triplets_for_empty_input_or_positive_with_score_below_zero(spark):
    assert run_mining(spark, [], 100) == []
    assert run_mining(spark, [(0, [1.0], 0), (1, [-1.0], 0), (2, [-0.5], 1)], 100) == []


@pytest.mark.parametrize("seed", range(40))
def test_scan_matches_exhaustive_scoring(seed):
    rng = np.random.default_rng(seed)
    max_abs = [2, 100, 10**6][seed % 3]
    columns = rng.integers(-max_abs, max_abs, (37, 300))
    anchor = rng.integers(-max_abs, max_abs, 37)
    scores = anchor @ columns
    candidate_mask = rng.random(300) < [0.1, 0.9][seed % 2]
    windows = [
        ScoreWindow(),
        *(ScoreWindow(*sorted(rng.choice(scores, 2).tolist())) for _ in range(4)),
    ]
    for window, (top_indices, top_scores) in zip(
        windows,
        ColumnBlock(columns).scan(anchor, candidate_mask, windows, 7),
        strict=True,
    ):
        in_window = np.flatnonzero(
            candidate_mask & (window.low <= scores) & (scores <= window.high)
        )
        assert (
            top_indices.tolist() == sorted(in_window, key=lambda i: (-scores[i], i))[:7]
        )
        assert top_scores.tolist() == scores[top_indices].tolist()


def test_scan_prunes_most_reads_when_few_dimensions_dominate():
    rng = np.random.default_rng(1)
    block = ColumnBlock(rng.integers(-100, 100, (128, 5000)))
    anchor = rng.permutation(np.ceil(1000 * 0.6 ** np.arange(128)).astype(np.int64))
    list(block.scan(anchor, np.ones(5000, bool), [ScoreWindow()], 5))
    assert block.values_read < block.columns.size / 8


def test_rejects_scores_that_could_overflow():
    with pytest.raises(ValueError, match="smaller scale"):
        list(
            ColumnBlock(np.array([[1 << 40]])).scan(
                np.array([1 << 40]), np.ones(1, bool), [ScoreWindow()], 1
            )
        )


def test_job_matches_reference_sql(spark, sample_dir):
    triplets_df = queries.hard_negative_triplets(spark, sample_dir)
    assert_matches_sql(triplets_df, queries_sql.HARD_NEGATIVE_TRIPLETS, sample_dir)
