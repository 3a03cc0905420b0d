from __future__ import annotations

import random

import numpy as np
import pytest

from talentloom.operators import profiling
from talentloom.operators.metrics import auc_and_accuracy, estimate_auc_bounds, roc_auc
from talentloom.plans import profiles, profiles_sql, scores, scores_sql
from talentloom.runtime import create_local_df
from tests.support import (
    pairwise_auc,
    collect_records,
    run_sql,
    get_sample_dir,
    read_table_records,
)

SCHEMA = "run string, score double, label int"


def make_scored_runs() -> dict:
    rng = random.Random(9)
    samplers = {
        "spread": rng.random,
        "tied": lambda: rng.choice([0.0, 0.5, 0.5, 1.0]),
        "crowded": lambda: 0.3 + rng.random() * 1e-9,
        None: lambda: rng.gauss(0, 3),
    }
    runs = {
        run: [(sampler(), int(rng.random() < 0.3)) for _ in range(600)]
        for run, sampler in samplers.items()
    }
    return runs | {"one class": [(0.1, 1), (0.2, 1)]}


@pytest.fixture
def runs(spark):
    rows = [
        (run, *row) for run, run_rows in make_scored_runs().items() for row in run_rows
    ]
    return create_local_df(
        spark, [*rows, ("spread", None, 1), ("spread", float("nan"), 0)], SCHEMA
    )


@pytest.fixture
def exact():
    return {
        run: pairwise_auc([row[1] for row in rows], [row[0] for row in rows])
        for run, rows in make_scored_runs().items()
    }


def test_roc_auc_matches_pairwise_auc(runs, exact, many_tasks):
    assert {
        row.run: row.auc for row in roc_auc(runs, "score", "label", ["run"]).collect()
    } == pytest.approx(exact, abs=1e-12)


def test_auc_bounds_hold_even_for_tightly_clustered_scores(runs, exact, many_tasks):
    bounds = {
        row.run: row
        for row in estimate_auc_bounds(runs, "score", "label", ["run"]).collect()
    }
    assert bounds.keys() == exact.keys()
    assert bounds.pop("one class")[1:] == (2, 0, None, None, None)
    for run, row in bounds.items():
        assert row.auc_low - 1e-12 <= exact[run] <= row.auc_high + 1e-12
        assert row.auc_low <= row.auc_estimate <= row.auc_high <= row.auc_low + 0.002


def test_accuracy_threshold_is_exclusive(spark):
    rows = [
        ("r", *row)
        for row in zip([0.1, 0.5, 0.5, 0.8, 0.3], [0, 0, 1, 1, 1], strict=True)
    ]
    assert tuple(
        auc_and_accuracy(create_local_df(spark, rows, SCHEMA), "score", "label").first()
    ) == (5, 1, 0.75, 0.6)


def test_approx_auc_bounds_contain_exact_auc(spark):
    data_dir = get_sample_dir("sf0.01")
    exact = {
        row["run_name"]: row
        for row in run_sql(scores_sql.POOLED_AUC, data_dir).to_pylist()
    }
    estimates = scores.auc_approx(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row.run_name]
        assert (row.positives, row.negatives) == (
            expected["positives"],
            expected["negatives"],
        )
        assert row.auc_low <= expected["auc"] <= row.auc_high <= row.auc_low + 0.002


def test_quartiles_are_exact_across_partitions_with_skewed_values(spark, many_tasks):
    values = [7.0] * 400 + np.random.default_rng(0).normal(5, 9, 802).tolist()
    df = create_local_df(
        spark,
        [(value, None) for value in [*values, float("nan")]],
        "x double, blank int",
    )
    summary = {
        row.column_name: row for row in profiling.numeric_summary({"t": df}).collect()
    }
    assert summary["x"][5:] == pytest.approx(
        np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    )
    assert summary["blank"][2:] == (0, *[None] * 7)


def test_histogram_of_constant_column_uses_first_bin_with_null_density(spark):
    histogram_df = profiling.histogram(
        create_local_df(spark, [(2.0,), (2.0,)], "x double"), "x", 2, density=True
    )
    assert sorted(map(tuple, histogram_df.collect())) == [
        (0, 2.0, 2.0, 2, None),
        (1, 2.0, 2.0, 0, None),
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, odd_dir, empty_dir):
    for data_dir in (get_sample_dir("sf0.01"), odd_dir, empty_dir):
        exact = {
            (row["table_name"], row["column_name"]): row
            for row in run_sql(profiles_sql.PROFILE_COLUMNS, data_dir).to_pylist()
        }
        estimates = collect_records(profiles.profile_columns_approx(spark, data_dir))
        assert len(estimates) == len(exact)
        for row in estimates:
            expected = exact[row["table_name"], row["column_name"]]
            assert (row["n_rows"], row["missing"]) == (
                expected["n_rows"],
                expected["missing"],
            )
            assert row["distinct_estimate"] == pytest.approx(
                expected["distinct_values"], rel=0.03
            )


def test_approx_quartiles_are_within_rank_error(spark):
    data_dir = get_sample_dir("sf0.01")
    tables = {
        name: read_table_records(data_dir, name)
        for name in profiles.LARGE_NUMERIC_COLUMNS
    }
    estimates = collect_records(profiles.quartiles_approx(spark, data_dir))
    assert len(estimates) == 5
    for row in estimates:
        values = np.array(
            [record[row["column_name"]] for record in tables[row["table_name"]]],
            dtype=float,
        )
        values = values[~np.isnan(values)]
        assert (row["n"], row["minimum"], row["maximum"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in profiling.QUARTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1
