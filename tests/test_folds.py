from __future__ import annotations

import random
from collections import Counter

import pytest

from talentloom.operators import folds
from talentloom.plans import splits
from talentloom.runtime import create_local_df
from tests.support import collect_records, read_table_records

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "employee_id string, category string, target int"
KEYS = ["employee_id", "category"]


def make_uneven_groups(n_groups: int, max_rows: int) -> list[tuple]:
    rng = random.Random(5)
    positive_rates = {f"e{group}": rng.random() ** 2 for group in range(n_groups)}
    return [
        (group, f"c{row}", int(rng.random() < rate))
        for group, rate in positive_rates.items()
        for row in range(rng.randint(1, max_rows))
    ]


def fold_size_range(fold_ids, n_folds: int) -> int:
    counts = Counter(fold_ids)
    assert set(counts) <= set(range(n_folds))
    return max(counts.values()) - min(counts[fold] for fold in range(n_folds))


def get_group_folds(rows: list[dict]) -> dict:
    assignments = {(row["employee_id"], row["fold"]) for row in rows}
    assert len(assignments) == len(dict(assignments)), "an employee lies in two folds"
    return dict(assignments)


def run_fold_job(spark, job, data_dir) -> list[dict]:
    rows = collect_records(job(spark, data_dir))
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(
        tuple(row.values()) for row in read_table_records(data_dir, "train_pairs")
    )
    return rows


def test_row_folds_have_equal_sizes(spark, sample_dir):
    assert (
        fold_size_range(
            [row["fold"] for row in run_fold_job(spark, splits.row_folds, sample_dir)],
            5,
        )
        <= 1
    )


def test_group_folds_have_equal_employee_counts(spark, odd_dir):
    assert (
        fold_size_range(
            get_group_folds(run_fold_job(spark, splits.group_folds, odd_dir)).values(),
            5,
        )
        <= 1
    )


def test_stratified_folds_are_balanced_per_label_and_overall(spark, sample_dir):
    rows = run_fold_job(spark, splits.stratified_folds, sample_dir)
    for labels in ({0}, {1}, {0, 1}):
        assert (
            fold_size_range([row["fold"] for row in rows if row["target"] in labels], 5)
            <= 1
        )


def test_each_fold_validates_on_its_rows_and_trains_on_the_rest(spark, odd_dir):
    fold_by_pair = {
        (row["employee_id"], row["category"]): row["fold"]
        for row in run_fold_job(spark, splits.stratified_group_folds, odd_dir)
    }
    expected = [
        (fold, "valid" if fold == fold_by_pair[pair] else "train", *pair)
        for pair in fold_by_pair
        for fold in range(4)
    ]
    assert sorted(
        row[:4] for row in splits.fold_datasets(spark, odd_dir).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("n_groups", "max_rows"), [(4, 6), (300, 6), (200, 40), (600, 150)]
)
def test_group_folds_balance_both_labels_without_splitting_groups(
    spark, n_groups, max_rows
):
    rows = make_uneven_groups(n_groups, max_rows)
    folds_df = folds.assign_balanced_group_folds(
        create_local_df(spark, rows, SCHEMA), "employee_id", "target", 4
    )
    fold_by_group = get_group_folds(collect_records(folds_df))
    assert set(fold_by_group.values()) == {0, 1, 2, 3}
    for label in (0, 1):
        counts = Counter(
            fold_by_group[group] for group, _, target in rows if target == label
        )
        assert all(
            abs(counts[fold] - counts.total() / 4) <= max_rows for fold in range(4)
        )


@pytest.mark.parametrize(
    "split",
    [
        lambda df, seed: folds.kfold(df, KEYS, seed=seed),
        lambda df, seed: folds.group_kfold(df, "employee_id", seed=seed),
        lambda df, seed: folds.stratified_kfold(df, KEYS, "target", seed=seed),
        lambda df, seed: folds.stratified_group_kfold(
            df, "employee_id", "target", seed=seed
        ),
    ],
)
def test_folds_depend_on_seed_but_not_row_order_or_partitioning(spark, split):
    rows = make_uneven_groups(60, 4)
    baseline = set(split(create_local_df(spark, rows, SCHEMA), 1).collect())
    assert (
        set(
            split(
                create_local_df(spark, rows[::-1], SCHEMA).repartition(3), 1
            ).collect()
        )
        == baseline
    )
    assert set(split(create_local_df(spark, rows, SCHEMA), 2).collect()) != baseline


def test_segment_folds_are_independent_of_labels_in_other_segments(spark):
    def get_c1_folds(rows):
        folds_df = folds.stratified_kfold(
            create_local_df(spark, rows, SCHEMA), KEYS, "target", 3, by=["category"]
        )
        return set(folds_df.filter("category = 'c1'").collect())

    rows = make_uneven_groups(50, 3)
    assert get_c1_folds(rows) == get_c1_folds(
        [(*row[:2], 1) if row[1] == "c0" else row for row in rows[1:]]
    )
