"""End-to-end tests for the model jobs, using tables with a synthetic signal. All AUCs are on held-out employees."""

from __future__ import annotations

import json
import shutil
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from talentloom.models.boosting import Boosting
from talentloom.models.runs import RunRegistry
from talentloom.plans import text_models
from talentloom.plans.pairs import CATEGORY_CODES
from talentloom.sources.store import TableStore
from tests.made_up import make_learnable_tables, write_tables
from tests.support import (
    read_csv_records,
    labelled_auc,
    collect_records,
    get_sample_dir,
    read_table_records,
)

SMALL_BOOSTING_PARAMS = Boosting(
    max_depth=2, min_leaf_rows=20, feature_share=1.0, max_rounds=8
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Share one output directory across jobs, as in real use, so feature blocks are built only once."""
    return TableStore(spark, str(tmp_path_factory.mktemp("work")))


def pair_of(row: dict) -> tuple:
    return row["employee_id"], row["category"]


def assert_scores_every_pair(rows: list[dict], data_dir: str, folds: range):
    pairs = read_table_records(data_dir, "train_pairs") + read_table_records(
        data_dir, "test_pairs"
    )
    assert Counter((*pair_of(row), row["target"]) for row in rows) == Counter(
        (*pair_of(row), row.get("target")) for row in pairs
    )
    assert {(row["target"] is None, row["fold"]) for row in rows} == {
        (True, None),
        *((False, fold) for fold in folds),
    }


def assert_one_fold_per_employee(rows: list[dict]):
    assert len({(row["employee_id"], row["fold"]) for row in rows}) == len(
        {row["employee_id"] for row in rows}
    )


def scores_in_request_order(
    rows: list[dict], data_dir: str, score_col: str = "prediction"
) -> list:
    scores = {pair_of(row): row[score_col] for row in rows}
    return [
        scores[pair_of(row)]
        for row in sorted(
            read_table_records(data_dir, "test_pairs"), key=lambda row: row["row_no"]
        )
    ]


def read_submission_scores(path: str) -> list:
    rows = read_csv_records(path)
    assert list(rows[0]) == ["target"]
    return [float(row["target"]) if row["target"] else None for row in rows]


@pytest.mark.parametrize(
    "job", [text_models.text_model_run, text_models.prompt_model_run]
)
def test_text_models_reach_min_held_out_auc_on_large_sample(spark, job):
    assert labelled_auc(collect_records(job(spark, get_sample_dir("sf0.1")))) >= 0.65


def test_text_model_run(spark, learnable_dir, store):
    rows = collect_records(
        text_models.text_model_run(spark, learnable_dir, store.folder)
    )
    assert_scores_every_pair(rows, learnable_dir, range(3))
    assert_one_fold_per_employee(rows)
    assert labelled_auc(rows) > 0.7
    tables = RunRegistry(store)["text"].tables
    test_rows = sorted((row for row in rows if row["target"] is None), key=pair_of)
    assert read_submission_scores(tables.path("submission")) == [
        row["prediction"] for row in test_rows
    ]
    assert len(read_csv_records(tables.path("test_folds_csv"))) == 3 * len(test_rows)
    labelled_pairs = sorted(pair_of(row) for row in rows if row["target"] is not None)
    assert (
        list(map(pair_of, read_csv_records(tables.path("out_of_fold_csv"))))
        == labelled_pairs
    )


def test_prompt_model_run(spark, learnable_dir, store):
    rows = collect_records(
        text_models.prompt_model_run(spark, learnable_dir, store.folder)
    )
    assert_scores_every_pair(rows, learnable_dir, range(1, 6))
    assert_one_fold_per_employee(rows)
    assert labelled_auc(rows) > 0.7
    tables = RunRegistry(store)["prompts"].tables
    assert read_submission_scores(tables.path("submission")) == scores_in_request_order(
        rows, learnable_dir
    )
    for metrics in tables.read("fold_metrics").collect():
        fold_rows = [row for row in rows if row["fold"] == metrics.fold]
        assert metrics.accuracy == pytest.approx(
            np.mean([(row["prediction"] > 0.5) == row["target"] for row in fold_rows])
        )
