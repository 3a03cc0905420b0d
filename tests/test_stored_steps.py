"""Tests that a run restores its saved after-predict step or raises an error on load."""

from __future__ import annotations

import json
import subprocess
import sys
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F
from talentloom.models.encoding import NumericEncoding
from talentloom.models.fold_model import FoldModel
from talentloom.models.runs import Run
from talentloom.models.steps import StepNotRestoredError
from talentloom.runtime import create_local_df
from talentloom.sources import files

MODELS = {
    fold: FoldModel(NumericEncoding(("x",)), constant=constant)
    for fold, constant in {1: 0.25, 2: 0.75}.items()
}


def scaled(scored, factor=0.5):
    return scored.withColumn("prediction", F.col("prediction") * factor)


@dataclass(frozen=True)
class PredictionClipper:
    bounds: tuple[float, float]

    def __call__(self, scored):
        low, high = map(F.lit, self.bounds)
        return scored.withColumn(
            "prediction", F.least(F.greatest("prediction", low), high)
        )


@pytest.fixture
def table(spark):
    return create_local_df(
        spark, [(7, 1, 0.0), (8, 2, None), (8, 2, None)], "id int, fold int, x double"
    )


@pytest.mark.parametrize(
    "make_step",
    [
        lambda: scaled,
        lambda: partial(scaled, factor=1 / 2),
        lambda: SQLTransformer(
            statement="SELECT * EXCEPT (prediction), prediction / 2 AS prediction FROM __THIS__"
        ),
    ],
    ids=["function", "partial", "transformer"],
)
def test_all_scoring_methods_apply_saved_step(store, table, make_step):
    Run(store).save(MODELS, {}, make_step())
    loaded = Run(store).load()
    assert sorted(loaded.score(table).collect()) == [
        (7, 1, [0.125, 0.375], 0.25),
        *[(8, 2, [0.125, 0.375], 0.25)] * 2,
    ]
    assert sorted(loaded.score_by_fold(table.limit(1)).collect()) == [
        (7, 1, 0.125, 0.25),
        (7, 2, 0.375, 0.75),
    ]
    assert set(loaded.score_own_fold(table, ["id", "fold"]).collect()) == {
        (7, 1, 0.125, 0.25),
        (8, 2, 0.375, 0.75),
    }


def test_step_preserves_params_and_runs_before_fold_averaging(store, table):
    Run(store).save(MODELS, {}, PredictionClipper((0.5, 1.0)))
    assert Run(store).load().after_predict == PredictionClipper((0.5, 1.0))
    assert Run(store).load().score(table).first().prediction == 0.625


@pytest.mark.parametrize(
    "make_step",
    [lambda: lambda df: scaled(df), lambda: partial(scaled, factor=F.lit(0.5))],
)
def test_unserializable_step_must_be_passed_to_load(store, table, make_step):
    Run(store).save(MODELS, {}, step := make_step())
    with pytest.raises(StepNotRestoredError, match="Pass it again"):
        Run(store).load()
    assert Run(store).load(step).score(table).first().prediction == 0.25
    assert list(Run(store).models()) == [1, 2]


def test_load_rejects_unresolvable_or_unexpected_step(store):
    Run(store).save(MODELS, {}, scaled)
    settings_path = store.path("settings.json")
    files.write_bytes(
        store.spark,
        settings_path,
        Path(settings_path).read_bytes().replace(b":scaled", b":renamed"),
    )
    with pytest.raises(StepNotRestoredError, match="renamed"):
        Run(store).load()
    Run(store).save(MODELS, {})
    with pytest.raises(ValueError, match="without an after-predict step"):
        Run(store).load(scaled)
