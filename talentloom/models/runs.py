"""Cross-validation runs and their saved settings, fold models, predictions and metrics."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from talentloom.models.encoding import VECTOR_COL
from talentloom.models.fold_model import (
    Ensemble,
    FoldModel,
    SegmentEnsembles,
    aggregate_fold_scores,
)
from talentloom.models.steps import PredictionHook, restore_step, save_step
from talentloom.models.training import FoldedData, Learner
from talentloom.operators.metrics import summarize_fold_auc
from talentloom.runtime import map_concurrently, run_concurrently
from talentloom.sources import files
from talentloom.sources.store import TableStore

# Maximum number of segment ensembles that a loaded run caches between scoring calls.
_MAX_SEGMENTS_IN_MEMORY = 256


class Predictions(NamedTuple):
    """Out-of-fold predictions for the labelled rows, and ensemble predictions for the test rows."""

    out_of_fold: DataFrame
    test: DataFrame


@dataclass(frozen=True)
class Run:
    """A folder with ``settings.json``, a subfolder per fold model, and the run's tables."""

    tables: TableStore

    def fold_store(self, fold: int) -> TableStore:
        """Return the store for one fold's model."""
        return self.tables.substore(f"fold_{fold}")

    def part(self, segment_value: str) -> Run:
        """Return the sub-run for a segment. Its directory is named by hash because the value may not be path-safe."""
        return Run(
            self.tables.substore(
                f"segment_{hashlib.sha256(segment_value.encode()).hexdigest()[:16]}"
            )
        )

    def begin(self) -> None:
        """Mark the run as unfinished before any of its artifacts are overwritten."""
        self._write_settings({"folds": None})

    def _write_settings(self, settings: Mapping[str, Any]) -> None:
        files.write_json(
            self.tables.spark, self.tables.claim("settings.json"), settings
        )

    def is_finished(self) -> bool:
        """Return whether the run was saved completely."""
        spark = self.tables.spark
        path = self.tables.path("settings.json")
        return (
            files.exists(spark, path)
            and files.read_json(spark, path)["folds"] is not None
        )

    def settings(self) -> dict[str, Any]:
        """Return the ``folds``, ``learner`` settings and ``after_predict`` hook of a finished run."""
        if not self.is_finished():
            raise FileNotFoundError(f"{self.tables.folder} holds no finished run.")
        return files.read_json(self.tables.spark, self.tables.path("settings.json"))

    def save(
        self,
        models: Mapping[int, FoldModel],
        settings: Mapping[str, Any],
        after_predict: PredictionHook | None = None,
    ) -> None:
        """Save the models and the post-prediction hook, then write the settings that reference them."""
        spark = self.tables.spark
        self.begin()
        map_concurrently(
            spark,
            lambda fold: models[fold].save(spark, self.fold_store(fold).folder),
            models,
        )
        hook_spec = (
            None if after_predict is None else save_step(after_predict, self.tables)
        )
        self._write_settings(
            {
                "folds": list(models),
                "learner": dict(settings),
                "after_predict": hook_spec,
            }
        )

    def models(self) -> dict[int, FoldModel]:
        """Load the saved models for inspection, keyed by fold. Raises if the run or a model is missing."""
        spark = self.tables.spark
        folds = self.settings()["folds"]
        fold_models = map_concurrently(
            spark,
            lambda fold: FoldModel.load(spark, self.fold_store(fold).folder),
            folds,
        )
        return dict(zip(folds, fold_models, strict=True))

    def load(
        self, after_predict: PredictionHook | None = None
    ) -> Ensemble | SegmentEnsembles:
        """Load the saved models and hook for scoring. Raises if the hook cannot be restored.

        ``after_predict`` is needed only if the run's hook could not be serialized, such as a lambda.
        """
        settings = self.settings()
        hook_spec = settings.get("after_predict")
        learner = settings["learner"]
        if hook_spec is None and after_predict is not None:
            raise ValueError(
                f"The run in {self.tables.folder} was stored without an after-predict step."
            )
        ensemble = Ensemble(
            self.models(),
            hook_spec and restore_step(hook_spec, self.tables, after_predict),
        )
        if "segment" not in learner:
            return ensemble
        load_segment = lru_cache(_MAX_SEGMENTS_IN_MEMORY)(
            lambda value: self.part(value).load()
        )
        return SegmentEnsembles(
            learner["segment"], learner["segments"], load_segment, ensemble
        )

    def train(
        self,
        data: FoldedData,
        learner: Learner,
        after_predict: PredictionHook | None = None,
    ) -> None:
        """Fit and save one model per fold."""
        self.save(data.fit_all(learner), learner.describe(), after_predict)

    def predict(
        self,
        data: FoldedData,
        test_df: DataFrame,
        after_predict: PredictionHook | None = None,
        by_fold: bool = False,
    ) -> Predictions:
        """Compute out-of-fold and test predictions from the saved models, without refitting.

        The hook is applied separately to each model's validation rows and test rows. With a hook, or with
        ``by_fold``, each model's test scores are written to ``test_folds``.
        """
        ensemble = self.load(after_predict)
        oof_dfs = (
            model.predict(data.split(fold)[1]).drop(VECTOR_COL)
            for fold, model in ensemble.models.items()
        )
        if ensemble.after_predict is None and not by_fold:
            return Predictions(ensemble.adjusted(oof_dfs), ensemble.score(test_df))
        test_folds = self.tables.write("test_folds", ensemble.score_by_fold(test_df))
        return Predictions(
            ensemble.adjusted(oof_dfs), aggregate_fold_scores(test_folds)
        )

    def record(self, predictions: Predictions, label: str) -> Predictions:
        """Write the out-of-fold and test predictions and the ``fold_auc`` report, and return the saved predictions."""

        def write_out_of_fold() -> DataFrame:
            oof_df = self.tables.write("out_of_fold", predictions.out_of_fold)
            self.tables.write(
                "fold_auc", summarize_fold_auc(oof_df, "prediction", label)
            )
            return oof_df

        return Predictions(
            *run_concurrently(
                self.tables.spark,
                write_out_of_fold,
                lambda: self.tables.write("test_predictions", predictions.test),
            )
        )

    def cross_validate(
        self,
        data: FoldedData,
        test_df: DataFrame,
        learner: Learner,
        after_predict: PredictionHook | None = None,
        by_fold: bool = False,
    ) -> Predictions:
        """:meth:`train` the models, :meth:`predict` with the saved models, and :meth:`record` the results."""
        self.train(data, learner, after_predict)
        return self.record(
            self.predict(data, test_df, after_predict, by_fold), data.task.label
        )


@dataclass(frozen=True)
class RunRegistry:
    """Looks up the runs in an output directory by name."""

    store: TableStore

    def __getitem__(self, run_name: str) -> Run:
        return Run(self.store.substore("runs").substore(run_name))

    def score(self, run_name: str, df: DataFrame) -> DataFrame:
        """Score ``df`` with a saved run, replacing its features with ``fold_predictions`` and their mean ``prediction``.

        Features are resolved by name, so column order and extra columns do not matter. A missing feature raises an error.
        """
        return self[run_name].load().score(df)
