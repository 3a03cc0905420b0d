"""Fitted per-fold classifiers with their feature encodings, including persistence and ensemble scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import PipelineModel, Transformer, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.models.encoding import (
    VECTOR_COL,
    Encoding,
    NumericEncoding,
    TextEncoding,
    ensure_encoded,
)
from talentloom.models.missing import MissingAwareEncoding
from talentloom.models.sparse import SparseEncoding
from talentloom.operators.ensemble import mean_ignoring_nulls
from talentloom.operators.relational import split_by_value, union_all, union_in_batches
from talentloom.runtime import map_concurrently, materialize
from talentloom.sources import files

ENCODING_CLASSES = {
    cls.__name__: cls
    for cls in (NumericEncoding, MissingAwareEncoding, SparseEncoding, TextEncoding)
}

_FITTED_FILE = "encoding.parquet"


@dataclass(frozen=True)
class FoldModel:
    """An encoding, its ``fitted`` state and an MLlib classifier. Predicts ``constant`` if there is no classifier."""

    encoding: Encoding
    classifier: Transformer | None = None
    constant: float | None = None
    details: Mapping[str, Any] = field(default_factory=dict)
    fitted: pa.Table | None = None

    def inputs(self, encoded_df: DataFrame) -> DataFrame:
        """Convert first-stage encoded rows to the feature vectors for this fold's classifier."""
        if self.fitted is None:
            return encoded_df
        return encoded_df.select(
            *encoded_df.drop(VECTOR_COL).columns, self.encoding.finish(self.fitted)
        )

    def classify(
        self, features_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add the positive class probability to the output of :meth:`inputs`."""
        if self.classifier is None:
            return features_df.withColumn(
                output_col, F.lit(self.constant).cast("double")
            )
        positive_prob = vector_to_array(F.col("probability"))[1]
        return self.classifier.transform(features_df).select(
            *features_df.columns, positive_prob.alias(output_col)
        )

    def predict(
        self, encoded_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add the positive class probability to first-stage encoded rows, preserving their vector for other models."""
        if self.fitted is None:
            return self.classify(encoded_df, output_col)
        scored_df = self.classify(
            self.inputs(encoded_df.withColumn("_shared", F.col(VECTOR_COL))), output_col
        )
        return scored_df.drop(VECTOR_COL).withColumnRenamed("_shared", VECTOR_COL)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the classifier in MLlib format and the fitted encoding state, writing ``model.json`` last."""
        if self.classifier is not None:
            with files.replacing(spark, directory, "classifier") as path:
                self.classifier.save(path)
        if self.fitted is not None:
            pq.write_table(
                self.fitted, buffer := pa.BufferOutputStream(), compression="zstd"
            )
            files.write_bytes(
                spark,
                files.claim(spark, directory, _FITTED_FILE),
                buffer.getvalue().to_pybytes(),
            )
        metadata = {
            "classifier": (
                None if self.classifier is None else type(self.classifier).__name__
            ),
            "constant": self.constant,
            "details": dict(self.details),
            "encoding": {"kind": type(self.encoding).__name__, **asdict(self.encoding)},
            "fitted": self.fitted is not None,
        }
        files.write_json(spark, files.child_path(directory, "model.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> FoldModel:
        """Load a model written by :meth:`save`."""
        metadata = files.read_json(spark, files.child_path(directory, "model.json"))
        settings = metadata["encoding"]
        encoding = ENCODING_CLASSES[settings.pop("kind")](
            tuple(settings.pop("features")), **settings
        )
        classifier = fitted = None
        if class_name := metadata["classifier"]:
            model_cls = (
                PipelineModel
                if class_name == PipelineModel.__name__
                else getattr(classification, class_name)
            )
            classifier = model_cls.load(files.child_path(directory, "classifier"))
        if metadata.get("fitted"):
            fitted = pq.read_table(
                pa.BufferReader(
                    files.read_bytes(spark, files.child_path(directory, _FITTED_FILE))
                )
            )
        return cls(
            encoding, classifier, metadata["constant"], metadata["details"], fitted
        )


def _passthrough_columns(df: DataFrame, encoding: Encoding) -> list[str]:
    input_cols = {*encoding.features, VECTOR_COL}
    return [column for column in df.columns if column not in input_cols]


def _with_mean_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "prediction", mean_ignoring_nulls(F.col("fold_predictions"))
    )


def aggregate_fold_scores(fold_scores: DataFrame) -> DataFrame:
    """Aggregate the output of :meth:`Ensemble.score_by_fold` into the format returned by :meth:`Ensemble.score`."""
    predictions = F.sort_array(F.collect_set(F.struct("fold", "prediction")))[
        "prediction"
    ].alias("fold_predictions")
    keep = fold_scores.drop("fold", "probability", "prediction").columns
    grouped_df = fold_scores.groupBy(*keep).agg(
        predictions, F.count("*").alias("_rows")
    )
    duplicate_index = F.explode(
        F.sequence(F.lit(1), F.expr("_rows DIV size(fold_predictions)"))
    )
    return _with_mean_prediction(
        grouped_df.withColumn("_rows", duplicate_index).drop("_rows")
    )


@dataclass(frozen=True)
class Ensemble:
    """A run's models, keyed by fold, and its optional ``after_predict`` hook.

    The hook is applied to each model's scores separately, before averaging. The raw model output is then kept as
    ``probability`` alongside ``prediction``. Results include the ``keep`` columns, by default all non-feature columns.
    """

    models: Mapping[int, FoldModel]
    after_predict: Callable[[DataFrame], DataFrame] | None = None

    @property
    def encoding(self) -> Encoding:
        """The encoding shared by all models."""
        (encoding,) = {model.encoding for model in self.models.values()}
        return encoding

    def adjusted(self, fold_dfs: Iterable[DataFrame]) -> DataFrame:
        """Apply the hook, if any, to each model's scored DataFrame and union the results."""
        if self.after_predict is None:
            return union_all(fold_dfs)
        fold_dfs = [
            df.withColumn("probability", F.col("prediction")) for df in fold_dfs
        ]
        return union_all(
            map_concurrently(fold_dfs[0].sparkSession, self.after_predict, fold_dfs)
        ).select(fold_dfs[0].columns)

    def _adjusted_by_fold(self, scored_df: DataFrame) -> DataFrame:
        if self.after_predict is None:
            return scored_df
        materialized_df = materialize(scored_df, partition_by="fold").select(
            scored_df.columns
        )
        return self.adjusted(
            materialized_df.filter(F.col("fold") == fold) for fold in self.models
        )

    def _with_each_model(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        scored_df = ensure_encoded(df, self.encoding, keep)
        for fold, model in self.models.items():
            scored_df = model.predict(scored_df, f"_fold_{fold}")
        return scored_df

    def _probabilities(self, df: DataFrame, keep: Sequence[str] | None) -> DataFrame:
        keep = _passthrough_columns(df, self.encoding) if keep is None else keep
        predictions = F.array(*[f"_fold_{fold}" for fold in self.models]).alias(
            "fold_predictions"
        )
        return self._with_each_model(df, keep).select(*keep, predictions)

    def _unfolded(self, scored_df: DataFrame) -> DataFrame:
        prediction_map = F.map_from_arrays(F.lit(list(self.models)), "fold_predictions")
        return scored_df.select(
            "*", F.explode(prediction_map).alias("fold", "prediction")
        ).drop("fold_predictions")

    def score_by_fold(
        self, df: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per input row and model, with that model's ``fold`` and ``prediction``."""
        return self._adjusted_by_fold(
            self._unfolded(self._probabilities(df, keep).drop("fold"))
        )

    def score(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Return each model's score in ``fold_predictions`` and their mean in ``prediction``.

        Without a hook, this takes a single pass over the data.
        """
        scored_df = self._probabilities(df, keep)
        if self.after_predict is None:
            return _with_mean_prediction(scored_df)
        fold_scores = self._adjusted_by_fold(
            self._unfolded(scored_df.withColumnRenamed("fold", "_own_fold"))
        )
        return aggregate_fold_scores(fold_scores).withColumnRenamed("_own_fold", "fold")

    def score_own_fold(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``prediction`` from the model for each row's ``fold``. ``keep`` must include ``fold``.

        Each model is in a separate conditional branch, so Spark evaluates only the matching model for each row.
        """
        prediction = F.coalesce(
            *[
                F.when(F.col("fold") == fold, F.col(f"_fold_{fold}"))
                for fold in self.models
            ]
        )
        return self._adjusted_by_fold(
            self._with_each_model(df, keep).select(
                *keep, prediction.alias("prediction")
            )
        )


@dataclass(frozen=True)
class SegmentEnsembles:
    """One ensemble for each of the ``values`` of the ``segment`` column, and a fallback, ``others``, that predicts null.

    ``load`` is called only for segments present in the input, so scoring a small batch loads only a few models.
    """

    segment: str
    values: Sequence[str]
    load: Callable[[str], Ensemble]
    others: Ensemble

    def score(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Like :meth:`Ensemble.score`, but route each row to the ensemble for its segment."""
        keep = _passthrough_columns(df, self.others.encoding) if keep is None else keep
        encoded_df = ensure_encoded(
            df, self.others.encoding, list(dict.fromkeys([*keep, self.segment]))
        )
        segment_dfs, unmatched_df = split_by_value(
            encoded_df, self.segment, self.values
        )
        scored_dfs = map_concurrently(
            df.sparkSession,
            lambda value: self.load(value).score(segment_dfs[value], keep),
            segment_dfs,
        )
        return union_in_batches([*scored_dfs, self.others.score(unmatched_df, keep)])

    def score_own_fold(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Like :meth:`Ensemble.score_own_fold`, but route each row to the ensemble for its segment."""
        return self.score(df, keep).select(
            *keep, F.col("fold_predictions")[F.col("fold")].alias("prediction")
        )
