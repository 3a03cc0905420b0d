"""Per-fold model training with pluggable learners."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Protocol

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.models.encoding import (
    SPARSE_BYTES,
    VECTOR_COL,
    Encoding,
    ensure_encoded,
)
from talentloom.models.fold_model import FoldModel
from talentloom.operators.folds import holdout_condition, split_fold
from talentloom.runtime import checkpoint, map_concurrently, storage_memory

SplitHook = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]
FitResult = tuple[Transformer, dict[str, Any]]

WEIGHT_COL = "_weight"

# Much larger than any count or ratio. A value contributes quadratically to the variance but only linearly to the loss.
_LARGE_VALUE_THRESHOLD = 1e9

# Iterative training launches one job per iteration, so a task needs enough values to amortise its scheduling
# overhead, but few enough to fit in memory.
_MIN_VALUES_PER_TASK = 4_000_000
_MAX_VALUES_PER_TASK = 16_000_000
_MAX_BYTES_PER_TASK = SPARSE_BYTES * _MAX_VALUES_PER_TASK

# Partitioning by group has acceptable skew as long as no group exceeds this fraction of a partition's rows.
_MAX_GROUP_SHARE = 0.05

_MAX_CONCURRENT_FOLDS = 8


class TaskSpec(NamedTuple):
    """Column names for a binary classification task: row keys, the group kept together in splits, and the label."""

    keys: tuple[str, ...]
    group: str
    label: str


class ClassCounts(NamedTuple):
    """Row counts for the positive (1) and negative (0) classes."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, rows: DataFrame, label: str) -> ClassCounts:
        """Count the positive and negative rows in a DataFrame."""
        return cls(
            *rows.agg(
                F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)
            ).first()
        )


def split_holdout(
    rows: DataFrame, task: TaskSpec, fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(train, holdout)``, holding out about ``fraction`` of the groups. A single group is split by row."""
    for split_cols in ([task.group], [*task.keys, task.label]):
        if (
            is_holdout := holdout_condition(rows, split_cols, fraction, seed)
        ) is not None:
            return rows.filter(~is_holdout), rows.filter(is_holdout)
    return rows, rows.limit(0)


class Learner(Protocol):
    """Interface for fitting a classifier on encoded rows that contain both classes."""

    def describe(self) -> dict[str, Any]:
        """Return the parameters to save with a run."""

    def fit(
        self,
        rows: DataFrame,
        task: TaskSpec,
        counts: ClassCounts,
        eval_df: DataFrame | None = None,
    ) -> FitResult:
        """Return a transformer that adds a ``probability`` vector, and training details to save with it.

        The details may include metrics on ``eval_df``, which must not influence the fitted model.
        """


@dataclass(frozen=True)
class EstimatorLearner:
    """Adapts any MLlib probabilistic classifier to the :class:`Learner` protocol."""

    estimator: Estimator

    def describe(self) -> dict[str, Any]:
        """Return the estimator's class name and its explicitly set parameters."""
        estimator = self.estimator
        explicit_params = {
            param.name: str(estimator.getOrDefault(param))
            for param in estimator.params
            if estimator.isSet(param)
        }
        return {"estimator": type(estimator).__name__, **explicit_params}

    def fit(
        self,
        rows: DataFrame,
        task: TaskSpec,
        counts: ClassCounts,
        eval_df: DataFrame | None = None,
    ) -> FitResult:
        """Fit a copy of the estimator and report the optimiser's iteration count as ``steps``, if available."""
        model = (
            self.estimator.copy()
            .setFeaturesCol(VECTOR_COL)
            .setLabelCol(task.label)
            .fit(rows)
        )
        n_iterations = getattr(getattr(model, "summary", None), "totalIterations", None)
        return model, {} if n_iterations is None else {"steps": n_iterations}


@dataclass(frozen=True)
class RidgeLearner(EstimatorLearner):
    """Logistic regression with an L2 penalty on unscaled coefficients, preconditioned so iterations don't grow with rows.

    MLlib optimises over features divided by their standard deviation. This gives the penalty on rare features a high
    curvature, and larger datasets contain rarer features. With at least ``min_rows`` rows, one synthetic row with huge
    values and near-zero weight is appended, which increases each variance by the penalty divided by the curvature of
    the loss. All features then have similar curvature, while the loss and its minimum are effectively unchanged.
    """

    min_rows: int = 50_000

    def fit(
        self,
        rows: DataFrame,
        task: TaskSpec,
        counts: ClassCounts,
        eval_df: DataFrame | None = None,
    ) -> FitResult:
        """Fit a copy of the estimator and report the optimiser's iteration count as ``steps``."""
        if (n_rows := sum(counts)) < self.min_rows:
            return super().fit(rows, task, counts)
        added_variance = self.estimator.getRegParam() * n_rows**2 / math.prod(counts)
        values = array_to_vector(
            F.array_repeat(
                F.lit(_LARGE_VALUE_THRESHOLD), rows.select(VECTOR_COL).first()[0].size
            )
        )
        weight = F.lit(added_variance * n_rows / _LARGE_VALUE_THRESHOLD**2)
        synthetic_df = rows.sparkSession.range(1, numPartitions=1).select(
            F.lit(0), values, weight
        )
        weighted_df = rows.select(
            task.label, VECTOR_COL, F.lit(1.0).alias(WEIGHT_COL)
        ).union(synthetic_df)
        return EstimatorLearner(self.estimator.copy().setWeightCol(WEIGHT_COL)).fit(
            weighted_df, task, counts
        )


def make_linear_text_learner(
    reg_param: float = 0.01, tolerance: float = 1e-4
) -> EstimatorLearner:
    """Create a ridge logistic regression for hashed tokens that runs to convergence. Rare tokens are not scaled up."""
    ridge = LogisticRegression(
        regParam=reg_param, maxIter=2**31 - 1, standardization=False, tol=tolerance
    )
    return RidgeLearner(ridge)


def choose_num_partitions(spark: SparkSession, values: int) -> int:
    """Return the number of partitions to train with, given the total number of feature values."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(n_cores, values // _MIN_VALUES_PER_TASK),
        math.ceil(values / _MAX_VALUES_PER_TASK),
    )


def _repartition_for_training(
    encoded_df: DataFrame,
    task: TaskSpec,
    encoding: Encoding,
    n_rows: int,
    concurrency: int = 1,
) -> DataFrame:
    """Repartition and sort by key, so that seeded training does not depend on the input partitioning.

    Each task has a fixed overhead at every level of every tree, so partitions that would only queue for a core are
    merged as far as the size limit allows. Merged partitions hold whole groups unless that would cause skew, because
    a group's similar rows are faster to aggregate consecutively.
    """
    spark = encoded_df.sparkSession
    partition_cols = task.keys
    n_partitions = choose_num_partitions(spark, n_rows * encoding.values_per_row)
    n_cores = math.ceil(spark.sparkContext.defaultParallelism / concurrency)
    n_merged = n_cores * math.ceil(
        n_rows * encoding.bytes_per_row / (n_cores * _MAX_BYTES_PER_TASK)
    )
    if 0 < n_merged < n_partitions:
        n_partitions = n_merged
        max_group_size = (
            encoded_df.groupBy(task.group).count().agg(F.max("count")).first()[0]
        )
        partition_cols = (
            [task.group]
            if max_group_size <= _MAX_GROUP_SHARE * n_rows / n_partitions
            else task.keys
        )
    return checkpoint(
        encoded_df.repartition(n_partitions, *partition_cols).sortWithinPartitions(
            *task.keys
        )
    )


@dataclass(frozen=True)
class FoldedData:
    """Labelled rows with a ``fold`` column, encoded once and partitioned for training.

    The ``after_split`` hook can transform each fold's training and validation rows, for example to resample them.
    """

    rows: DataFrame
    task: TaskSpec
    encoding: Encoding
    folds: Sequence[int]
    after_split: SplitHook | None = None
    n_rows: int = 0

    @classmethod
    def encode(
        cls,
        labelled_df: DataFrame,
        task: TaskSpec,
        encoding: Encoding,
        folds: Sequence[int],
        after_split: SplitHook | None = None,
        concurrency: int = 1,
    ) -> FoldedData:
        """Encode and checkpoint to shared storage. Cores are divided among ``concurrency`` datasets trained at once."""
        encoded_df = ensure_encoded(
            labelled_df, encoding, [*task.keys, task.label, "fold"]
        )
        n_rows = labelled_df.count()
        rows = _repartition_for_training(
            encoded_df, task, encoding, n_rows, concurrency
        )
        return cls(rows, task, encoding, folds, after_split, n_rows)

    def split(self, fold: int) -> tuple[DataFrame, DataFrame]:
        """Return the training and validation rows for a fold."""
        splits = split_fold(self.rows, fold)
        return self.after_split(*splits) if self.after_split else splits

    def fit(
        self, fold: int, learner: Learner, default_score: float | None = 0.5
    ) -> FoldModel:
        """Fit the encoding and the model on the other folds, using this fold's rows for evaluation only.

        If the training set has a single class, the model predicts that class; if it is empty, ``default_score``.
        """
        train_df, valid_df = self.split(fold)
        counts = ClassCounts.of(train_df, self.task.label)
        model = FoldModel(
            self.encoding,
            details={"train_rows": sum(counts)},
            fitted=self.encoding.fit(train_df),
        )
        if not all(counts):
            return replace(
                model,
                constant=float(counts.positives > 0) if any(counts) else default_score,
            )
        if self.after_split:
            train_df = _repartition_for_training(
                train_df, self.task, self.encoding, sum(counts)
            )
        classifier, fit_details = learner.fit(
            model.inputs(train_df), self.task, counts, model.inputs(valid_df)
        )
        return replace(
            model, classifier=classifier, details=fit_details | model.details
        )

    def fit_all(
        self, learner: Learner, default_score: float | None = 0.5
    ) -> dict[int, FoldModel]:
        """Fit one model per fold. Each fit is a distributed job.

        Each fit caches its own copy of the rows and rereads any spilled data from disk on every iteration, so the
        number of concurrent folds is limited by the available storage memory.
        """
        spark = self.rows.sparkSession
        bytes_per_fit = self.n_rows * self.encoding.bytes_per_row
        concurrency = min(
            max(storage_memory(spark) // max(bytes_per_fit, 1), 1),
            _MAX_CONCURRENT_FOLDS,
        )
        models = map_concurrently(
            spark,
            lambda fold: self.fit(fold, learner, default_score),
            self.folds,
            concurrency,
        )
        return dict(zip(self.folds, models, strict=True))
