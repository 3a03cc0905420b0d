"""MLlib gradient-boosted trees with early stopping on log loss or AUC."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import Any, Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.functions.numbers import log_loss
from talentloom.models.encoding import VECTOR_COL
from talentloom.models.training import (
    WEIGHT_COL,
    ClassCounts,
    FitResult,
    TaskSpec,
    split_holdout,
)
from talentloom.operators.column_auc import auc_by_column
from talentloom.operators.metrics import roc_auc
from talentloom.operators.relational import union_with_tag
from talentloom.runtime import kept_on_disk, repartition_for_parallelism

LOSS_CURVES = ("train_loss", "valid_loss")
AUC_CURVES = ("fit_auc", "stop_auc", "fold_auc")

# The loss can keep decreasing by ever smaller amounts when trees cannot split or the classes are separable. Treat it as
# converged once the relative gain per round drops below _CONVERGED_MIN_GAIN times the learning rate, or the loss drops
# below _CONVERGED_LOSS times the label entropy.
_CONVERGED_MIN_GAIN = 1e-4
_CONVERGED_LOSS = 0.01

# Bounds on the number of rounds in a new training attempt, as multiples of the previous attempt.
_MIN_GROWTH_FACTOR = 1.5
_MAX_GROWTH_FACTOR = 4.5


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted tree learner and its hyperparameters.

    Early stopping uses a holdout of ``stopping_share`` of the training groups, so the validation fold does not
    influence the number of rounds. Boosting stops once ``stop_on`` has not improved for ``patience`` rounds, and the
    best round is kept. Extra rounds have usually been trained by then, and are also considered unless
    ``strict_patience`` is set. With ``balance_classes``, positives and negatives have the same total weight.

    MLlib takes plain gradient steps rather than Newton steps. These are small when positives are rare,
    so the default learning rate is higher than in other libraries.
    """

    max_depth: int = 3
    learning_rate: float = 0.25
    min_leaf_rows: int = 50
    row_share: float = 1.0
    feature_share: float = 0.5
    max_rounds: int = 10_000
    stop_on: Literal["logloss", "auc"] | None = "logloss"
    patience: int = 5
    strict_patience: bool = False
    stopping_share: float = 0.2
    balance_classes: bool = False
    seed: int = 42

    def __post_init__(self):
        if self.stop_on not in ("logloss", "auc", None) or self.patience < 1:
            raise ValueError(
                "Boosting stops on 'logloss', on 'auc' or not at all, and waits for at least one round."
            )

    def describe(self) -> dict[str, Any]:
        """Return the hyperparameters to save with a run."""
        return asdict(self)

    def fit(
        self,
        rows: DataFrame,
        task: TaskSpec,
        counts: ClassCounts,
        valid_df: DataFrame | None = None,
    ) -> FitResult:
        """Fit the model and report the rounds kept and trained, the positive class weight and the early stopping curve.

        With ``valid_df``, the details also include the training and validation ``LOSS_CURVES`` for the kept rounds.
        When stopping on AUC, they then include all three ``AUC_CURVES``, up to the round at which training stopped.
        """
        positive_weight = (
            counts.negatives / counts.positives if self.balance_classes else 1.0
        )
        train_df = rows.withColumn(
            WEIGHT_COL, F.when(F.col(task.label) == 1, positive_weight).otherwise(1.0)
        )
        holdout_df = train_df.limit(0)
        input_cols = [task.label, WEIGHT_COL, VECTOR_COL]
        if self.stop_on is not None:
            train_df, holdout_df = split_holdout(
                train_df, task, self.stopping_share, self.seed
            )
        # Persist the inputs: MLlib makes several passes per attempt and would filter and encode the rows on each one.
        with kept_on_disk(train_df.select(input_cols)) as train_df, kept_on_disk(
            holdout_df.select(input_cols)
        ) as holdout_df:
            if self.stop_on is None:
                full_model, details = self._grow(train_df, task, self.max_rounds), {
                    "rounds": self.max_rounds
                }
            else:
                full_model, details = self._stop_early(
                    train_df, holdout_df, task, counts
                )
            model = truncate_model(rows.sparkSession, full_model, details["rounds"])
            if valid_df is not None:
                details["train_loss"] = compute_loss_curve(model, train_df)
                details["valid_loss"] = (
                    [] if valid_df.isEmpty() else compute_loss_curve(model, valid_df)
                )
                if self.stop_on == "auc":
                    details |= compute_auc_curves(
                        full_model,
                        {"fit_auc": train_df, "fold_auc": valid_df},
                        task.label,
                    )
        return model, {**details, "positive_weight": positive_weight}

    def _grow(
        self, rows: DataFrame, task: TaskSpec, rounds: int
    ) -> GBTClassificationModel:
        return GBTClassifier(
            featuresCol=VECTOR_COL,
            labelCol=task.label,
            weightCol=WEIGHT_COL,
            predictionCol="",
            maxIter=rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
        ).fit(rows)

    def _stop_early(
        self,
        train_df: DataFrame,
        holdout_df: DataFrame,
        task: TaskSpec,
        counts: ClassCounts,
    ) -> FitResult:
        """Return the model up to the stopping round, with the best round as ``rounds`` in the details.

        MLlib supports neither patience nor warm starts. If the holdout metric has not plateaued, the model is retrained
        from scratch with more rounds, estimated from the metric curve.
        """
        entropy = -sum(
            count / sum(counts) * math.log(count / sum(counts)) for count in counts
        )
        min_gain = _CONVERGED_MIN_GAIN * self.learning_rate
        attempts = [min(self.patience + max(self.patience // 2, 15), self.max_rounds)]
        while True:
            model = self._grow(train_df, task, attempts[-1])
            if self.stop_on == "auc":
                curves = compute_auc_curves(model, {"stop_auc": holdout_df}, task.label)
                scores = [auc or 0.0 for auc in curves["stop_auc"]]
            else:
                curves = {
                    "stop_loss": compute_loss_curve(model, holdout_df, weighted=True)
                }
                scores = [
                    -max(loss, _CONVERGED_LOSS * entropy)
                    for loss in curves["stop_loss"]
                ]
            best_round = find_best_round(
                scores, self.patience, 0.0 if self.stop_on == "auc" else min_gain
            )
            if (
                stop_round := min(best_round + self.patience, self.max_rounds)
            ) <= attempts[-1]:
                break
            attempts.append(
                min(next_attempt(scores, self.patience, min_gain), self.max_rounds)
            )
        stop_round = stop_round if self.strict_patience else attempts[-1]
        details = {
            "rounds": scores.index(max(scores[:stop_round])) + 1,
            "attempts": attempts,
        }
        details |= {name: curve[:stop_round] for name, curve in curves.items()}
        return truncate_model(train_df.sparkSession, model, stop_round), details


def next_attempt(scores: Sequence[float], patience: int, min_gain: float) -> int:
    """Estimate how many rounds to train next when the score curve has not plateaued.

    Gains tend to decay geometrically, at a rate estimated from the last two thirds of the curve. The curve is expected
    to plateau once the relative gain per round drops below ``min_gain``.
    """
    running_best = list(accumulate(scores, max))
    window = len(scores) // 3
    prev_gain = running_best[-1 - window] - running_best[-1 - 2 * window]
    last_gain = running_best[-1] - running_best[-1 - window]
    gain_threshold = min_gain * abs(running_best[-1]) * window
    if last_gain <= gain_threshold:
        remaining_rounds = 0.0
    elif last_gain >= prev_gain:
        remaining_rounds = math.inf
    else:
        remaining_rounds = (
            window
            * math.log(gain_threshold / last_gain)
            / math.log(last_gain / prev_gain)
        )
    estimated_rounds = (
        running_best.index(running_best[-1]) + 1 + remaining_rounds + patience
    )
    return math.ceil(
        min(
            max(estimated_rounds, _MIN_GROWTH_FACTOR * len(scores)),
            _MAX_GROWTH_FACTOR * len(scores),
        )
    )


def find_best_round(
    scores: Sequence[float], patience: int, min_gain: float = 0.0
) -> int:
    """Return the best round (1-based), stopping once ``patience`` rounds fail to beat it by ``min_gain`` per round."""
    best_index = 0
    for index, score in enumerate(scores):
        if index - best_index > patience:
            break
        if score - scores[best_index] > min_gain * abs(scores[best_index]) * (
            index - best_index
        ):
            best_index = index
    return best_index + 1


def truncate_model(
    spark: SparkSession, model: GBTClassificationModel, rounds: int
) -> GBTClassificationModel:
    """Truncate the model to its first ``rounds`` trees. PySpark has no API for this, so the JVM class is used."""
    java_model = model._java_obj
    truncated = spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        model.uid,
        java_model.trees()[:rounds],
        java_model.treeWeights()[:rounds],
        model.numFeatures,
        model.numClasses,
    )
    return GBTClassificationModel(truncated).copy(model.extractParamMap())


def compute_loss_curve(
    model: GBTClassificationModel, rows: DataFrame, weighted: bool = False
) -> list[float]:
    """Return the mean log loss on ``rows`` after each round. MLlib reports twice the log loss, so it is halved."""
    return [
        loss / 2
        for loss in model.evaluateEachIteration(
            rows if weighted else rows.withColumn(WEIGHT_COL, F.lit(1.0))
        )
    ]


def extract_leaf_log_odds(model: GBTClassificationModel) -> list[list[float]]:
    """Return each leaf's log-odds contribution, per tree. MLlib's debug string lists the leaves in order and in full."""
    trees = re.split(r"Tree \d+ \(weight", model.toDebugString)[1:]
    tree_leaves = (re.findall(r"Predict: (\S+)", tree) for tree in trees)
    return [
        [2 * weight * float(leaf) for leaf in leaves]
        for weight, leaves in zip(model.treeWeights, tree_leaves, strict=True)
    ]


def _make_staged_margin_scorer(
    model: GBTClassificationModel,
) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that maps each row's leaf indices (one per tree) to its log odds after every round."""
    log_odds = extract_leaf_log_odds(model)
    leaf_values = np.concatenate(log_odds)
    tree_offsets = np.cumsum([0, *map(len, log_odds)])[:-1]

    def compute_margins(paths: pa.Array) -> np.ndarray:
        return leaf_values[
            paths.flatten().to_numpy().reshape(len(paths), len(tree_offsets))
            + tree_offsets
        ].cumsum(axis=1)

    return compute_margins


def _with_leaf_indices(
    model: GBTClassificationModel, df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    leaf_df = model.copy().setLeafCol("_path").transform(df)
    return leaf_df.select(
        *keep, vector_to_array(F.col("_path")).cast("array<int>").alias("_path")
    )


def staged_margins(
    model: GBTClassificationModel, df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the log-odds ``margin`` after each ``round_no`` (1-based), with the ``keep`` columns and ``n_rows``.

    Each tree is traversed once per row. Rows with the same ``keep`` values and leaves are grouped and counted before
    being exploded into rounds. Spark SQL has no cumulative sum over an array, so it is computed in NumPy.
    """
    compute_margins = _make_staged_margin_scorer(model)

    @F.arrow_udf("array<double>")
    def margins_udf(paths: pa.Array) -> pa.Array:
        margins = compute_margins(paths)
        return pa.FixedSizeListArray.from_arrays(
            margins.ravel(), margins.shape[1]
        ).cast(pa.list_(pa.float64()))

    leaf_df = _with_leaf_indices(model, df, keep)
    paths = repartition_for_parallelism(
        leaf_df.groupBy(*keep, "_path").agg(F.count("*").alias("n_rows")),
        [*keep, "_path"],
    )
    staged_df = paths.select(
        *keep, "n_rows", F.posexplode(margins_udf("_path")).alias("round_no", "margin")
    )
    return staged_df.withColumn("round_no", F.col("round_no") + 1)


def compute_round_metrics(
    staged_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean log ``loss`` and ``auc`` per group and round from the output of :func:`staged_margins`."""
    extra_aggs = {
        "_loss": F.sum(F.col("n_rows") * log_loss(F.col("margin"), F.col(label)))
    }
    return roc_auc(
        staged_df, "margin", label, [*by, "round_no"], extra_aggs, copies="n_rows"
    ).select(
        *by,
        "round_no",
        F.try_divide("_loss", F.col("positives") + F.col("negatives")).alias("loss"),
        "auc",
    )


def compute_auc_curves(
    model: GBTClassificationModel, datasets: Mapping[str, DataFrame], label: str
) -> dict[str, list]:
    """Return the exact AUC after each round for each named dataset. The AUC is None if a class is missing."""
    rows = union_with_tag(
        dict(enumerate(df.select(label, VECTOR_COL) for df in datasets.values())),
        "_set",
    )
    paths = _with_leaf_indices(model, rows, ["_set", label]).toDF(
        "group", "label", "path"
    )
    compute_margins = _make_staged_margin_scorer(model)
    rounds = model.getNumTrees
    auc_df = auc_by_column(paths, lambda batch: compute_margins(batch["path"]), rounds)
    aucs = {
        (group, column): auc
        for group, column, auc in auc_df.select("group", "column", "auc").collect()
    }
    return {
        name: [aucs.get((group, column)) for column in range(rounds)]
        for group, name in enumerate(datasets)
    }
