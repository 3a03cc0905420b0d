"""Logistic regression over hashed n-grams, fitted on a sample and applied to batches of texts.

MLlib's optimiser scales every column to unit variance, which works poorly for rare n-gram frequencies, and it does not
support soft labels. Instead, examples are materialized once as sparse rows, and each L-BFGS iteration sums the losses
and gradients computed per partition. The fitted model does not depend on the number of partitions.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_utf8,
    row_sums,
    offsets_to_row_indices,
    chunk_text_batches,
)
from talentloom.llm.corpus import Batches, StepStore, map_batches, select_texts
from talentloom.llm.text_signals import FeatureFamily, TextSignals

# Added to a text's n-gram count in each feature family, so that very short texts give only weak evidence.
_SMOOTHING = 10

# Each training task returns one gradient, so this limits the data collected to the driver per iteration.
_MAX_TASKS = 32


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean log loss for targets in [0, 1], and its gradient with respect to the margins."""
    return np.mean(np.logaddexp(0, margins) - targets * margins), (
        sigmoid(margins) - targets
    ) / len(targets)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    tolerance: float,
) -> np.ndarray:
    """Minimize a strictly convex ``objective`` with L-BFGS, starting from the origin.

    ``objective`` returns its value and gradient. Stops when a step's relative improvement is at most ``tolerance``.
    """
    params = np.zeros(n_params)
    history = deque(maxlen=10)
    value, gradient = objective(params)
    while True:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if not value - trial[0] > tolerance * value:
            return params + step
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial


@dataclass(frozen=True)
class HashedFeatures:
    """Relative n-gram frequencies, normalized per feature family and hashed into ``2^bits`` columns."""

    extractors: tuple[Callable[[TextSignals], Iterator[FeatureFamily]], ...]
    bits: int = 17

    def columns(
        self, signals: TextSignals
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each family, yield the n-grams' column indices, the text offsets and each text's normalization factor."""
        for extract in self.extractors:
            for hashes, offsets in extract(signals):
                yield (hashes >> (64 - self.bits)).view(np.int64), offsets, 1 / (
                    np.diff(offsets) + _SMOOTHING
                )

    def matrix(self, signals: TextSignals) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the texts as sparse rows: column indices, values and the number of entries per row."""
        flat_indices, values = [], []
        for columns, offsets, scale in self.columns(signals):
            flat_indices.append(offsets_to_row_indices(offsets) << self.bits | columns)
            values.append(np.repeat(scale, np.diff(offsets)))
        unique_indices, inverse = np.unique(
            np.concatenate(flat_indices), return_inverse=True
        )
        sizes = np.bincount(
            unique_indices >> self.bits, minlength=len(signals.words.counts)
        )
        return (
            unique_indices % (1 << self.bits),
            np.bincount(inverse, np.concatenate(values)),
            sizes,
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model over hashed features. Its size is fixed, so it can be serialized with each task."""

    features: HashedFeatures
    weights: np.ndarray
    bias: float

    def margins(self, signals: TextSignals) -> np.ndarray:
        """Return each text's log odds by summing n-gram weights directly, without building a feature vector."""
        families = self.features.columns(signals)
        return self.bias + sum(
            row_sums(self.weights[columns], offsets, float) * scale
            for columns, offsets, scale in families
        )

    def rescaled(self, slope: float, intercept: float) -> LinearModel:
        """Return a model whose margins are ``slope * margin + intercept``."""
        return LinearModel(
            self.features, self.weights * slope, self.bias * slope + intercept
        )


def sample_examples(docs: DataFrame, targets: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``target`` for a hash-based sample of at most ``max_rows`` of ``targets``."""
    sampled_targets = targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    examples = select_texts(docs).join(F.broadcast(sampled_targets), "doc_id")
    return examples.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.avg("target").alias("target")
    )


def _build_sparse_features(examples: DataFrame, features: HashedFeatures) -> DataFrame:
    """Return each example's ``target``, with its sparse ``columns`` and ``values`` packed as 32-bit numbers."""

    def encode(batches: Batches):
        for chunk in chunk_text_batches(batches):
            columns, values, sizes = features.matrix(TextSignals(chunk["text"]))
            yield {
                "columns": to_binary_array(
                    columns.astype("<i4").tobytes(), sizes_to_offsets(4 * sizes)
                ),
                "values": to_binary_array(
                    values.astype("<f4").tobytes(), sizes_to_offsets(4 * sizes)
                ),
                "target": chunk["target"],
            }

    return map_batches(examples, encode, "columns binary, values binary, target double")


def _loss_and_gradient(
    features_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total loss over the sparse rows, and its gradient. The last weight is the bias."""

    def aggregate_partition(batches: Batches):
        total_loss, gradient = 0.0, np.zeros(len(weights))
        for batch in batches:
            column_bytes, byte_offsets = flatten_utf8(batch["columns"])
            columns = np.frombuffer(column_bytes, "<i4")
            values = np.frombuffer(flatten_utf8(batch["values"])[0], "<f4")
            margins = (
                row_sums(weights[columns] * values, byte_offsets // 4, float)
                + weights[-1]
            )
            loss, margin_grads = (
                len(batch) * mean
                for mean in log_loss(margins, batch["target"].to_numpy())
            )
            total_loss += loss
            gradient += np.bincount(
                columns,
                np.repeat(margin_grads, np.diff(byte_offsets) // 4) * values,
                len(weights),
            )
            gradient[-1] += margin_grads.sum()
        yield {"loss": [total_loss], "gradient": [gradient.tobytes()]}

    partial_sums = map_batches(
        features_df, aggregate_partition, "loss double, gradient binary"
    ).collect()
    return sum(row.loss for row in partial_sums), sum(
        np.frombuffer(row.gradient) for row in partial_sums
    )


def fit_linear(
    examples: DataFrame,
    features: HashedFeatures,
    l2_penalty: float = 1e-5,
    rows_per_task: int = 1000,
    tolerance: float = 1e-4,
) -> LinearModel:
    """Fit logistic regression on materialized examples, whose ``target`` is the probability that the text is good.

    If there are no examples, all of the model's margins are 0.
    """
    n_params = (1 << features.bits) + 1
    n_examples = examples.count()
    if n_examples == 0:
        return LinearModel(features, np.zeros(n_params - 1), 0.0)
    n_partitions = min(-(-n_examples // rows_per_task), _MAX_TASKS)
    with StepStore(examples.sparkSession) as steps:
        partitioned_df = examples.repartitionById(
            n_partitions, F.hash("doc_id")
        ).sortWithinPartitions("doc_id")
        features_df = steps.store(
            _build_sparse_features(partitioned_df, features)
        ).coalesce(n_partitions)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _loss_and_gradient(features_df, weights)
            return (
                loss / n_examples + l2_penalty * (weights @ weights) / 2,
                gradient / n_examples + l2_penalty * weights,
            )

        fitted_weights = minimize(objective, n_params, tolerance)
    return LinearModel(features, fitted_weights[:-1], fitted_weights[-1])
