"""Score document quality with fixed rules and a calibrated classifier trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentloom.llm.arrays import chunk_text_batches
from talentloom.llm.corpus import Batches, StepStore, map_batches, select_texts
from talentloom.llm.hashed_linear import (
    HashedFeatures,
    LinearModel,
    fit_linear,
    log_loss,
    minimize,
    sample_examples,
    sigmoid,
)
from talentloom.llm.text_signals import (
    SYMBOLS,
    TextSignals,
    character_ngrams,
    shape_ngrams,
    word_ngrams,
)

FEATURES = HashedFeatures((word_ngrams, shape_ngrams, character_ngrams))


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds.

    Labels are smoothed with one pseudo-count per class, so separable classes still give a finite slope. Returns the
    identity transform if a class is missing or the margins do not increase with the label.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if n_positive == 0 or n_negative == 0 or np.ptp(margins) == 0:
        return 1.0, 0.0
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_gradients = log_loss(design_matrix @ params, targets)
        return loss, logit_gradients @ design_matrix

    slope, intercept = minimize(objective, 2, 1e-10)
    return (slope, intercept) if slope > 0 else (1.0, 0.0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5000,
    features: HashedFeatures = FEATURES,
) -> LinearModel:
    """Train a calibrated quality classifier on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, where 1 means good. A quarter of the texts is held out for calibration,
    with duplicate texts assigned to the same split. Labels other than 0 and 1 are ignored, and multiple labels for a
    document are averaged. With no labels, the model predicts a probability of 0.5 for every document.
    """
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    with StepStore(docs.sparkSession) as steps:
        examples = steps.store(sample_examples(docs, targets, max_rows))
        model = fit_linear(examples.filter(~is_held_out), features)

        def score_batches(batches: Batches):
            for chunk in chunk_text_batches(batches):
                yield {
                    "margin": model.margins(TextSignals(chunk["text"])),
                    "target": chunk["target"],
                }

        scored = map_batches(
            examples.filter(is_held_out), score_batches, "margin double, target double"
        ).toArrow()
    return model.rescaled(
        *platt_scaling(scored["margin"].to_numpy(), scored["target"].to_numpy())
    )


def score_quality(
    docs: DataFrame,
    model: LinearModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and a score for every document in one pass, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line), ``n_repeat_words`` (words in 5-grams that occur more than once),
    ``base_failed`` (too short or too repetitive), ``kept`` and the model's ``probability`` that the text is good.
    Words are split on whitespace. Null or empty texts have counts of 0 and therefore fail.
    """

    def compute_metrics(batches: Batches):
        for chunk in chunk_text_batches(batches):
            signals = TextSignals(chunk["text"])
            yield {
                "doc_id": chunk["doc_id"],
                "n_words": signals.words.counts,
                "word_chars": signals.word_chars,
                "n_symbols": signals.words.count_bytes(SYMBOLS),
                "n_dup_lines": signals.lines[1],
                "n_repeat_words": signals.repeat_words,
                "probability": sigmoid(model.margins(signals)),
            }

    long_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics = map_batches(
        select_texts(docs),
        compute_metrics,
        "".join(f"{name} long, " for name in long_columns) + "probability double",
    )
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    fails_rules = (F.col("n_words") < thresholds.min_words) | is_repetitive
    passes_filter = ~fails_rules & (F.col("probability") >= thresholds.min_probability)
    return metrics.select(
        *long_columns,
        fails_rules.alias("base_failed"),
        passes_filter.alias("kept"),
        "probability",
    )
