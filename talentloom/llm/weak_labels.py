"""A document quality classifier trained with weak supervision instead of manual labels.

Several overlapping heuristics (labelling functions) vote on every document. A label model, fitted by
expectation-maximisation on their agreement across the corpus, estimates how each votes on good and bad documents. Its
posterior probability that a document is good is then used as a soft label to train a linear model on hashed features.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from talentloom.llm.arrays import chunk_text_batches
from talentloom.llm.corpus import Batches, StepStore, map_batches, select_texts
from talentloom.llm.hashed_linear import (
    HashedFeatures,
    LinearModel,
    fit_linear,
    sample_examples,
    sigmoid,
)
from talentloom.llm.text_signals import (
    PUNCTUATION,
    SYMBOLS,
    TextSignals,
    byte_table,
    shape_ngrams,
    word_ngrams,
)
from talentloom.runtime import create_local_df

BAD, ABSTAIN, GOOD = range(3)
FEATURES = HashedFeatures((word_ngrams, shape_ngrams))

# The label model reads only one count per vote pattern, so this caps its input at 3**12 = 531,441 rows.
MAX_LABELLING_FUNCTIONS = 12

_CAPITALS = byte_table(string.ascii_uppercase)
_EXCLAMATIONS = byte_table("!?")
_UNUSUAL_ENDINGS = byte_table("!#$%&*+/<=>@\\^_`|~")


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes good if ``measure`` is below ``good_below``, bad if above ``bad_above``, else abstains."""

    name: str
    measure: Callable[[TextSignals], np.ndarray]
    good_below: float
    bad_above: float

    def votes(self, signals: TextSignals) -> np.ndarray:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` for each text."""
        values = self.measure(signals)
        return np.select(
            [values < self.good_below, values > self.bad_above], [GOOD, BAD], ABSTAIN
        )


# The denominators are smoothed so that one unusual word or character cannot inflate the ratio of a very short text.
def _rate_per_word(signals: TextSignals, counts: np.ndarray) -> np.ndarray:
    return counts / (signals.words.counts + 2)


def _word_fraction(signals: TextSignals, mask: np.ndarray) -> np.ndarray:
    return _rate_per_word(signals, signals.count_words(mask))


def _character_fraction(signals: TextSignals, lookup_table: bytes) -> np.ndarray:
    return signals.words.count_bytes(lookup_table) / (signals.word_chars + 10)


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", lambda s: _rate_per_word(s, s.words.count_bytes(SYMBOLS)), 0.1, 0.25
    ),
    LabellingFunction(
        "exclamations",
        lambda s: _rate_per_word(s, s.words.count_bytes(_EXCLAMATIONS)),
        0.15,
        0.4,
    ),
    LabellingFunction(
        "punctuation", lambda s: _character_fraction(s, PUNCTUATION), 0.12, 0.2
    ),
    LabellingFunction(
        "capitals", lambda s: _character_fraction(s, _CAPITALS), 0.2, 0.4
    ),
    LabellingFunction(
        "non_words", lambda s: _word_fraction(s, s.starts_with(PUNCTUATION)), 0.1, 0.25
    ),
    LabellingFunction(
        "odd_endings",
        lambda s: _word_fraction(s, s.ends_with(_UNUSUAL_ENDINGS)),
        0.1,
        0.3,
    ),
    LabellingFunction(
        "stutter", lambda s: _word_fraction(s, s.echoes == 1), 0.12, 0.25
    ),
    LabellingFunction("echoes", lambda s: _word_fraction(s, s.echoes > 0), 0.2, 0.33),
    LabellingFunction(
        "repeated_phrases", lambda s: _rate_per_word(s, s.repeat_words), 0.3, 0.6
    ),
    LabellingFunction(
        "repeated_lines", lambda s: s.lines[1] / (s.lines[0] + 2), 0.3, 0.6
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Naive Bayes model with ``prior[class]`` and ``rates[class, function, vote]``. Class 0 is bad and 1 is good."""

    prior: np.ndarray
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each row of votes, assuming the labelling functions are independent given the class."""
        log_likelihood_ratio = np.log(self.rates[1] / self.rates[0])[
            np.arange(votes.shape[1]), votes
        ].sum(axis=1)
        return sigmoid(np.log(self.prior[1] / self.prior[0]) + log_likelihood_ratio)

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.prior[:, None, None] * self.rates
        return (joint[0, :, BAD] + joint[1, :, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(0, 2)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct rows of ``votes``, weighted by document ``counts``.

    P(good) is initialized to 1/3 for one bad vote and to nearly 0 for two or more. This fixes which class is the good
    one, and keeps low-quality text that few labelling functions detect out of that class. Additive smoothing with one
    pseudo-document per class keeps all rates above 0.
    """
    one_hot_votes = np.eye(3)[votes]
    p_good = 3.0 ** -np.square(np.count_nonzero(votes == BAD, axis=1))
    while True:
        weights = np.array([1 - p_good, p_good]) * counts
        vote_counts = np.tensordot(weights, one_hot_votes, 1) + 1 / 3
        model = LabelModel(
            (weights.sum(axis=1) + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        p_good, prev_p_good = model.posterior(votes), p_good
        if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
            return model


def encode_vote_patterns(
    docs: DataFrame, labelling_functions: Sequence[LabellingFunction]
) -> DataFrame:
    """Return ``doc_id`` and ``pattern``, the votes encoded as a base-3 integer, for documents that have a word."""

    def label_batches(batches: Batches):
        for chunk in chunk_text_batches(batches):
            signals = TextSignals(chunk["text"])
            pattern = sum(
                lf.votes(signals) * 3**i for i, lf in enumerate(labelling_functions)
            )
            has_words = signals.words.counts > 0
            yield {
                "doc_id": chunk["doc_id"].filter(has_words),
                "pattern": pattern[has_words],
            }

    return map_batches(select_texts(docs), label_batches, "doc_id long, pattern long")


def train_from_weak_labels(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_rows: int = 5000,
    features: HashedFeatures = FEATURES,
) -> tuple[LinearModel, LabelModel]:
    """Train and return the quality scorer and the label model that produced its soft labels.

    The label model is fitted on the votes for all documents. The scorer is trained on a sample of at most ``max_rows``.
    """
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"There must be 1 to {MAX_LABELLING_FUNCTIONS} labellers.")
    spark = docs.sparkSession
    with StepStore(spark) as steps:
        votes_df = steps.store(encode_vote_patterns(docs, labelling_functions))
        patterns, counts = (
            np.array(sorted(votes_df.groupBy("pattern").count().collect()), np.int64)
            .reshape(-1, 2)
            .T
        )
        votes = patterns[:, None] // 3 ** np.arange(len(labelling_functions)) % 3
        label_model = fit_label_model(votes, counts)
        posteriors = zip(
            patterns.tolist(), label_model.posterior(votes).tolist(), strict=True
        )
        targets_df = votes_df.join(
            create_local_df(spark, posteriors, "pattern long, target double"), "pattern"
        )
        return (
            fit_linear(
                steps.store(sample_examples(docs, targets_df, max_rows)), features
            ),
            label_model,
        )


def classify_quality(
    docs: DataFrame, scorer: LinearModel, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``kept`` (``score >= min_score``). Texts without words score 0."""

    def classify_batches(batches: Batches):
        for chunk in chunk_text_batches(batches):
            signals = TextSignals(chunk["text"])
            score = np.where(
                signals.words.counts > 0, sigmoid(scorer.margins(signals)), 0.0
            )
            yield {
                "doc_id": chunk["doc_id"],
                "score": score,
                "kept": score >= min_score,
            }

    return map_batches(
        select_texts(docs), classify_batches, "doc_id long, score double, kept boolean"
    )
