from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from talentloom.llm.hashed_linear import HashedFeatures, fit_linear, sigmoid
from talentloom.llm.text_signals import TextSignals, word_ngrams
from talentloom.runtime import create_local_df

FEATURES = HashedFeatures((word_ngrams,), bits=16)
PENALTY = 1e-2


@pytest.fixture(scope="module")
def examples():
    """Return texts from a six-word vocabulary, with soft labels that rise with one word's frequency. Two are blank."""
    rng = np.random.default_rng(4)
    texts = [
        rng.choice(list("abcdef"), 3 + n % 40, p=rng.dirichlet([1] * 6)).tolist()
        for n in range(120)
    ]
    rows = [
        (n, " ".join(text), min(3 * text.count("a") / len(text), 1.0))
        for n, text in enumerate(texts)
    ]
    return [*rows, (200, "", 0.0), (201, " \n", 0.25)]


def fitted_probabilities(spark, examples, **fit_kwargs):
    train_df = create_local_df(
        spark, examples, "doc_id long, text string, target double"
    )
    model = fit_linear(train_df, FEATURES, PENALTY, **fit_kwargs)
    return sigmoid(
        model.margins(TextSignals(pa.array([text for _, text, _ in examples])))
    )


def newton_probabilities(examples):
    """Return reference probabilities from a Newton's method fit on dense, unhashed unigram and bigram features."""
    rows = []
    for _, text, _ in examples:
        ngram_lists = (text.split(), list(pairwise(text.split())))
        rows.append(
            {
                ngram: count / (len(ngrams) + 10)
                for ngrams in ngram_lists
                for ngram, count in Counter(ngrams).items()
            }
        )
    vocabulary = list({ngram: None for row in rows for ngram in row})
    design = np.array(
        [[*(row.get(ngram, 0) for ngram in vocabulary), 1] for row in rows]
    )
    targets = np.array([target for *_, target in examples])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design / len(
            rows
        ) + PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - targets) / len(rows) + PENALTY * weights
        )
    return sigmoid(design @ weights)


def test_distributed_fit_matches_single_task_fit(spark, examples):
    distributed_probs = fitted_probabilities(spark, examples, rows_per_task=20)
    assert distributed_probs == pytest.approx(
        fitted_probabilities(spark, examples, rows_per_task=1000), abs=1e-9
    )
    assert np.ptp(distributed_probs) > 0.2


def test_fit_converges_to_dense_solver_optimum(spark, examples):
    converged_probs = fitted_probabilities(
        spark, examples, rows_per_task=60, tolerance=1e-11
    )
    assert converged_probs == pytest.approx(newton_probabilities(examples), abs=1e-4)
