from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from talentloom.llm import weak_labels
from talentloom.llm.corpus import table
from talentloom.llm.hashed_linear import sigmoid
from talentloom.llm.quality_rules import (
    score_quality,
    platt_scaling,
    train_quality_model,
)
from tests.llm.corpora import (
    make_partitioned_df,
    make_corrupted_text,
    make_edge_case_rows,
    make_prose,
    drop_null_ids,
)
from tests.support import get_sample_dir

LABELS_SCHEMA = "doc_id long, quality int"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def make_mixed_quality_docs(start_id, count):
    """Return (doc_id, text) rows in which every fifth document is corrupted."""
    doc_ids = range(start_id, start_id + count)
    return [
        (
            n,
            (
                make_corrupted_text(n // 5, 30 + n % 90)
                if n % 5 == 0
                else make_prose(n, 12 + n % 150)
            ),
        )
        for n in doc_ids
    ]


def expected_base_counts(doc_id, text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return (
        doc_id,
        len(words),
        *counts,
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 > 0)) for n in range(1600)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (9000, 0),
        (9007, 1),
    ]
    return train_quality_model(
        make_partitioned_df(
            spark, make_mixed_quality_docs(0, 1600) + make_edge_case_rows()
        ),
        make_partitioned_df(spark, labels, LABELS_SCHEMA),
    )


def test_base_counts_match_reference_implementation(spark, model):
    threshold_text = "a b c d e " * 2 + make_prose("tie", 40)
    rows = [
        *make_mixed_quality_docs(0, 40),
        (50, threshold_text),
        (51, threshold_text.rpartition(" ")[0]),
        (52, "x\n \nx\n \nx \nx\r\nX"),
        *make_edge_case_rows(),
    ]
    scored = sorted(score_quality(make_partitioned_df(spark, rows), model).collect())
    assert [row[:7] for row in scored] == [
        expected_base_counts(*row) for row in drop_null_ids(rows)
    ]
    assert [row.base_failed for row in scored[40:42]] == [False, True]
    assert all(
        row.kept == (not row.base_failed and row.probability >= 0.5) for row in scored
    )


def test_supervised_model_classifies_unseen_documents(spark, model):
    scored = score_quality(
        make_partitioned_df(spark, make_mixed_quality_docs(2000, 300)), model
    ).collect()
    assert all(row.kept == (row.doc_id % 5 > 0) for row in scored)


def test_calibration_recovers_true_log_odds():
    rng = np.random.default_rng(5)
    margins = rng.normal(0, 6, 20_000)
    labels = (rng.random(20_000) < sigmoid(0.4 * margins - 1)).astype(float)
    assert platt_scaling(margins, labels) == pytest.approx((0.4, -1), abs=0.05)
    assert (
        platt_scaling(margins, np.ones(20_000))
        == platt_scaling(-margins, labels)
        == (1.0, 0.0)
    )


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(6)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random((50_000, 1)) < 0.75
    votes = np.where(
        is_good == (rng.random((50_000, 5)) < accuracies),
        weak_labels.GOOD,
        weak_labels.BAD,
    )
    votes[rng.random(votes.shape) < 0.3] = weak_labels.ABSTAIN
    label_model = weak_labels.fit_label_model(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert label_model.prior[1] == pytest.approx(0.75, abs=0.015)
    majority_vote_accuracy = np.mean(
        (votes.mean(axis=1) >= weak_labels.ABSTAIN) == is_good[:, 0]
    )
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_good[:, 0])
        > majority_vote_accuracy + 0.02
    )


def test_label_model_fit_on_aggregated_votes_matches_per_document_fit():
    rng = np.random.default_rng(8)
    votes = np.where(
        (rng.random((300, 1)) < 0.7) == (rng.random((300, 4)) < 0.85),
        weak_labels.GOOD,
        weak_labels.BAD,
    )
    votes[rng.random(votes.shape) < 0.2] = weak_labels.ABSTAIN
    indexed_votes = [list(enumerate(row)) for row in votes.tolist()]

    def compute_likelihoods(weights):
        weighted_counts = Counter()
        total = sum(weights) + 1
        for doc_votes, weight in zip(indexed_votes, weights, strict=True):
            weighted_counts.update(dict.fromkeys(doc_votes, weight))
        return [
            total
            * math.prod((weighted_counts[vote] + 1 / 3) / total for vote in doc_votes)
            for doc_votes in indexed_votes
        ]

    posteriors = [1 / (1 + row.count(weak_labels.BAD)) for row in votes.tolist()]
    for _ in range(200):
        good_likelihoods, bad_likelihoods = compute_likelihoods(
            posteriors
        ), compute_likelihoods([1 - posterior for posterior in posteriors])
        posteriors = [
            good / (good + bad)
            for good, bad in zip(good_likelihoods, bad_likelihoods, strict=True)
        ]
    label_model = weak_labels.fit_label_model(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert label_model.posterior(votes) == pytest.approx(posteriors, abs=1e-5)


def test_weakly_supervised_model_classifies_unseen_and_edge_case_documents(spark):
    scorer, _ = weak_labels.train_from_weak_labels(
        make_partitioned_df(
            spark, make_mixed_quality_docs(0, 600) + make_edge_case_rows()
        ),
        max_rows=400,
    )
    scored = sorted(
        weak_labels.classify_quality(
            make_partitioned_df(
                spark, make_mixed_quality_docs(2000, 300) + make_edge_case_rows()
            ),
            scorer,
        ).collect()
    )
    assert all(row.kept == (row.doc_id % 5 > 0) for row in scored[:300])
    assert [row.score for row in scored[300:303]] == [0, 0, 0] and [
        row.kept for row in scored[307:]
    ] == [True] * 3


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_partitioned_df(spark, [(n, make_prose(n, 1 + n)) for n in range(200)])
    scorer, _ = weak_labels.train_from_weak_labels(docs)
    assert all(row.kept for row in weak_labels.classify_quality(docs, scorer).collect())


def test_both_classifiers_match_held_out_labels_on_sample_data(spark):
    docs, labels = (
        table(spark, get_sample_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    supervised_df = score_quality(
        docs, train_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    )
    weakly_supervised_df = weak_labels.classify_quality(
        docs, weak_labels.train_from_weak_labels(docs)[0]
    )
    held_out_labels = dict(
        labels.filter("doc_id % 2 = 1").select("doc_id", "quality").collect()
    )
    for predictions_df in (
        supervised_df.selectExpr("doc_id", "probability >= 0.5"),
        weakly_supervised_df.select("doc_id", "kept"),
    ):
        assert (
            np.mean(
                [
                    prediction == held_out_labels[doc_id]
                    for doc_id, prediction in predictions_df.collect()
                    if doc_id in held_out_labels
                ]
            )
            >= 0.97
        )


def test_models_handle_empty_training_data(spark):
    empty_df = make_partitioned_df(spark, [])
    docs = make_partitioned_df(spark, [(1, make_prose(1, 20))])
    untrained_model = train_quality_model(
        docs, make_partitioned_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_quality(docs, untrained_model).first()[-2:] == (True, 0.5)
        and score_quality(empty_df, untrained_model).isEmpty()
    )
    assert weak_labels.classify_quality(
        empty_df, weak_labels.train_from_weak_labels(empty_df)[0]
    ).isEmpty()
