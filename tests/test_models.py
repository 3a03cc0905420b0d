"""Tests for the model layer, using data where ``signal`` is the only predictive feature."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from talentloom.functions.numbers import keyed_permutation
from talentloom.models import boosting, pretrained
from talentloom.models.boosting import (
    AUC_CURVES,
    Boosting,
    find_best_round,
    truncate_model,
    next_attempt,
    staged_margins,
)
from talentloom.models.encoding import NumericEncoding, TextEncoding
from talentloom.models.fold_model import Ensemble
from talentloom.models.runs import Run
from talentloom.models.training import (
    EstimatorLearner,
    FoldedData,
    TaskSpec,
    split_holdout,
    make_linear_text_learner,
)
from talentloom.operators.keys import MissingColumnError
from talentloom.runtime import create_local_df
from tests.support import labelled_auc, pairwise_auc, collect_records

TASK = TaskSpec(keys=("id",), group="id", label="target")
ENCODING = NumericEncoding(("constant", "noise", "signal"))
SCHEMA = "id int, fold int, constant int, noise double, signal double, target int"
FAST_BOOSTING_PARAMS = Boosting(
    max_depth=2, min_leaf_rows=10, feature_share=1.0, max_rounds=4, stop_on=None
)


def make_rows() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for row_id in range(600):
        signal = rng.choice(
            [None, float("nan"), rng.random(), rng.random(), rng.random(), rng.random()]
        )
        probability = 0.9 if signal is None or signal != signal else signal**4
        rows.append(
            (
                row_id,
                row_id % 2,
                1,
                rng.random(),
                signal,
                int(rng.random() < probability),
            )
        )
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return create_local_df(spark, make_rows(), SCHEMA)


@pytest.fixture(scope="module")
def data(table):
    return FoldedData.encode(table, TASK, ENCODING, [0, 1])


@pytest.fixture(scope="module")
def models(data):
    return data.fit_all(FAST_BOOSTING_PARAMS)


def predict_scores(model, df) -> dict:
    return dict(model.predict(df).select("id", "prediction").collect())


def test_cross_validate_learns_signal_and_saves_results(data, table, store):
    run = Run(store)
    out_of_fold_df, test_df = run.cross_validate(
        data,
        table.drop("fold", "target"),
        replace(FAST_BOOSTING_PARAMS, stop_on="logloss", max_rounds=500),
    )
    rows = collect_records(out_of_fold_df)
    assert sorted(row["id"] for row in rows) == list(range(600))
    assert store.read("fold_auc").first().pooled_auc == pytest.approx(
        labelled_auc(rows)
    )
    assert labelled_auc(rows) > 0.85
    assert all(
        row.prediction == pytest.approx(np.mean(row.fold_predictions))
        for row in test_df.collect()
    )
    assert all(model.details["rounds"] < 100 for model in run.load().models.values())


def test_loaded_models_give_same_scores_with_reordered_or_extra_columns(
    models, table, store
):
    Run(store).save(models, {})
    reordered_df = table.select(F.lit("x").alias("extra"), *reversed(table.columns))
    assert set(
        map(repr, Run(store).load().score(reordered_df, ["id"]).collect())
    ) == set(map(repr, Ensemble(models).score(table, ["id"]).collect()))
    with pytest.raises(MissingColumnError, match="noise"):
        Run(store).load().score(table.drop("noise"), ["id"])


def test_fold_model_is_independent_of_held_out_labels_and_partitioning(data, table):
    params = replace(
        FAST_BOOSTING_PARAMS, stop_on="logloss", max_rounds=50, row_share=0.7
    )
    flipped_df = table.withColumn(
        "target", F.expr("IF(fold = 0, 1 - target, target)")
    ).repartition(5)
    flipped_model = FoldedData.encode(flipped_df, TASK, ENCODING, [0, 1]).fit(0, params)
    assert predict_scores(flipped_model, data.rows) == predict_scores(
        data.fit(0, params), data.rows
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [("target = 1", 1.0), ("target = 0", 0.0), ("fold = 0", 0.5)]
)
def test_single_class_or_empty_training_set_predicts_constant(
    table, store, rows, expected
):
    Run(store).save(
        {
            0: FoldedData.encode(table.filter(rows), TASK, ENCODING, [0, 1]).fit(
                0, FAST_BOOSTING_PARAMS
            )
        },
        {},
    )
    assert {
        row.prediction for row in Run(store).load().score(table, ["id"]).collect()
    } == {expected}


def test_fit_terminates_with_too_few_groups_for_early_stopping(spark):
    rows = [
        (0, fold, 1, 0.5, float(target), target) for fold in (0, 1) for target in (0, 1)
    ]
    tiny_data = FoldedData.encode(
        create_local_df(spark, rows, SCHEMA), TASK, ENCODING, [0, 1]
    )
    assert tiny_data.fit(0, Boosting()).details["rounds"] < 10


def test_split_holdout_holds_out_one_of_two_groups(data):
    fit_df, holdout_df = split_holdout(data.rows, TASK._replace(group="fold"), 0.01, 1)
    assert sorted(
        [{row.fold for row in df.collect()} for df in (fit_df, holdout_df)], key=min
    ) == [{0}, {1}]


def test_low_learning_rate_does_not_trigger_early_stopping(data):
    assert (
        data.fit(
            0,
            replace(
                FAST_BOOSTING_PARAMS,
                stop_on="logloss",
                learning_rate=0.001,
                max_rounds=25,
            ),
        ).details["rounds"]
        > 20
    )


def test_fit_records_train_and_validation_loss_curves(data):
    params = replace(FAST_BOOSTING_PARAMS, stop_on="logloss", balance_classes=True)
    model, (train_df, valid_df) = data.fit(0, params), data.split(0)
    fit_df, _ = split_holdout(train_df, TASK, params.stopping_share, params.seed)
    for name, df in {"train_loss": fit_df, "valid_loss": valid_df}.items():
        labels, scores = np.array(
            model.predict(df).select("target", "prediction").collect()
        ).T
        assert len(model.details[name]) == model.details["rounds"]
        assert model.details[name][-1] == pytest.approx(
            -np.log(np.where(labels == 1, scores, 1 - scores)).mean()
        )


def test_linear_fit_runs_more_iterations_with_tighter_tolerance(data):
    loose, tight = (
        data.fit(0, make_linear_text_learner(tolerance=tolerance)).details
        for tolerance in (0.1, 1e-10)
    )
    assert 0 < loose["steps"] < tight["steps"]


def test_staged_margins_match_truncated_models(spark, data, models):
    staged = staged_margins(models[0].classifier, data.rows, ["id"]).collect()
    for rounds in (1, 3, 4):
        truncated_model = replace(
            models[0], classifier=truncate_model(spark, models[0].classifier, rounds)
        )
        expected = {
            row.id: 1 / (1 + np.exp(-row.margin))
            for row in staged
            if row.round_no == rounds
        }
        assert predict_scores(truncated_model, data.rows) == pytest.approx(expected)


def test_auc_early_stopping_keeps_best_round(spark, data, store):
    params = replace(FAST_BOOSTING_PARAMS, stop_on="auc", patience=2, max_rounds=8)
    Run(store).save({0: data.fit(0, params)}, {})
    fit_df, holdout_df = split_holdout(
        data.split(0)[0], TASK, params.stopping_share, params.seed
    )
    full_model = replace(data, rows=fit_df).fit(0, replace(params, stop_on=None))
    staged = collect_records(
        staged_margins(full_model.classifier, holdout_df, ["id", "target"])
    )
    aucs = [
        labelled_auc([row for row in staged if row["round_no"] == rounds], "margin")
        for rounds in range(1, 9)
    ]
    assert aucs[Run(store).load().models[0].classifier.getNumTrees - 1] == max(aucs)


def test_auc_early_stopping_saves_all_curves_up_to_stopping_round(spark, data, store):
    params = replace(
        FAST_BOOSTING_PARAMS,
        stop_on="auc",
        patience=4,
        strict_patience=True,
        max_rounds=100,
    )
    Run(store).save({0: data.fit(0, params)}, {})
    details, (train_df, valid_df) = Run(store).models()[0].details, data.split(0)
    assert (
        details["rounds"]
        == np.argmax(details["stop_auc"]) + 1
        == len(details["stop_auc"]) - params.patience
    )
    fit_df, holdout_df = split_holdout(
        train_df, TASK, params.stopping_share, params.seed
    )
    full_model = replace(data, rows=fit_df).fit(
        0, replace(FAST_BOOSTING_PARAMS, max_rounds=len(details["stop_auc"]))
    )
    for rounds in (1, details["rounds"], len(details["stop_auc"])):
        truncated_model = replace(
            full_model, classifier=truncate_model(spark, full_model.classifier, rounds)
        )
        for name, df in zip(AUC_CURVES, (fit_df, holdout_df, valid_df), strict=True):
            labels, scores = np.array(
                truncated_model.predict(df).select("target", "prediction").collect()
            ).T
            assert details[name][rounds - 1] == pytest.approx(
                pairwise_auc(labels, scores)
            )


def test_strict_early_stopping_is_independent_of_rounds_per_attempt(data, monkeypatch):
    params = replace(
        FAST_BOOSTING_PARAMS,
        stop_on="logloss",
        learning_rate=0.1,
        strict_patience=True,
        max_rounds=70,
        row_share=0.8,
    )
    estimated = data.fit(0, params).details
    monkeypatch.setattr(boosting, "next_attempt", lambda scores, *_: len(scores) + 25)
    stepwise = data.fit(0, params).details
    assert (
        estimated.pop("attempts") != stepwise.pop("attempts") and estimated == stepwise
    )


@pytest.mark.parametrize("decay", [0.8, 0.85, 0.9])
def test_next_attempt_reaches_plateau_of_smooth_curve_with_small_overshoot(decay):
    scores = (-0.3 - 0.05 * decay ** np.arange(200)).tolist()
    required_rounds = find_best_round(scores, 5, 1e-4) + 5
    assert required_rounds <= next_attempt(scores[:20], 5, 1e-4) < 1.2 * required_rounds


def test_staged_margins_aggregates_by_leaf_path_before_exploding_rounds(data, models):
    staged = (
        staged_margins(models[0].classifier, data.rows, ["target"])
        .filter("round_no = 4")
        .collect()
    )
    assert sum(row.n_rows for row in staged) == 600 > 10 * len(staged)


@pytest.mark.parametrize(("patience", "expected"), [(1, 2), (2, 4), (3, 7)])
def test_patience_counts_rounds_without_improvement(patience, expected):
    assert find_best_round([0.5, 0.6, 0.6, 0.7, 0.6, 0.7, 0.8], patience) == expected


def test_hooks_transform_split_and_fold_predictions(data, table, store):
    data_with_hook = replace(
        data,
        after_split=lambda train_df, valid_df: (
            train_df.filter("target = 1"),
            valid_df.filter("id < 10"),
        ),
    )
    out_of_fold_df, test_df = Run(store).cross_validate(
        data_with_hook,
        table,
        FAST_BOOSTING_PARAMS,
        lambda scored_df: scored_df.withColumn("prediction", F.col("prediction") / 4),
    )
    assert [row.prediction for row in out_of_fold_df.collect()] == [0.25] * 10
    assert {row.prediction for row in test_df.collect()} == {0.25}


def test_any_mllib_classifier_can_be_cross_validated(data, table, store):
    learner = EstimatorLearner(RandomForestClassifier(numTrees=5, maxDepth=3, seed=1))
    assert (
        labelled_auc(
            collect_records(Run(store).cross_validate(data, table, learner).out_of_fold)
        )
        > 0.8
    )


@pytest.mark.parametrize("size", [1, 2, 3, 8, 9, 10, 1000, 4099])
def test_keyed_permutation_is_bijective_for_each_key(spark, size):
    positions_df = spark.range(3 * size).selectExpr(
        f"id % {size} AS position", f"id DIV {size} AS key"
    )
    permuted = (
        positions_df.select(keyed_permutation(F.col("position"), size, F.col("key")))
        .toArrow()[0]
        .to_numpy()
    )
    assert (np.sort(permuted.reshape(3, size)) == np.arange(size)).all()
    if size >= 1000:
        assert (
            np.abs(
                np.corrcoef([np.arange(size), *permuted.reshape(3, size)]) - np.eye(4)
            ).max()
            < 0.1
        )


def test_keyed_permutation_is_roughly_uniform_for_small_size(spark):
    permutation = F.array(
        *[keyed_permutation(F.lit(position), 5, F.col("id")) for position in range(5)]
    )
    counts = Counter(
        tuple(row[0]) for row in spark.range(12_000).select(permutation).collect()
    )
    assert (
        len(counts) == 120 and 50 < min(counts.values()) <= max(counts.values()) < 150
    )


def test_only_missing_and_infinite_values_are_encoded_as_zero(spark):
    values = [None, float("nan"), float("inf"), float("-inf"), 0.0, -2.5]
    encoded_df = NumericEncoding(("x",)).apply(
        create_local_df(spark, [(value,) for value in values], "x double"), []
    )
    assert [row[0][0] for row in encoded_df.collect()] == [0, 0, 0, 0, 1e-30, -2.5]


def test_text_encoding_distinguishes_headings_and_truncates_at_max_tokens(spark):
    texts_df = create_local_df(
        spark, [("a\nx y",), ("b\nx y",), ("a\nx y z",), (None,)], "text string"
    )
    first, other_heading, longer, missing = (
        row[0] for row in TextEncoding(max_tokens=3).apply(texts_df, []).collect()
    )
    assert first == longer
    assert len(set(first.indices) & set(other_heading.indices)) == 2
    assert missing.numNonzeros() == 0


def test_pretokenized_lines_give_same_vector_as_full_text(spark):
    encoding = TextEncoding(max_tokens=4)
    parts_df = create_local_df(
        spark,
        [("a", "x y\nx z w"), ("a b\nc", "x y"), ("", "")],
        "text string, rest string",
    )
    expected_df = encoding.apply(
        parts_df.withColumn("text", F.concat_ws("\n", "text", "rest")), []
    )
    assert (
        encoding.apply(
            parts_df.withColumn("rest", encoding.words(parts_df.rest)), [], "rest"
        ).collect()
        == expected_df.collect()
    )


def test_pretrained_models_exceeding_total_size_limit_raise(
    table, tmp_path, monkeypatch
):
    # Dummy bytes are enough because sizes are checked before any file is parsed.
    (tmp_path / "fold.onnx").write_bytes(bytes(60))
    monkeypatch.setattr(pretrained, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="at most 40"):
        pretrained.predict_logits(table, ["id"], [str(tmp_path / "fold.onnx")] * 2)
