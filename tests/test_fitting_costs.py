"""Tests for the cost of model fitting: data passes, memory, shuffles and optimizer iterations."""

from __future__ import annotations

import threading
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from talentloom.models import boosting, training
from talentloom.models.encoding import VECTOR_COL
from talentloom.models.fold_model import Ensemble
from talentloom.models.training import (
    ClassCounts,
    EstimatorLearner,
    FoldedData,
    TaskSpec,
    make_linear_text_learner,
)
from talentloom.runtime import checkpoint, create_local_df
from tests.test_models import ENCODING, FAST_BOOSTING_PARAMS, SCHEMA, TASK, make_rows


@pytest.fixture(scope="module")
def table(spark):
    return create_local_df(spark, make_rows(), SCHEMA)


@pytest.fixture(scope="module")
def data(table):
    return FoldedData.encode(table, TASK, ENCODING, [0, 1])


def test_boosting_computes_each_input_row_once(spark, data):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf(data.rows.schema[VECTOR_COL].dataType, useArrow=False)
    def count_calls(vector):
        call_count.add(1)
        return vector

    df = data.rows.withColumn(VECTOR_COL, count_calls(VECTOR_COL))
    replace(FAST_BOOSTING_PARAMS, stop_on="logloss").fit(
        df, TASK, ClassCounts.of(data.rows, "target"), data.rows
    )
    assert call_count.value == 600


@pytest.mark.parametrize(("copies", "threads"), [(0, 1), (1, 1), (2, 2)])
def test_fold_parallelism_is_limited_by_storage_memory(
    data, monkeypatch, copies, threads
):
    monkeypatch.setattr(training, "storage_memory", lambda _: copies * 600 * 3 * 4)
    monkeypatch.setattr(
        FoldedData, "fit", lambda *_: time.sleep(1) or threading.get_ident()
    )
    assert len(set(data.fit_all(FAST_BOOSTING_PARAMS).values())) == threads


def test_auc_curves_do_not_explode_rows_per_round(data, monkeypatch):
    model = data.fit(0, FAST_BOOSTING_PARAMS).classifier
    round_metrics = boosting.compute_round_metrics(
        boosting.staged_margins(model, data.rows, ["target"]), "target"
    )
    expected = {
        "all": [row.auc for row in round_metrics.orderBy("round_no").collect()],
        "none": [None] * 4,
    }
    monkeypatch.delattr(boosting, "staged_margins")
    assert (
        boosting.compute_auc_curves(
            model, {"all": data.rows, "none": data.rows.limit(0)}, "target"
        )
        == expected
    )


def test_linear_text_learner_converges_faster_to_same_coefficients_on_rare_features(
    spark,
):
    terms = F.expr(
        "transform(sequence(1, 4), j -> int(pow(20000, pmod(hash(id, j), 9973) / 9973)) DIV j)"
    )
    df = spark.range(50_000, numPartitions=1).withColumn("terms", terms)
    df = df.withColumn(
        "target", F.expr("int(pmod(hash(id), 100) < IF(terms[0] < 5, 30, 5))")
    )
    df = (
        HashingTF(inputCol="terms", outputCol=VECTOR_COL, numFeatures=1 << 14)
        .transform(df)
        .localCheckpoint()
    )
    learner = make_linear_text_learner(tolerance=1e-7)
    counts = ClassCounts.of(df, "target")
    model, fit_info = learner.fit(df, TASK, counts)
    baseline, baseline_fit_info = EstimatorLearner(learner.estimator).fit(
        df, TASK, counts
    )
    assert fit_info["steps"] < baseline_fit_info["steps"] / 3
    assert (
        np.abs(model.coefficients.toArray() - baseline.coefficients.toArray()).max()
        < 1e-3
    )
    assert model.intercept == pytest.approx(baseline.intercept, abs=1e-3)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower the task size limits so the table's 1,800 values need three tasks per core by count, but one by bytes."""
    max_values = -(-600 // spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(training, "_MAX_VALUES_PER_TASK", max_values)
    monkeypatch.setattr(training, "_MAX_BYTES_PER_TASK", 12 * max_values)


@pytest.mark.parametrize(
    ("group", "split_groups"), [("id DIV 2", False), ("IF(id < 500, 0, id)", True)]
)
def test_large_table_uses_one_partition_per_core_and_colocates_small_groups(
    spark, table, small_tasks, monkeypatch, group, split_groups
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(training, "_MAX_GROUP_SHARE", cores / 60)
    grouped_df = table.withColumn("group", F.expr(group))
    task = TaskSpec(("group", "id"), "group", "target")
    encoded_df, repartitioned_df = (
        FoldedData.encode(df, task, ENCODING, [0, 1]).rows
        for df in (grouped_df, grouped_df.repartition(5))
    )
    assert encoded_df.rdd.getNumPartitions() == cores
    assignments = encoded_df.select("group", F.spark_partition_id(), "id").collect()
    assert (
        sorted(row.id for row in assignments) == list(range(600))
        and encoded_df.collect() == repartitioned_df.collect()
    )
    assert (
        len({row[:2] for row in assignments}) > len({row.group for row in assignments})
    ) == (split_groups and cores > 1)


class FoldCheckingClassifier(Transformer):
    """Classifier wrapper that raises an error when it scores a row from another fold."""

    def __init__(self, classifier, fold):
        super().__init__()
        self.classifier, self.fold = classifier, fold

    def _transform(self, df):
        guarded_col = F.when(
            F.col("fold") == self.fold, F.col("probability")
        ).otherwise(F.raise_error("Another fold."))
        return self.classifier.transform(df).withColumn("probability", guarded_col)


def test_each_row_is_scored_only_by_its_own_fold_model(data):
    models = data.fit_all(FAST_BOOSTING_PARAMS)
    df = checkpoint(
        data.rows.withColumn(
            "fold", F.expr("CASE id WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE fold END")
        )
    )
    ensemble_scores = Ensemble(models).score(df, ["id", "fold"]).collect()
    expected = {
        row.id: row.fold_predictions[row.fold] if row.fold in models else None
        for row in ensemble_scores
    }
    guarded_models = {
        fold: replace(model, classifier=FoldCheckingClassifier(model.classifier, fold))
        for fold, model in models.items()
    }
    oof_scores = Ensemble(guarded_models).score_own_fold(df, ["id", "fold"]).collect()
    assert (
        len(oof_scores) == 600
        and {row.id: row.prediction for row in oof_scores} == expected
    )
