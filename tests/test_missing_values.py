"""Tests for the missing-aware encoding, using data where the label depends on nulls in a signed feature."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentloom.models.boosting import Boosting
from talentloom.models.encoding import NumericEncoding
from talentloom.models.missing import MissingAwareEncoding
from talentloom.models.runs import Run
from talentloom.models.training import FoldedData, TaskSpec
from talentloom.runtime import create_local_df
from tests.support import labelled_auc, collect_records

TASK = TaskSpec(keys=("id",), group="id", label="target")
FEATURES = ("always", "never", "signed")
ENCODING = MissingAwareEncoding(FEATURES)
DECISION_STUMP = Boosting(
    max_depth=1, min_leaf_rows=1, feature_share=1.0, max_rounds=1, stop_on=None
)


def make_table_with_nulls(spark, target_expr: str, gap_every: int = 5):
    signed_expr = f"IF(id % {gap_every} = 0, NULL, double(id % 21 - 10)) AS signed"
    df = spark.range(2000).selectExpr(
        "id", "int(id % 2) fold", "id % 3 always", "double(NULL) never", signed_expr
    )
    return df.withColumn("target", F.expr(f"int({target_expr})"))


def held_out_auc(df, encoding) -> float:
    data = FoldedData.encode(df, TASK, encoding, [0, 1])
    return labelled_auc(
        collect_records(
            data.fit(0, DECISION_STUMP)
            .predict(data.split(0)[1])
            .select("target", "prediction")
        )
    )


@pytest.mark.parametrize(
    "target",
    ["signed IS NULL", "signed IS NULL OR signed > 4", "signed IS NULL OR signed < -4"],
)
def test_single_split_isolates_nulls_or_routes_them_to_either_side(spark, target):
    df = make_table_with_nulls(spark, target)
    assert held_out_auc(df, ENCODING) == 1 > held_out_auc(df, NumericEncoding(FEATURES))


def test_nulls_too_rare_for_quantile_bin_are_still_isolated(spark):
    df = make_table_with_nulls(spark, "signed IS NULL", gap_every=333).withColumn(
        "signed", F.expr("signed + id / 4000")
    )
    assert held_out_auc(df, ENCODING) == 1


def test_fill_values_ignore_held_out_fold_and_are_saved_with_model(spark, store):
    df = make_table_with_nulls(spark, "signed IS NULL")
    df = df.withColumns(
        {
            name: F.expr(f"IF(fold = 0, nullif({name} * 1000, 0), {name})")
            for name in FEATURES
        }
    )
    Run(store).save(
        {0: FoldedData.encode(df, TASK, ENCODING, [0, 1]).fit(0, DECISION_STUMP)}, {}
    )
    (model,) = Run(store).models().values()
    assert model.encoding == ENCODING
    assert [tuple(row.values()) for row in model.fitted.to_pylist()] == [
        ("always", 0, 1.0, 1.0),
        ("never", 1000, 0.0, 0.0),
        ("signed", 200, -21.0, 21.0),
    ]
    values = [None, float("nan"), float("-inf"), -21.0, 0.0, 1.0]
    inference_df = create_local_df(
        spark,
        [[value] * 3 for value in values],
        ", ".join(f"{name} double" for name in FEATURES),
    )
    scored_df = model.classify(model.inputs(ENCODING.apply(inference_df, [])))
    result_df = scored_df.select(
        *map(ENCODING.inputs_for, ("always", "signed")), "prediction"
    )
    always, signed, scores = zip(*result_df.collect(), strict=True)
    assert signed == (*[[-21, 21, 1]] * 3, [-21, -21, 0], [0, 0, 0], [1, 1, 0])
    assert (always[0], always[-1]) == ([1, 1, 1], [1, 1, 0])
    assert min(scores[:3]) > 0.5 > max(scores[4:])
