"""Tests for cluster scalability: physical plans, data skew handling and intermediate storage."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from talentloom import runtime
from talentloom.operators.folds import group_kfold
from talentloom.operators.ranking import with_row_number
from talentloom.operators.relational import (
    PrepartitionedTable,
    lookup_join,
    salted_join,
)
from talentloom.plans import affinity, lessons, overtime, profiles, scores
from talentloom.runtime import settings
from tests.support import get_executed_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[+:]- Exchange ", plan))


@pytest.mark.parametrize(
    "job",
    [
        affinity.category_title_similarity,
        affinity.hr_affinity,
        overtime.overtime_month_grid,
        profiles.describe_numeric,
        profiles.label_value_counts,
        scores.cv_summary,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(spark, sample_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|SinglePartition",
        get_executed_plan(job(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        overtime.overtime_series_features,
        overtime.overtime_summary,
        overtime.overtime_year_bands,
        scores.blend_scores,
    ],
)
def test_plan_has_single_shuffle(spark, sample_dir, job):
    assert count_shuffles(get_executed_plan(job(spark, sample_dir))) == 1


def test_type_casts_preserve_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(lessons.quiz_stats(spark, sample_dir))
    assert "EqualTo(lesson_type,Quiz)" in plan
    assert (
        "ReadSchema: struct<employee_id:string,lesson_type:string,quiz_score:double>"
        in plan
    )


def test_top_candidates_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(scores.top_candidates(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: group_kfold(df, "key"),
        lambda df: with_row_number(df, ["id"], "place", ["key"]),
    ],
)
def test_hot_key_is_split_across_partitions_without_broadcast(
    spark, many_tasks, operator
):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 3 = 0, -1, id % 5000)")
    )
    scaled_down_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.files.minPartitionNum": "8",
    }
    with settings(spark, scaled_down_conf):
        partition_ids = (
            operator(skewed_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
        )
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 60_000 / 4


def test_salted_join_matches_plain_join_and_splits_key_skewed_on_both_sides(spark):
    left_df = spark.range(300).selectExpr("id AS row", "greatest(id, 199) AS key")
    right_df = spark.range(2000).selectExpr(
        "id AS partner", "IF(id % 2 = 0, 199, id) AS key"
    )
    joined = (
        salted_join(left_df, right_df, "key")
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    sort_keys = [("row", "ascending"), ("partner", "ascending")]
    expected = left_df.join(right_df, "key").toArrow().sort_by(sort_keys)
    assert (
        joined.sort_by(sort_keys).select(expected.column_names).to_pydict()
        == expected.to_pydict()
    )
    assert (
        max(joined["task"].value_counts().field("counts").to_pylist())
        < joined.num_rows / 2
    )


@pytest.mark.parametrize(("hot", "how"), [("7", "inner"), ("NULL", "left")])
def test_lookup_join_avoids_skew_when_lookup_is_too_large_to_broadcast(
    spark, many_tasks, hot, how
):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr(f"IF(id % 3 = 0, {hot}, id % 5000)")
    )
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(skewed_df, lookup_df, "key", how, max_broadcast=50)
    joined = joined.withColumn("task", F.spark_partition_id()).toArrow()
    expected = skewed_df.join(lookup_df, "key", how).toArrow().sort_by("id")
    assert (
        joined.sort_by("id").select(expected.column_names).to_pydict()
        == expected.to_pydict()
    )
    assert max(joined["task"].value_counts().field("counts").to_pylist()) < 60_000 / 8


def test_prepartitioned_table_joins_without_reshuffle_or_skew(spark, many_tasks):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 3 = 0, 7, id % 5000)")
    )
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    with runtime.ScratchDirectory(spark) as scratch, settings(
        spark, {"spark.sql.files.minPartitionNum": "8"}
    ):
        joined = (
            PrepartitionedTable.store(skewed_df, "key", 50, scratch)
            .join(lookup_df)
            .withColumn("task", F.spark_partition_id())
        )
        plan, joined = get_executed_plan(joined), joined.toArrow()
    assert count_shuffles(plan) == 1 and "Bucketed: true" in plan
    expected = skewed_df.join(lookup_df, "key").toArrow().sort_by("id")
    assert (
        joined.sort_by("id").select(expected.column_names).to_pydict()
        == expected.to_pydict()
    )
    assert max(joined["task"].value_counts().field("counts").to_pylist()) < 60_000 / 8
    assert spark.sql("SHOW TABLES LIKE 'talentloom_*'").isEmpty()


def test_collect_at_most_returns_none_above_limit(spark):
    assert len(runtime.collect_at_most(spark.range(5), 5)) == 5
    assert runtime.collect_at_most(spark.range(6), 5) is None


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = runtime.get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in runtime.materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
