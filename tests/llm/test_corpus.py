from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from talentloom.llm.corpus import StepStore, skew_join_with_counts, salted_join


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which key 0 has a third of the rows and some keys are null."""
    return spark.range(0, 3000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 500, 7)) AS key", "id"
    )


def max_partition_rows(df):
    return max(
        Counter(
            df.select(F.spark_partition_id(), "*").toArrow()[0].to_pylist()
        ).values()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join_and_distributes_hot_key(rows, either_plan, how):
    counts_df = rows.groupBy("key").count().filter("key < 400")
    joined_df = skew_join_with_counts(rows, counts_df, "key", how)
    assert Counter(joined_df.collect()) == Counter(
        rows.join(counts_df, "key", how).collect()
    )
    assert max_partition_rows(joined_df) < 500


def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, rows, either_plan
):
    right_df = spark.range(800).selectExpr("id % 400 AS key", "id AS partner")
    with StepStore(spark) as steps:
        joined_df = salted_join(rows, right_df, "key", steps)
        assert Counter(joined_df.collect()) == Counter(
            rows.join(right_df, "key").collect()
        )
        assert max_partition_rows(joined_df) < 1000
