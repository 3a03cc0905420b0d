from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from talentloom.operators.ranking import (
    with_row_number,
    with_running_count,
    top_k,
    top_k_per_group,
)
from talentloom.runtime import create_local_df

pytestmark = pytest.mark.usefixtures("many_tasks")

_rng = random.Random(3)
ROWS = [
    (_rng.choice(["hot"] * 8 + ["a", "b", None]), value, _rng.randrange(4))
    for value in _rng.sample(range(9999), 2000)
]


@pytest.fixture
def table(spark):
    return create_local_df(spark, ROWS, "key string, value int, n bigint")


def test_row_numbers_are_consecutive_across_partitions(table):
    numbered_df = with_row_number(table, [F.desc("value")], "place", first=1)
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert [
        row.place for row in numbered_df.orderBy(F.desc("value")).collect()
    ] == list(range(1, len(ROWS) + 1))


def test_row_numbers_and_running_counts_reset_per_group_including_null_key(table):
    row_numbers = defaultdict(int)
    totals = defaultdict(int)
    expected = {}
    for key, value, n in sorted(ROWS, key=lambda row: row[1]):
        expected[value] = (row_numbers[key], totals[key])
        row_numbers[key] += 1
        totals[key] += n
    result_df = with_running_count(
        with_row_number(table, ["value"], "place", ["key"]),
        ["value"],
        "n",
        "before",
        ["key"],
    )
    assert {
        row.value: (row.place, row.before) for row in result_df.collect()
    } == expected


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group(table, k):
    expected = {
        (key, rank, value)
        for key in ("hot", "a", "b", None)
        for rank, value in enumerate(
            sorted(row[1] for row in ROWS if row[0] == key)[:k], start=1
        )
    }
    assert (
        set(
            map(
                tuple,
                top_k_per_group(table, ["key"], ["value"], k)
                .select("key", "place", "value")
                .collect(),
            )
        )
        == expected
    )


def test_top_k(table):
    top_values = sorted((row[1] for row in ROWS), reverse=True)[:3]
    assert [
        (row.place, row.value) for row in top_k(table, [F.desc("value")], 3).collect()
    ] == list(enumerate(top_values, 1))
