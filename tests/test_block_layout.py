"""Tests for shuffle and broadcast behavior when building and joining feature blocks."""

from __future__ import annotations

from talentloom.plans.feature_store import get_encoding_store, join_stored_blocks
from talentloom.plans.tables import StaffTables, get_block_store
from talentloom.sources.blocks import Block
from talentloom.sources.staff import EMPLOYEE, PAIR
from tests.support import get_executed_plan


def test_employee_and_pair_blocks_are_not_broadcast_even_when_small(spark, store):
    pairs = spark.range(20).selectExpr(
        "string(id) AS employee_id", "'sales' AS category", "id AS hours"
    )
    blocks = [
        Block("by_employee", (EMPLOYEE,), lambda df: df.drop("category")),
        Block("by_pair", PAIR, lambda df: df),
    ]
    get_block_store(store).build(blocks, pairs)
    assert "Broadcast" not in get_executed_plan(
        join_stored_blocks(get_block_store(store), pairs.select(*PAIR), blocks)
    )


def test_stored_interactions_group_by_employee_without_shuffle(spark, store, odd_dir):
    tables = StaffTables(spark, odd_dir)
    interactions = tables.encoded_by(get_encoding_store(store), "all").interactions(
        "lesson_activity", "course_id"
    )
    assert "Exchange" not in get_executed_plan(interactions.groupBy(EMPLOYEE).count())
    assert set(interactions.collect()) == set(
        tables.interactions("lesson_activity", "course_id").collect()
    )
