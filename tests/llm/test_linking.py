from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from talentloom.llm import collisions
from talentloom.llm.collisions import find_key_collisions
from talentloom.llm.components import connected_components
from talentloom.llm.corpus import StepStore
from talentloom.llm.linking import link_within_groups
from talentloom.runtime import create_local_df, settings
from tests.llm.corpora import brute_force_connected_components


@pytest.fixture
def steps(spark):
    with StepStore(spark) as store:
        yield store


def test_connected_components_handles_long_paths_and_large_stars_across_tasks(
    spark, steps, many_tasks
):
    path = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *pairwise(path),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7001),
        (7001, 7000),
        (8000, 8000),
    ]
    actual = connected_components(
        create_local_df(spark, edges, "left long, right long"), steps
    ).collect()
    expected = (
        dict.fromkeys(path, -100)
        | dict.fromkeys([*range(1000, 3000), 5000], 1000)
        | {7000: 7000, 7001: 7000}
    )
    assert len(actual) == len(expected) and dict(actual) == expected


def test_tiled_linking_matches_brute_force_with_bounded_tile_size(spark, steps):
    rng = random.Random(2)
    positions = {
        node: 0.0 if node < 150 else rng.uniform(0.5, 150) for node in range(300)
    }
    groups = {node: {0, 1 + node % 60} for node in positions}

    def make_comparator(payloads):
        values = payloads.to_numpy()

        def is_close(left, right):
            assert max(Counter(left.tolist()).values(), default=0) < 50
            return np.abs(values[left] - values[right]) <= 1

        return is_close

    members_df = create_local_df(
        spark,
        [(group, node) for node in groups for group in groups[node]],
        "group long, id long",
    )
    payloads_df = create_local_df(spark, positions.items(), "id long, payload double")
    edges_df = link_within_groups(members_df, payloads_df, make_comparator, 16, steps)
    actual = dict(connected_components(edges_df, steps).collect())
    expected = brute_force_connected_components(
        positions, lambda left, right: abs(positions[left] - positions[right]) <= 1
    )
    assert {node: actual.get(node, node) for node in positions} == expected


def test_group_of_duplicates_needs_one_comparison_per_member(spark, steps):
    comparisons = spark.sparkContext.accumulator(0)

    def make_comparator(_):
        def always_match(left, right):
            comparisons.add(len(left))
            return np.ones(len(left), bool)

        return always_match

    nodes_df = spark.range(5000).selectExpr("0L AS group", "id", "1 AS payload")
    edges_df = link_within_groups(
        nodes_df.drop("payload"), nodes_df.drop("group"), make_comparator, 16, steps
    )
    assert len(edges_df.collect()) == comparisons.value == 5000


@pytest.mark.parametrize(
    "places",
    [[-50.0] + [0.0] * 2000, [-1.0] + [0.0] * 1400 + [1.0] * 600],
    ids=["the first leader is an outlier", "the first leader lies at the edge"],
)
def test_comparison_count_stays_linear_with_poor_initial_leader(spark, steps, places):
    comparisons = spark.sparkContext.accumulator(0)

    def make_comparator(payloads):
        values = payloads.to_numpy()

        def is_close(left, right):
            comparisons.add(len(left))
            return np.abs(values[left] - values[right]) <= 1

        return is_close

    nodes_df = create_local_df(spark, enumerate(places), "id long, payload double")
    edges_df = steps.store(
        link_within_groups(
            nodes_df.selectExpr("0L AS group", "id"),
            nodes_df,
            make_comparator,
            16,
            steps,
        )
    )
    assert comparisons.value < 4 * len(places)
    connected_nodes = [
        node for node, position in enumerate(places) if abs(position) <= 1
    ]
    assert dict(connected_components(edges_df, steps).collect()) == dict.fromkeys(
        connected_nodes, connected_nodes[0]
    )


def test_hot_key_collisions_include_singleton_entries_from_other_partitions(spark):
    dtype = np.dtype([("key", "<i8"), ("id", "<i8")])

    def build_entries(batch):
        ids = batch["doc_id"].to_numpy()
        keys = np.select(
            [(ids < 200) | (ids == 999), np.isin(ids, [300, 700])], [-8, -20], 2 * ids
        )
        return np.array(list(zip(keys, ids, strict=True)), dtype)

    docs_df = spark.range(0, 1000, 1, 4).selectExpr("id AS doc_id", "'' AS text")
    actual = find_key_collisions(docs_df, build_entries, dtype).collect()
    assert sorted(actual) == [
        (-20, 300),
        (-20, 700),
        *((-8, node) for node in [*range(200), 999]),
    ]


def test_no_entries_lost_with_small_buckets_and_evicted_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(collisions, "_BUCKET_BYTES", 1 << 16)
    monkeypatch.setattr(collisions, "_MAX_HOT_KEYS", 0)
    dtype = np.dtype([("key", "<i8"), ("id", "<i8")])
    entries_per_doc = 600_000
    colliding_ids = [
        *range(20),
        entries_per_doc,
        *range(2 * entries_per_doc, 2 * entries_per_doc + 20),
    ]

    def build_entries(batch):
        entries = np.empty(entries_per_doc, dtype)
        entries["id"] = batch["doc_id"][0].as_py() * entries_per_doc + np.arange(
            entries_per_doc
        )
        entries["key"] = np.where(
            np.isin(entries["id"], colliding_ids), -8, 2 * entries["id"]
        )
        return entries

    docs_df = spark.range(0, 3, 1, 1).selectExpr("id AS doc_id", "'' AS text")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = find_key_collisions(
            docs_df, build_entries, dtype, 3 * entries_per_doc
        ).collect()
    assert sorted(actual) == [(-8, node) for node in colliding_ids]
