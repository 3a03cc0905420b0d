"""Connected components using distributed union-find."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentloom.llm.arrays import rebatch_by_key
from talentloom.llm.corpus import Batches, StepStore, skew_join_with_counts, map_batches

_EDGE_BATCH_BYTES = 16 << 20


def find_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the root of each, which is the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return nodes, nodes[parent]


def _union_find_batches(batches: Batches):
    for edges in rebatch_by_key(batches, ["id"], _EDGE_BATCH_BYTES):
        nodes, roots = find_roots(edges["id"].to_numpy(), edges["parent"].to_numpy())
        yield {"id": nodes[nodes != roots], "parent": roots[nodes != roots]}


def connected_components(edges_df: DataFrame, step_store: StepStore) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest id in the component) for each node connected to another node.

    ``edges_df`` has the columns ``left`` and ``right``. Each iteration runs union-find within each partition, then
    uses a join to compress paths across partitions, until every node points to its root. Edges are partitioned by
    their larger node id, so the root of a very large component does not cause partition skew.
    """
    forest_df = edges_df.select(
        F.greatest("left", "right").alias("id"),
        F.least("left", "right").alias("parent"),
    )
    while True:
        partitioned_df = forest_df.repartition("id").sortWithinPartitions("id")
        forest_df = step_store.store(
            map_batches(partitioned_df, _union_find_batches, "id long, parent long")
        )
        # Add each parent as its own candidate root. A node has converged when all its candidate roots are equal.
        candidates_df = forest_df.union(forest_df.select("parent", "parent"))
        min_max_aggs = F.min("parent").alias("component"), F.max("parent").alias(
            "rival"
        )
        nodes_df = step_store.store(
            candidates_df.groupBy("id").agg(*min_max_aggs, F.count("*").alias("count"))
        )
        unconverged_df = nodes_df.filter(F.col("component") != F.col("rival"))
        if unconverged_df.count() == 0:
            return nodes_df.select("id", "component")
        parent_updates_df = unconverged_df.select(
            F.col("id").alias("parent"), "component", "count"
        )
        joined_df = skew_join_with_counts(
            forest_df, parent_updates_df, "parent", "left"
        )
        forest_df = joined_df.select(
            "id", F.coalesce("component", "parent").alias("parent")
        )
