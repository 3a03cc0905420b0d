"""Entity and item embeddings from the SVD of an interaction matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentloom.functions.names import quoted
from talentloom.functions.numbers import nan_to_null
from talentloom.operators.labels import index_labels
from talentloom.operators.relational import lookup_join
from talentloom.operators.svd import compute_right_singular_vectors
from talentloom.runtime import materialize, run_concurrently


def build_interaction_matrix(
    events: DataFrame, entity: str, item: str, weight: str | None = None
) -> DataFrame:
    """Aggregate events to one row per entity and item, with ``n_events`` and total ``weight`` (default 1 per event).

    Events with a null item get their own row, so that their entity is not dropped.
    """
    value = (
        F.lit(1.0)
        if weight is None
        else F.coalesce(nan_to_null(F.col(weight).cast("double")), F.lit(0.0))
    )
    return events.groupBy(entity, item).agg(
        F.count("*").alias("n_events"), F.sum(value).alias("weight")
    )


def with_dense_indexes(
    matrix: DataFrame, entity: str, item: str, entity_index: str, item_index: str
) -> DataFrame:
    """Add contiguous zero-based row and column indexes, in ascending key order."""
    entries_df = materialize(matrix.filter(F.col(item).isNotNull()))
    entity_index_df, item_index_df = run_concurrently(
        matrix.sparkSession,
        lambda: index_labels(entries_df, entity, entity_index),
        lambda: index_labels(entries_df, item, item_index),
    )
    return lookup_join(
        lookup_join(entries_df, item_index_df, item), entity_index_df, entity
    )


def project_entities(entries_df: DataFrame, entity: str, rank: int = 8) -> DataFrame:
    """Compute each entity's ``n_events``, ``total_weight``, ``svd`` (its matrix row times V) and ``mean_svd``.

    Each row of ``entries_df`` must have its item's ``vector``. ``mean_svd`` is the mean of those vectors over the
    entity's events, ignoring event weights. Both output vectors are null for an entity with no known items.
    """
    components = range(rank)
    n_events_sql = "sum(CASE WHEN vector IS NOT NULL THEN n_events END)"
    projection_sql = ", ".join(f"sum(weight * vector[{j}])" for j in components)
    mean_sql = ", ".join(
        f"sum(n_events * vector[{j}]) / {n_events_sql}" for j in components
    )
    return entries_df.groupBy(entity).agg(
        F.expr(f"coalesce({n_events_sql}, 0) AS n_events"),
        F.expr("sum(IF(vector IS NULL, 0D, weight)) AS total_weight"),
        F.expr(f"CASE WHEN count(vector) > 0 THEN array({projection_sql}) END AS svd"),
        F.expr(f"CASE WHEN count(vector) > 0 THEN array({mean_sql}) END AS mean_svd"),
    )


def compute_item_vectors(
    matrix: DataFrame, entity: str, item: str, rank: int = 8
) -> DataFrame:
    """Return each item's row of V as ``vector``, given a materialized :func:`build_interaction_matrix` result."""
    items_df = matrix.select(item).filter(F.col(item).isNotNull()).distinct()
    return compute_right_singular_vectors(matrix, entity, item, "weight", rank).attach(
        items_df, item
    )


def svd_entity_embedding(
    events: DataFrame, entity: str, item: str, weight: str | None = None, rank: int = 8
) -> DataFrame:
    """Factorize an event log's :func:`build_interaction_matrix` result, then apply :func:`project_entities`."""
    matrix = materialize(build_interaction_matrix(events, entity, item, weight))
    factors = compute_right_singular_vectors(matrix, entity, item, "weight", rank)
    return project_entities(factors.attach(matrix, item), entity, rank)


def svd_item_embedding(
    events: DataFrame, entity: str, item: str, weight: str | None = None, rank: int = 8
) -> DataFrame:
    """Compute each item's ``n_events``, ``n_entities`` and ``vector`` (its row of V)."""
    matrix = materialize(
        build_interaction_matrix(
            events.filter(F.col(item).isNotNull()), entity, item, weight
        )
    )
    items_df = matrix.groupBy(item).agg(
        F.sum("n_events").alias("n_events"), F.count("*").alias("n_entities")
    )
    return compute_right_singular_vectors(matrix, entity, item, "weight", rank).attach(
        items_df, item
    )


def expand_embedding_columns(
    embedding: DataFrame, entity: str, rank: int = 8
) -> DataFrame:
    """Flatten an entity embedding to one column per component: all ``svd_{j}``, then all ``mean_svd_{j}``."""
    component_exprs = [
        f"{vector}[{j}] AS {vector}_{j}"
        for vector in ("svd", "mean_svd")
        for j in range(rank)
    ]
    return embedding.selectExpr(quoted(entity), *component_exprs)
