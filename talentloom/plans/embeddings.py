"""Eight-dimensional employee and course embeddings from the SVD of employee-item interaction matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from talentloom.operators.embeddings import (
    expand_embedding_columns,
    build_interaction_matrix,
    compute_item_vectors,
    project_entities,
    svd_entity_embedding,
    svd_item_embedding,
    with_dense_indexes,
)
from talentloom.operators.relational import lookup_join_by_digest, union_with_tag
from talentloom.plans.tables import StaffTables, build_item_encoding, read_typed_table
from talentloom.plans.trainings import DIGITAL_LABELS, HR_LABELS
from talentloom.runtime import map_concurrently
from talentloom.sources.blocks import Block
from talentloom.sources.staff import EMPLOYEE


def _make_embedding_block(prefix: str, table_name: str, item: str) -> Block:
    def build(tables: StaffTables) -> DataFrame:
        interactions_df = lookup_join_by_digest(
            tables.interactions(table_name, item), tables.encoding(item_encoding), item
        )
        return expand_embedding_columns(
            project_entities(interactions_df, EMPLOYEE), EMPLOYEE
        )

    item_encoding = build_item_encoding(
        f"{prefix}_vectors",
        table_name,
        item,
        lambda df: compute_item_vectors(df, EMPLOYEE, item),
    )
    return Block(
        f"{prefix}_embedding",
        (EMPLOYEE,),
        build,
        f"{prefix}_",
        sources=(table_name,),
        encodings=(item_encoding,),
    )


COURSE_TITLE_EMBEDDING = _make_embedding_block(
    "course_title", "lesson_activity", "course_title"
)
COURSE_ID_EMBEDDING = _make_embedding_block("course_id", "lesson_activity", "course_id")
DIGITAL_CATEGORY_EMBEDDING = _make_embedding_block(
    "digital_category", "digital_trainings", "training_category"
)
DIGITAL_NAME_EMBEDDING = _make_embedding_block(
    "digital_name", "digital_trainings", "training_name"
)
HR_CATEGORY_EMBEDDING = _make_embedding_block(
    "hr_category", "hr_programs", "program_category"
)
HR_NAME_EMBEDDING = _make_embedding_block("hr_name", "hr_programs", "program_name")


def _load_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed_table(spark, data_dir, "lesson_activity")


def _embed_by_counts(events_df: DataFrame, item: str) -> DataFrame:
    return svd_entity_embedding(events_df, EMPLOYEE, item).drop("total_weight")


def _embed_by_attribute(events_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    embedding_dfs = map_concurrently(
        events_df.sparkSession,
        lambda attribute: _embed_by_counts(events_df, attribute),
        attributes,
    )
    return union_with_tag(
        dict(zip(attributes, embedding_dfs, strict=True)), "attribute"
    )


def course_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse employee-course matrix of lesson counts and summed completion, with dense indexes."""
    matrix_df = build_interaction_matrix(
        _load_lessons(spark, data_dir), EMPLOYEE, "course_id", "completion_pct"
    )
    key_cols = (EMPLOYEE, "course_id", "employee_index", "course_index")
    return with_dense_indexes(matrix_df, *key_cols).select(
        *key_cols, "n_events", "weight"
    )


def course_title_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute employee embeddings from lesson counts per course title."""
    return _embed_by_counts(_load_lessons(spark, data_dir), "course_title")


def course_id_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute employee embeddings from lesson counts per course ID."""
    return _embed_by_counts(_load_lessons(spark, data_dir), "course_id")


def weighted_course_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute employee embeddings from course interactions, weighting each lesson by its completion percentage."""
    return svd_entity_embedding(
        _load_lessons(spark, data_dir), EMPLOYEE, "course_id", "completion_pct"
    )


def course_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute course embeddings from employee-course interactions."""
    courses_df = svd_item_embedding(
        _load_lessons(spark, data_dir), EMPLOYEE, "course_id"
    )
    return courses_df.withColumnRenamed("n_entities", "learners")


def digital_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate employee embeddings from digital training categories and names."""
    return _embed_by_attribute(
        read_typed_table(spark, data_dir, "digital_trainings"), DIGITAL_LABELS
    )


def hr_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate employee embeddings from HR program categories and names."""
    return _embed_by_attribute(
        read_typed_table(spark, data_dir, "hr_programs"), HR_LABELS
    )
