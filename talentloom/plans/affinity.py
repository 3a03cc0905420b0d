"""Text similarity features between job categories and an employee's training history."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.operators.relational import union_all, union_with_tag
from talentloom.operators.similarity import (
    AffinityScorer,
    embed_distinct,
    make_hashed_subword_encoder,
    compute_similarity_matrix,
    subword_encoder,
)
from talentloom.plans.tables import PAIR_TABLES, StaffTables, get_block_store
from talentloom.plans.trainings import DIGITAL_LABELS, HR_LABELS
from talentloom.runtime import run_concurrently
from talentloom.sources.blocks import Block
from talentloom.sources.staff import CATEGORY, EMPLOYEE, PAIR
from talentloom.sources.store import TableStore

# Placeholder title or category of in-house courses. It carries no information about their subject.
IN_HOUSE_COURSE_LABEL = "社内制作コース"

TEXT_COLUMNS = {
    "train_pairs": (CATEGORY,),
    "test_pairs": (CATEGORY,),
    "lesson_activity": ("course_title", "course_category"),
    "digital_trainings": DIGITAL_LABELS,
    "hr_programs": HR_LABELS,
}
# Maps each training history column to its source table.
HISTORY_TABLE_BY_COLUMN = {
    column: table
    for table, columns in TEXT_COLUMNS.items()
    for column in columns
    if column != CATEGORY
}


def _get_text_history(tables: StaffTables, column: str) -> DataFrame:
    texts = tables.interactions(HISTORY_TABLE_BY_COLUMN[column], column).select(
        EMPLOYEE, F.col(column).alias("text")
    )
    return (
        texts.filter(F.col("text") != IN_HOUSE_COURSE_LABEL)
        if HISTORY_TABLE_BY_COLUMN[column] == "lesson_activity"
        else texts
    )


def _build_affinity_features(
    tables: StaffTables, make_scorer: Callable, columns: Mapping[str, str]
) -> DataFrame:
    """Build the mean, max and min similarity features for each text column, prefixed with its key in ``columns``."""
    history_loaders = [
        partial(_get_text_history, tables, column) for column in columns.values()
    ]
    scorer, *histories = run_concurrently(tables.spark, make_scorer, *history_loaders)
    return scorer.history_affinity(dict(zip(columns, histories, strict=True)))


def _make_affinity_block(
    name: str, prefix: str, table: str, columns: Mapping[str, str]
) -> Block:
    sources = (*PAIR_TABLES, table, "token_vectors")
    return Block(
        name,
        PAIR,
        lambda tables: _build_affinity_features(tables, tables.affinity, columns),
        prefix,
        sources,
    )


def _build_subword_affinity(tables: StaffTables) -> DataFrame:
    make_scorer = partial(
        AffinityScorer, tables.pairs(), EMPLOYEE, CATEGORY, subword_encoder
    )
    return _build_affinity_features(
        tables,
        make_scorer,
        {f"{column}_": column for column in HISTORY_TABLE_BY_COLUMN},
    )


SUBWORD_AFFINITY = Block(
    "subword_affinity",
    PAIR,
    _build_subword_affinity,
    "subword_",
    sources=tuple(TEXT_COLUMNS),
)
LESSON_CATEGORY_AFFINITY = _make_affinity_block(
    "lesson_category_affinity", "category_", "lesson_activity", {"": "course_category"}
)
LESSON_TITLE_AFFINITY = _make_affinity_block(
    "lesson_title_affinity", "title_", "lesson_activity", {"": "course_title"}
)
DIGITAL_AFFINITY = _make_affinity_block(
    "digital_affinity",
    "digital_",
    "digital_trainings",
    {"category_": "training_category", "name_": "training_name"},
)
HR_AFFINITY = _make_affinity_block(
    "hr_affinity",
    "hr_",
    "hr_programs",
    {"category_": "program_category", "name_": "program_name"},
)


def _union_text_columns(tables: StaffTables) -> DataFrame:
    columns = [
        (name, column)
        for name, table_columns in TEXT_COLUMNS.items()
        for column in table_columns
    ]
    return union_all(
        tables[name].select(column).toDF("text") for name, column in columns
    )


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every distinct category, title and training name, encoding each once."""
    tables = StaffTables(spark, data_dir)
    return embed_distinct(_union_text_columns(tables), "text", tables.encoder())


def embed_texts_by_subwords(
    spark: SparkSession, data_dir: str, width: int = 256
) -> DataFrame:
    """Like ``embed_texts``, but using hashed character n-grams, so there is no model and no out-of-vocabulary word."""
    return embed_distinct(
        _union_text_columns(StaffTables(spark, data_dir)),
        "text",
        make_hashed_subword_encoder(width),
    )


def category_title_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every job category to every distinct course title except the in-house placeholder."""
    tables = StaffTables(spark, data_dir)
    titles = tables["lesson_activity"].filter(
        F.col("course_title") != IN_HOUSE_COURSE_LABEL
    )
    return compute_similarity_matrix(
        tables.pairs(), CATEGORY, titles, "course_title", tables.encoder()
    )


def lesson_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair by the job category's similarity to the course categories that the employee studied."""
    return LESSON_CATEGORY_AFFINITY.build(StaffTables(spark, data_dir))


def lesson_title_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair by the job category's similarity to the course titles that the employee studied."""
    return LESSON_TITLE_AFFINITY.build(StaffTables(spark, data_dir))


def digital_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair by the job category's similarity to the employee's digital training categories and names."""
    return DIGITAL_AFFINITY.build(StaffTables(spark, data_dir))


def hr_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair by the job category's similarity to the employee's HR program categories and names."""
    return HR_AFFINITY.build(StaffTables(spark, data_dir))


def subword_affinity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all 18 similarity features from character n-gram overlap, without a model, and store them as one block.

    The result has one row per pair and history column (``attribute``), with the size of that history as ``n_texts``.
    """
    tables = StaffTables(spark, data_dir)
    store = get_block_store(TableStore.at(spark, output_dir))
    store.build([SUBWORD_AFFINITY], tables, version=tables.version)
    histories = union_with_tag(
        {
            column: _get_text_history(tables, column).dropna()
            for column in HISTORY_TABLE_BY_COLUMN
        },
        "attribute",
    )
    text_counts = histories.groupBy(EMPLOYEE).agg(
        *[
            F.count_if(F.col("attribute") == name).alias(name)
            for name in HISTORY_TABLE_BY_COLUMN
        ]
    )

    def build_feature_struct(column: str) -> Column:
        stats = [
            F.col(f"{column}_{stat}").alias(stat)
            for stat in ("sim_mean", "sim_max", "sim_min")
        ]
        return F.struct(
            F.lit(column).alias("attribute"),
            F.coalesce(column, F.lit(0)).alias("n_texts"),
            *stats,
        )

    features_df = store.load(SUBWORD_AFFINITY.name, for_join=True).join(
        text_counts, EMPLOYEE, "left"
    )
    return features_df.select(
        *PAIR, F.inline(F.array(*map(build_feature_struct, HISTORY_TABLE_BY_COLUMN)))
    )
