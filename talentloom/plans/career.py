"""Features from the career survey and the position history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.operators.aggregates import with_answer_sentiment, first_and_last_state
from talentloom.operators.labels import (
    Vocabulary,
    unpivot_label_counts,
    one_hot_column_names,
    index_labels,
    one_hot_encode,
    pivot_label_counts,
)
from talentloom.operators.relational import latest_per_key, union_with_tag
from talentloom.plans.tables import StaffTables, build_label_encoding, read_typed_table
from talentloom.runtime import materialize
from talentloom.sources.blocks import Block
from talentloom.sources.staff import EMPLOYEE
from talentloom.sources.store import TableStore

POSITION_LABELS = ("work_type", "job_title")
CODED_YEARS = (22, 23, 24)


def _build_survey_features(tables: StaffTables) -> DataFrame:
    survey_df = tables["career_survey"]
    return with_answer_sentiment(survey_df, survey_df.drop(EMPLOYEE).columns)


def _build_position_label_counts(tables: StaffTables) -> DataFrame:
    positions_df = tables["position_history"].distinct()
    return pivot_label_counts(
        positions_df, EMPLOYEE, tables.vocabulary(*POSITION_LABELS), "short_year"
    )


SURVEY_FEATURES = Block(
    "survey_features", (EMPLOYEE,), _build_survey_features, sources=("career_survey",)
)
POSITION_LABEL_COUNTS = Block(
    "position_label_counts",
    (EMPLOYEE,),
    _build_position_label_counts,
    sources=("position_history",),
    encodings=(build_label_encoding(*POSITION_LABELS),),
)


def survey_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's numeric answers, with counts of positive and negative answers."""
    return SURVEY_FEATURES.build(StaffTables(spark, data_dir))


def position_label_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write years per work type and job title, pivoted by label, and return the populated counts in long format."""
    tables = StaffTables(spark, data_dir)
    pivoted_df = TableStore.at(spark, output_dir).write(
        POSITION_LABEL_COUNTS.name, POSITION_LABEL_COUNTS.build(tables)
    )
    unpivoted_df = unpivot_label_counts(
        pivoted_df, EMPLOYEE, tables.vocabulary(*POSITION_LABELS)
    )
    return unpivoted_df.select(
        EMPLOYEE, "attribute", "label", F.col("n").alias("n_years")
    )


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's most recent position. Null labels are not forward-filled from earlier years."""
    return latest_per_key(
        read_typed_table(spark, data_dir, "position_history"), [EMPLOYEE], "short_year"
    )


def position_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's distinct title count, first and last title, and title code for each recent year."""
    positions_df = read_typed_table(spark, data_dir, "position_history")
    first_title, last_title = first_and_last_state("job_title", "short_year")
    yearly_code_cols = [
        F.max(F.when(F.col("short_year") == year, F.col("code")))
        .cast("int")
        .alias(f"code_{year}")
        for year in CODED_YEARS
    ]
    return (
        positions_df.join(
            index_labels(positions_df, "job_title", "code"), "job_title", "left"
        )
        .groupBy(EMPLOYEE)
        .agg(
            F.count_distinct("job_title").alias("distinct_titles"),
            first_title.alias("first_title"),
            last_title.alias("last_title"),
            *yearly_code_cols,
        )
    )


def position_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the one-hot encoded first and last job titles, and return one row per employee and ``side``."""
    positions_df = read_typed_table(spark, data_dir, "position_history").filter(
        "job_title IS NOT NULL"
    )
    sides = ("first", "last")
    first_last_df = positions_df.groupBy(EMPLOYEE).agg(
        *first_and_last_state("job_title", "short_year")
    )
    titles_df = materialize(first_last_df.toDF(EMPLOYEE, *sides))
    vocabulary = Vocabulary.fit(dict.fromkeys(sides, titles_df))
    encoded_df = TableStore.at(spark, output_dir).write(
        "position_one_hot", one_hot_encode(titles_df, vocabulary)
    )
    dfs_by_side = {
        side: encoded_df.select(
            EMPLOYEE,
            F.col(side).alias("job_title"),
            F.array(*one_hot_column_names(vocabulary.of(side)))
            .cast("array<int>")
            .alias("indicators"),
        )
        for side in sides
    }
    return union_with_tag(dfs_by_side, "side").select(
        EMPLOYEE, "side", "job_title", "indicators"
    )
