"""Features from the digital training and HR program logs. Duplicate rows are included in the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.operators.aggregates import distinct_summary, interval_summary
from talentloom.operators.labels import unpivot_label_counts, pivot_label_counts
from talentloom.plans.tables import StaffTables, build_label_encoding, read_typed_table
from talentloom.sources.blocks import Block
from talentloom.sources.staff import EMPLOYEE
from talentloom.sources.store import TableStore

DIGITAL_LABELS = ("training_category", "training_name")
HR_LABELS = ("program_category", "program_name")


def _build_digital_features(tables: StaffTables) -> DataFrame:
    log_df = tables["digital_trainings"]
    totals_df = log_df.groupBy(EMPLOYEE).agg(
        *distinct_summary("training_name", "training_category")
    )
    return totals_df.join(
        pivot_label_counts(
            log_df, EMPLOYEE, tables.vocabulary(*DIGITAL_LABELS), "held_at"
        ),
        EMPLOYEE,
    )


def _build_hr_label_counts(tables: StaffTables) -> DataFrame:
    return pivot_label_counts(
        tables["hr_programs"], EMPLOYEE, tables.vocabulary(*HR_LABELS), "starts_at"
    )


DIGITAL_FEATURES = Block(
    "digital_features",
    (EMPLOYEE,),
    _build_digital_features,
    prefix="digital_",
    sources=("digital_trainings",),
    encodings=(build_label_encoding(*DIGITAL_LABELS),),
)
HR_LABEL_COUNTS = Block(
    "hr_label_counts",
    (EMPLOYEE,),
    _build_hr_label_counts,
    prefix="hr_",
    sources=("hr_programs",),
    encodings=(build_label_encoding(*HR_LABELS),),
)


def digital_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write digital training counts per employee and return the non-null counts in long format.

    Totals include undated trainings; the counts per category and name do not. For those counts,
    ``feature`` is the label prefixed with 'category:' or 'name:'.
    """
    tables = StaffTables(spark, data_dir)
    features_df = TableStore.at(spark, output_dir).write(
        DIGITAL_FEATURES.name, DIGITAL_FEATURES.build(tables)
    )
    prefixed_label = F.concat(
        F.substring_index("attribute", "_", -1), F.lit(":"), "label"
    )
    counts_df = unpivot_label_counts(
        features_df, EMPLOYEE, tables.vocabulary(*DIGITAL_LABELS)
    )
    return counts_df.select(
        EMPLOYEE, F.coalesce(prefixed_label, "column_name").alias("feature"), "n"
    )


def hr_label_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write counts of dated HR programs pivoted by category and name, and return the non-null counts in long format."""
    tables = StaffTables(spark, data_dir)
    counts_df = TableStore.at(spark, output_dir).write(
        HR_LABEL_COUNTS.name, HR_LABEL_COUNTS.build(tables)
    )
    return unpivot_label_counts(
        counts_df, EMPLOYEE, tables.vocabulary(*HR_LABELS)
    ).drop("column_name")


def hr_interval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employee's HR programs: total days, date range, and distinct name and category counts."""
    programs_df = read_typed_table(spark, data_dir, "hr_programs")
    return programs_df.groupBy(EMPLOYEE).agg(
        *distinct_summary("program_name", "program_category"),
        *interval_summary("starts_at", "ends_at"),
    )
