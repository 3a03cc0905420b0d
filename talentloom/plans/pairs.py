"""The employee-category spine that features join to, its key checks, and shared encodings and vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.operators.keys import DuplicateKeyError, find_duplicate_keys
from talentloom.operators.labels import index_labels, build_vocabulary_table
from talentloom.operators.metrics import summarize_class_balance
from talentloom.operators.relational import union_with_tag
from talentloom.plans.tables import (
    LABEL_TABLES,
    PAIR_TABLES,
    StaffTables,
    read_typed_table,
)
from talentloom.sources.blocks import Block, BlockStore
from talentloom.sources.staff import CATEGORY, EMPLOYEE, PAIR, TARGET
from talentloom.sources.store import TableStore


def _build_category_codes(tables: StaffTables) -> DataFrame:
    codes = index_labels(tables.pairs(), CATEGORY, "category_code")
    return codes.withColumn("category_code", F.col("category_code").cast("int"))


def _count_unknown_category_rows(tables: StaffTables, codes: DataFrame) -> int:
    return (
        tables.pairs()
        .groupBy(CATEGORY)
        .count()
        .join(codes, CATEGORY, "anti")
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )


PAIR_KEYS = Block(
    "pair_keys", PAIR, lambda tables: tables.pairs().select(*PAIR), sources=PAIR_TABLES
)
PAIR_TARGETS = Block(
    "pair_targets",
    PAIR,
    lambda tables: tables["train_pairs"].select(*PAIR, TARGET),
    sources=("train_pairs",),
)
_CATEGORY_ENCODING = Block(
    "category_codes",
    (CATEGORY,),
    _build_category_codes,
    sources=PAIR_TABLES,
    count_unknown=_count_unknown_category_rows,
)
CATEGORY_CODES = Block(
    "category_codes",
    (CATEGORY,),
    lambda tables: tables.encoding(_CATEGORY_ENCODING),
    sources=(),
    encodings=(_CATEGORY_ENCODING,),
)


def pair_spine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the union of the train and test pairs, persisting the keys and targets. Fails on duplicate pairs."""
    tables = StaffTables(spark, data_dir)
    BlockStore(TableStore.at(spark, output_dir)).build(
        [PAIR_KEYS, PAIR_TARGETS], tables, reuse=False
    )
    return tables.pairs()


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the job categories, fitting on both pair tables so that training and scoring use the same codes."""
    return CATEGORY_CODES.build(StaffTables(spark, data_dir))


def label_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the vocabulary used by all count features, with each label's code and column name."""
    tables = StaffTables(spark, data_dir)
    vocabulary = build_vocabulary_table(
        {attribute: tables[name] for attribute, name in LABEL_TABLES.items()}
    )
    return TableStore.at(spark, output_dir).write("label_vocabulary", vocabulary)


def key_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the duplicate keys in tables whose keys should be unique.

    With ``strict``, raise ``DuplicateKeyError`` if any are found.
    """
    tables = StaffTables(spark, data_dir)
    checks = {
        "pairs": (tables.pairs(), [CATEGORY]),
        "career_survey": (tables["career_survey"], []),
        "overtime_months": (tables["overtime_months"], ["work_month"]),
        "position_history": (tables["position_history"], ["short_year"]),
    }
    duplicates_by_check = {
        name: find_duplicate_keys(df, [EMPLOYEE, *sub_keys], name).select(
            EMPLOYEE,
            F.concat_ws("", *[F.col(key).cast("string") for key in sub_keys]).alias(
                "sub_key"
            ),
            "copies",
        )
        for name, (df, sub_keys) in checks.items()
    }
    violations = union_with_tag(duplicates_by_check, "check_name")
    if strict and (examples := violations.take(1)):
        raise DuplicateKeyError(
            f"A key is repeated, for example {examples[0].asDict()}."
        )
    return violations


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative labels per job category and overall, with the ratio used as the class weight."""
    balance = summarize_class_balance(
        read_typed_table(spark, data_dir, "train_pairs"), TARGET, EMPLOYEE, CATEGORY
    )
    return balance.withColumnRenamed("entities", "employees")
