"""Pipeline stages that wrap the corpus operators.

Each stage takes a Spark session, the previous stage's output, and the directory containing the other tables. All
stages except :func:`write_tokens` preserve the input schema.

The first stage drops rows with a null id or with null or empty text. Texts are never truncated. Duplicate rows are
kept or dropped together until :func:`drop_near_duplicates` deduplicates them. Every stage that filters by id raises
an error if one id maps to two different texts. All stages accept an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.llm import mixing, token_files, weak_labels
from talentloom.llm.corpus import (
    StepStore,
    require_one_text_per_id,
    prepare_for_text_join,
    table,
    select_texts,
)
from talentloom.llm.decontamination import find_contamination
from talentloom.llm.near_duplicates import find_near_duplicate_groups
from talentloom.llm.queries import END_ID, SOURCE_WEIGHTS
from talentloom.operators.tokens import get_default_tokenizer_path
from talentloom.runtime import materialize, new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _join_on_doc_id(docs: DataFrame, materialized_df: DataFrame, how: str) -> DataFrame:
    ids_df = prepare_for_text_join(materialized_df.select("doc_id"))
    return docs.filter("doc_id IS NOT NULL").join(
        ids_df, docs["doc_id"] == ids_df["doc_id"], how
    )


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return _join_on_doc_id(docs, materialize(rejected_df.select("doc_id")), "anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a weakly supervised quality classifier."""
    require_one_text_per_id(select_texts(docs))
    scorer, _ = weak_labels.train_from_weak_labels(docs)
    return _exclude_documents(
        docs, weak_labels.classify_quality(docs, scorer).filter("NOT kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row (the smallest id) per group."""
    decisions_df = find_near_duplicate_groups(docs).groupBy("doc_id", "kept").count()
    duplicates_df = materialize(decisions_df.filter("NOT kept OR count > 1"))
    unique_df = _join_on_doc_id(docs, duplicates_df, "anti")
    repeated_ids_df = duplicates_df.filter("kept")
    if repeated_ids_df.count() == 0:
        return unique_df
    return unique_df.union(
        _join_on_doc_id(docs, repeated_ids_df, "semi").dropDuplicates(["doc_id"])
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a ten-word n-gram from the ``benchmark`` table, or a shorter item in full."""
    return _exclude_documents(
        docs,
        find_contamination(docs, table(spark, data_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample and upsample whole documents to match the source weights, and order them by the mixing schedule.

    Upsampled copies keep their ``doc_id``.
    """
    return mixing.select_mixed_documents(
        docs, mixing.mix_sources(docs, mixing.cycled_weights(SOURCE_WEIGHTS))
    )


def _input_position(docs: DataFrame) -> Column:
    """Return a sort key for the input row order. Spark reads files in size order, so stored tables sort by path."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    return F.struct(
        F.length(file_metadata["file_path"]),
        file_metadata["file_path"],
        file_metadata["row_index"],
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to token files in input order, which preserves the source mix throughout the token stream.

    Returns each document's offset, token count and checksum, as read back from the files.
    """
    folder = output_dir or new_work_dir(spark, "tokens")
    token_files.write_token_files(
        docs, folder, get_default_tokenizer_path(), END_ID, order=_input_position(docs)
    )
    return token_files.token_checksums(spark, folder)


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run named stages in order on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = table(spark, data_dir, "documents")
    with StepStore(spark) as steps:
        for _, stage in stages[:-1]:
            docs = steps.store(stage(spark, docs, data_dir))
        return steps.result(stages[-1][1](spark, docs, data_dir))
