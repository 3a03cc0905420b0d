"""Jobs that run each corpus operator on a directory of Parquet tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.llm import (
    decontamination,
    fuzzy_lines,
    licenses,
    mixing,
    passages,
    token_files,
    warc,
    weak_labels,
)
from talentloom.llm.conversations import repair_conversations
from talentloom.llm.corpus import table
from talentloom.llm.hard_negatives import mine_hard_negatives
from talentloom.llm.language_id import identify_languages, train_language_model
from talentloom.llm.near_duplicates import find_near_duplicate_groups
from talentloom.llm.quality_rules import score_quality, train_quality_model
from talentloom.operators.tokens import get_default_tokenizer_path
from talentloom.runtime import new_work_dir

SOURCE_WEIGHTS = (1, 2, 3)
END_ID = 2
ANCHOR_STEP = 100


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near duplicates of a passage in an earlier document."""
    docs = table(spark, data_dir, "documents")
    return passages.remove_passages(docs, passages.find_repeated_passages(docs))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, then read them back and describe the payloads."""
    archive_dir = output_dir or new_work_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), archive_dir)
    return warc.describe_payloads(warc.read_archives(spark, archive_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license names and notices in each document, with the match locations as JSON."""
    return licenses.scan_licenses(table(spark, data_dir, "documents")).withColumn(
        "matches", F.to_json("matches")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    return find_near_duplicate_groups(table(spark, data_dir, "documents"), width=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched benchmark items."""
    contamination = decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a data mix whose source weights cycle through 1, 2, 3."""
    return mixing.mix_sources(
        table(spark, data_dir, "documents"), mixing.cycled_weights(SOURCE_WEIGHTS)
    ).documents


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules and a classifier trained on the quality labels."""
    docs = table(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_model(docs, table(spark, data_dir, "labels"))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    token_dir = output_dir or new_work_dir(spark, "tokens")
    token_files.write_token_files(
        table(spark, data_dir, "documents"),
        token_dir,
        get_default_tokenizer_path(),
        END_ID,
    )
    return token_files.token_checksums(spark, token_dir)


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on heuristic weak labels, and flag whether to keep it."""
    docs = table(spark, data_dir, "documents")
    scorer, _ = weak_labels.train_from_weak_labels(docs)
    return weak_labels.classify_quality(docs, scorer)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    docs = table(spark, data_dir, "documents")
    return fuzzy_lines.remove_lines(docs, fuzzy_lines.find_duplicate_lines(docs))


def hard_negative_triplets(
    spark: SparkSession, data_dir: str, anchor_step: int = ANCHOR_STEP
) -> DataFrame:
    """Mine the top five positives, with ten hard negatives each, for embedding ids divisible by ``anchor_step``."""
    return mine_hard_negatives(
        table(spark, data_dir, "embeddings"), F.col("vec_id") % anchor_step == 0
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages after applying the minimum-cost edits that turn each conversation into complete exchanges."""
    return repair_conversations(table(spark, data_dir, "conversations")).messages()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` quarter is excluded from training to allow evaluation."""
    docs = table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "reliable_lang"
    )
