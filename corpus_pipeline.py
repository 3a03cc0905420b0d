"""Pipeline that converts raw documents into token files for language model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentloom.llm import stages

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("source_mix", stages.mix_to_weights),
    ("token_output", stages.write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, decontaminate, mix and tokenize documents, and return a listing of the token output."""
    return stages.run_stages(spark, STAGES, sf_dir)
