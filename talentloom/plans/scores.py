"""Blend, evaluate and export the scores produced by earlier model runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentloom.functions.numbers import logit_margin, softmax_probability
from talentloom.operators.ensemble import blend, pivot_run_scores
from talentloom.operators.metrics import (
    auc_and_accuracy,
    estimate_auc_bounds,
    auc_by_segment,
    summarize_fold_auc,
)
from talentloom.operators.profiling import histogram, numeric_summary
from talentloom.operators.ranking import top_k_per_group
from talentloom.operators.relational import join_labels, unpivot_columns
from talentloom.plans.career import latest_position
from talentloom.plans.tables import read_typed_table
from talentloom.sources.csv import read_csv_with_line_numbers, write_csv_ordered
from talentloom.sources.staff import CATEGORY, EMPLOYEE, PAIR, TARGET
from talentloom.sources.store import TableStore

BLENDED_RUNS = {"trees_logloss": "logloss", "trees_auc": "auc"}


def write_submission(
    store: TableStore,
    name: str,
    scored: DataFrame,
    score: str,
    order: Sequence[str] = ("row_no",),
    single_file: bool = False,
) -> str:
    """Write one score per row to a CSV with a single ``target`` column, sorted by ``order``, and return the path."""
    return write_csv_ordered(
        scored.withColumn(TARGET, F.col(score)),
        store.folder,
        name,
        order,
        [TARGET],
        single_file,
    )


def _read_with_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return join_labels(
        read_typed_table(spark, data_dir, name),
        read_typed_table(spark, data_dir, "train_pairs"),
        PAIR,
        TARGET,
    )


def _read_pairs_with_blended_scores(
    spark: SparkSession, data_dir: str, pairs: str
) -> DataFrame:
    return read_typed_table(spark, data_dir, pairs).join(
        blend_scores(spark, data_dir), list(PAIR), "left"
    )


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the log-loss and AUC runs' scores across folds and blend them with equal weights.

    Only pairs scored by the log-loss run are returned.
    """
    run_scores = pivot_run_scores(
        read_typed_table(spark, data_dir, "run_scores"), PAIR, "run_name", BLENDED_RUNS
    )
    return run_scores.withColumn("blended", blend(["score_logloss", "score_auc"]))


def export_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the blended score of every test pair in input order, then read the export back and return it.

    A pair without a blended score is written as an empty record, so that subsequent rows stay aligned.
    """
    scored = _read_pairs_with_blended_scores(spark, data_dir, "test_pairs")
    path = write_submission(
        TableStore.at(spark, output_dir),
        "submission",
        scored,
        "blended",
        single_file=single_file,
    )
    return read_csv_with_line_numbers(spark, path, f"{TARGET} double")


def logit_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a text model's logits to probabilities and add each pair's mean across folds (only a few rows per pair)."""
    probability = softmax_probability(F.col("logit_0"), F.col("logit_1")).alias(
        "probability"
    )
    scored = read_typed_table(spark, data_dir, "text_logits").select(
        *PAIR, "fold", probability
    )
    return scored.withColumn(
        "pair_mean", F.avg("probability").over(Window.partitionBy(*PAIR))
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's AUC per fold, with the mean and standard deviation across folds and the pooled AUC."""
    return summarize_fold_auc(
        _read_with_labels(spark, data_dir, "run_scores"),
        "prediction",
        TARGET,
        ["run_name"],
    )


def auc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's out-of-fold AUC, overall and per job category."""
    return auc_by_segment(
        _read_with_labels(spark, data_dir, "run_scores"),
        "prediction",
        TARGET,
        CATEGORY,
        ["run_name"],
    )


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a low-cost estimate of each run's AUC, with guaranteed lower and upper bounds at most 0.002 apart."""
    return estimate_auc_bounds(
        _read_with_labels(spark, data_dir, "run_scores"),
        "prediction",
        TARGET,
        ["run_name"],
    )


def blend_auc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AUC of both runs and their blend on pairs scored by both, overall and per job category."""
    auc_aliases = {
        "score_logloss": "first_auc",
        "score_auc": "second_auc",
        "blended": "blend_auc",
    }
    pairs = _read_pairs_with_blended_scores(spark, data_dir, "train_pairs").withColumn(
        "used", F.col("blended").isNotNull()
    )
    scores = unpivot_columns(
        pairs, list(auc_aliases), "double", keep=[CATEGORY, TARGET, "used"]
    )
    count_exprs = {"scored": F.count_if("used"), "unscored": F.count_if(~F.col("used"))}
    masked_scores = scores.withColumn("value", F.when(F.col("used"), F.col("value")))
    return (
        auc_by_segment(
            masked_scores, "value", TARGET, CATEGORY, ["column_name"], count_exprs
        )
        .groupBy("scope", CATEGORY)
        .agg(
            *[F.max(count_col).alias(count_col) for count_col in count_exprs],
            *[
                F.max(F.when(F.col("column_name") == score_col, F.col("auc"))).alias(
                    alias
                )
                for score_col, alias in auc_aliases.items()
            ],
        )
    )


def text_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text model's AUC and accuracy per fold.

    Rows are ranked by logit margin because softmax saturates for large margins, producing tied probabilities.
    """
    margin = logit_margin(F.col("logit_0"), F.col("logit_1"))
    scored = _read_with_labels(spark, data_dir, "text_logits").withColumn(
        "margin", margin
    )
    return auc_and_accuracy(scored, "margin", TARGET, ["fold"], threshold=0.0)


def score_distribution(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Return a histogram of the test pairs' blended scores, as used in the submission."""
    return histogram(
        _read_pairs_with_blended_scores(spark, data_dir, "test_pairs"), "blended", bins
    ).withColumnRenamed("n_rows", "n_pairs")


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and quartiles of both runs' test scores and their blend."""
    scored = _read_pairs_with_blended_scores(spark, data_dir, "test_pairs").select(
        "score_logloss", "score_auc", "blended"
    )
    return (
        numeric_summary({"scores": scored})
        .drop("table_name")
        .withColumnRenamed("column_name", "score")
    )


def top_candidates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` test-set employees by blended score in each job category, with their current job title."""
    scored = _read_pairs_with_blended_scores(spark, data_dir, "test_pairs").filter(
        "blended IS NOT NULL"
    )
    top_k_df = top_k_per_group(scored, [CATEGORY], [F.desc("blended"), EMPLOYEE], k)
    enriched_df = top_k_df.join(latest_position(spark, data_dir), EMPLOYEE, "left")
    return enriched_df.select(CATEGORY, "place", EMPLOYEE, "blended", "job_title")
