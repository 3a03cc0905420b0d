"""Cross-validation folds for the labelled pairs and the overtime time series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from talentloom.operators.folds import (
    backtest_folds,
    explode_fold_splits,
    group_kfold,
    kfold,
    stratified_group_kfold,
    stratified_kfold,
)
from talentloom.plans.tables import read_typed_table
from talentloom.sources.staff import EMPLOYEE, PAIR, TARGET

BACKTEST_MONTHS = tuple(date(2021, month, 1) for month in range(5, 0, -1))


def row_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 54
) -> DataFrame:
    """Assign labelled pairs to shuffled folds of equal size, without grouping or stratification."""
    return kfold(read_typed_table(spark, data_dir, "train_pairs"), PAIR, n_folds, seed)


def group_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 54
) -> DataFrame:
    """Assign labelled pairs to shuffled folds grouped by employee, with an equal number of employees per fold."""
    return group_kfold(
        read_typed_table(spark, data_dir, "train_pairs"), EMPLOYEE, n_folds, seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 54
) -> DataFrame:
    """Assign labelled pairs to shuffled folds stratified by label."""
    return stratified_kfold(
        read_typed_table(spark, data_dir, "train_pairs"), PAIR, TARGET, n_folds, seed
    )


def stratified_group_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 4, seed: int = 42
) -> DataFrame:
    """Assign labelled pairs to folds grouped by employee and stratified by label.

    Use ``split_fold`` for one fold's training and validation sets, or :func:`fold_datasets` for all folds.
    """
    return stratified_group_kfold(
        read_typed_table(spark, data_dir, "train_pairs"),
        EMPLOYEE,
        TARGET,
        n_folds,
        seed,
    )


def fold_datasets(
    spark: SparkSession, data_dir: str, n_folds: int = 4, seed: int = 42
) -> DataFrame:
    """Return the training and validation sets of each fold from :func:`stratified_group_folds`, tagged by ``split``."""
    fold_splits = explode_fold_splits(
        stratified_group_folds(spark, data_dir, n_folds, seed), n_folds
    )
    return fold_splits.select("fold", "split", *PAIR, TARGET)


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build overtime backtest folds, each validating on one month of 2021 and training on all earlier months."""
    overtime_df = read_typed_table(spark, data_dir, "overtime_months").distinct()
    folds = backtest_folds(overtime_df, "work_month", BACKTEST_MONTHS)
    return folds.select("fold", EMPLOYEE, "work_month", "split", "hours")
