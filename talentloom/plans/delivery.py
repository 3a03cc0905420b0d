"""Shared task definition, data preparation and prediction output for model runs on employee-category pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from talentloom.models.encoding import Encoding, NumericEncoding, get_feature_names
from talentloom.models.missing import MissingAwareEncoding
from talentloom.models.runs import Predictions, Run
from talentloom.models.training import FoldedData, SplitHook, TaskSpec
from talentloom.operators.folds import assign_balanced_group_folds
from talentloom.operators.metrics import auc_by_segment
from talentloom.operators.relational import union_all
from talentloom.plans.feature_store import (
    SPINE_BLOCKS,
    ModelTables,
    build_blocks,
    load_pairs_with_features,
    snapshot_run_features,
    write_model_tables,
)
from talentloom.plans.tables import StaffTables
from talentloom.runtime import run_concurrently
from talentloom.sources.blocks import Block
from talentloom.sources.staff import CATEGORY, EMPLOYEE, PAIR, TARGET
from talentloom.sources.store import TableStore

INTEREST_TASK = TaskSpec(keys=PAIR, group=EMPLOYEE, label=TARGET)
NUM_TREE_FOLDS = 4
FOLD_SEED = 42


def make_feature_encoding(
    df: DataFrame, exclude_cols: Sequence[str] = (), missing_aware: bool = False
) -> Encoding:
    """Create an encoding for all model table columns except the keys, target, fold and ``exclude_cols``."""
    encoding_cls = MissingAwareEncoding if missing_aware else NumericEncoding
    return encoding_cls(get_feature_names(df, [*PAIR, TARGET, "fold", *exclude_cols]))


def employee_folds(tables: StaffTables) -> DataFrame:
    """Assign each labelled employee a ``fold``, balancing both classes across folds."""
    return assign_balanced_group_folds(
        tables["train_pairs"], EMPLOYEE, TARGET, NUM_TREE_FOLDS, FOLD_SEED
    )


def prepare_folded_data(
    train_df: DataFrame,
    exclude_cols: Sequence[str] = (),
    after_split: SplitHook | None = None,
    missing_aware: bool = False,
) -> FoldedData:
    """Encode a training table for tree models. It must already have folds from :func:`employee_folds`."""
    encoding = make_feature_encoding(train_df, exclude_cols, missing_aware)
    return FoldedData.encode(
        train_df, INTEREST_TASK, encoding, range(NUM_TREE_FOLDS), after_split
    )


def initialize_run(
    run: Run, store: TableStore, blocks: Sequence[Block], features_df: DataFrame
) -> ModelTables:
    """Start a run and snapshot its model table and encodings, isolating it from other jobs in the same directory."""
    run.begin()
    (train_df, test_df), _ = run_concurrently(
        store.spark,
        lambda: write_model_tables(run.tables, features_df),
        lambda: snapshot_run_features(store, run.tables, blocks),
    )
    return ModelTables(train_df, test_df.drop("fold"))


def build_features_with_folds(
    tables: StaffTables,
    store: TableStore,
    blocks: Sequence[Block],
    make_folds: Callable[[StaffTables], DataFrame] = employee_folds,
) -> DataFrame:
    """Build any blocks missing from the store, and return all pairs with their fold and features."""
    _, folds_df = run_concurrently(
        store.spark,
        lambda: build_blocks(tables, store, [*blocks, *SPINE_BLOCKS]),
        lambda: make_folds(tables),
    )
    return load_pairs_with_features(store, blocks, folds_df)


def combine_predictions(predictions: Predictions) -> DataFrame:
    """Union predictions into one row per pair. Test pairs have the mean across fold models, and no target or fold."""
    return union_all(predictions).select(*PAIR, TARGET, "fold", "prediction")


def with_request_order(tables: StaffTables, scores_df: DataFrame) -> DataFrame:
    """Left-join scores onto the requested pairs, which carry their position in the request."""
    return tables["test_pairs"].join(scores_df, list(PAIR), "left")


def write_category_auc(
    store: TableStore, labelled_df: DataFrame, score_col: str
) -> DataFrame:
    """Write the AUC of ``score_col``, overall and per job category, to ``category_auc``."""
    return store.write(
        "category_auc", auc_by_segment(labelled_df, score_col, TARGET, CATEGORY)
    )
