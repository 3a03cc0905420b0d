"""Build the feature blocks and join them into training and scoring tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentloom.operators.labels import Vocabulary
from talentloom.operators.relational import KeyedFeatures, assemble_features, union_all
from talentloom.plans import (
    affinity,
    career,
    embeddings,
    lessons,
    overtime,
    pairs,
    trainings,
)
from talentloom.plans.tables import RefitMode, StaffTables, get_block_store
from talentloom.runtime import (
    create_local_df,
    map_concurrently,
    materialize,
    releasing_intermediates,
)
from talentloom.sources import files
from talentloom.sources.blocks import Block, BlockStore
from talentloom.sources.staff import CATEGORY, EMPLOYEE, PAIR, SOURCE_COLUMNS, TARGET
from talentloom.sources.store import TableStore

# Blocks that need the most passes come first, so they do not become stragglers in a concurrent build.
FEATURE_BLOCKS = (
    embeddings.COURSE_TITLE_EMBEDDING,
    embeddings.COURSE_ID_EMBEDDING,
    affinity.LESSON_TITLE_AFFINITY,
    overtime.OVERTIME_SERIES_FEATURES,
    lessons.LESSON_FEATURES,
    lessons.LESSON_YEAR_GROWTH,
    embeddings.DIGITAL_CATEGORY_EMBEDDING,
    embeddings.DIGITAL_NAME_EMBEDDING,
    embeddings.HR_CATEGORY_EMBEDDING,
    embeddings.HR_NAME_EMBEDDING,
    affinity.LESSON_CATEGORY_AFFINITY,
    affinity.DIGITAL_AFFINITY,
    affinity.HR_AFFINITY,
    trainings.DIGITAL_FEATURES,
    trainings.HR_LABEL_COUNTS,
    career.POSITION_LABEL_COUNTS,
    career.SURVEY_FEATURES,
    overtime.OVERTIME_SUMMARY,
    pairs.CATEGORY_CODES,
)
SPINE_BLOCKS = (pairs.PAIR_KEYS, pairs.PAIR_TARGETS)
ALL_BLOCKS = FEATURE_BLOCKS + SPINE_BLOCKS

GRAINS = {PAIR: "pair", (CATEGORY,): "category", (EMPLOYEE,): "employee"}

# One feature from most block types, enough to sanity-check the joins.
OVERVIEW_FEATURES = (
    "category_code",
    "positive",
    "completion_count",
    "rises",
    "digital_named",
    "hours_median",
    "mean_12",
    "title_sim_mean",
    "digital_name_sim_max",
    "hr_name_sim_max",
    "employee_blocks",
)


class ModelTables(NamedTuple):
    """Training and scoring pairs with their keys, target, features and, within a run, fold."""

    train: DataFrame
    test: DataFrame


def get_encoding_store(store: TableStore) -> BlockStore:
    """Return the encoding store (codes, label columns, item vectors, calendars) of an output directory or run."""
    return BlockStore(store.substore("encodings"))


def build_blocks(
    tables: StaffTables,
    store: TableStore,
    blocks: Sequence[Block],
    refit_mode: RefitMode = "changed",
    reuse: bool = True,
    refresh: Sequence[str] = (),
) -> dict[str, str]:
    """Build blocks and their encodings in an output directory. See :meth:`BlockStore.build`."""
    encoded_tables = tables.encoded_by(get_encoding_store(store), refit_mode)
    with releasing_intermediates(store.spark):
        return get_block_store(store).build(
            blocks, encoded_tables, reuse, refresh, encoded_tables.version
        )


def _build_block_report(
    tables: StaffTables,
    output: TableStore,
    blocks: Sequence[Block],
    outcomes: Mapping[str, str],
) -> DataFrame:
    encoded_tables = tables.encoded_by(get_encoding_store(output), "none")

    def describe_block(block: Block) -> tuple:
        block_df = get_block_store(output).load(block.name)
        grain = GRAINS.get(block.keys, ", ".join(block.keys))
        shape = block_df.count(), len(block_df.columns) - len(block.keys)
        return (
            block.name,
            outcomes[block.name],
            grain,
            *shape,
            encoded_tables.ignored_rows(block),
        )

    schema = "block string, outcome string, keyed_by string, n_rows bigint, n_features int, ignored_rows bigint"
    return create_local_df(
        output.spark, map_concurrently(output.spark, describe_block, blocks), schema
    )


def update_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    blocks: Sequence[Block] = ALL_BLOCKS,
    reuse: bool = True,
    refresh: Sequence[str] = (),
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Build any blocks missing from the store, and report each block's ``outcome`` and stored shape.

    This resumes an interrupted build. Completed blocks are reused unless ``reuse`` is false, they are listed in
    ``refresh``, or their source files have changed. With ``reuse``, stored encodings are not refitted, so the
    features stay compatible with existing runs, and unseen values get no code, column, vector or age.
    ``ignored_rows`` counts the source rows with unseen values; use ``refresh_changed_sources`` to include them.
    Passing a ``vocabulary`` sets the count columns and causes encodings to be refitted.
    """
    output = TableStore.at(spark, output_dir)
    tables = StaffTables(spark, data_dir, vocabulary=vocabulary)
    refit_mode = "missing" if reuse and vocabulary is None else "changed"
    return _build_block_report(
        tables,
        output,
        blocks,
        build_blocks(tables, output, blocks, refit_mode, reuse, refresh),
    )


def refresh_changed_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    changed: Sequence[str],
    blocks: Sequence[Block] = ALL_BLOCKS,
) -> DataFrame:
    """Rebuild the blocks that depend on a ``changed`` source, and report on all blocks like ``update_feature_store``.

    Their encodings are refitted, so the result matches a fresh build: a new month advances every employee's trailing
    windows. Other completed blocks are left untouched, and a block that fails to rebuild keeps its previous version.
    Runs trained on the previous encodings must use ``score_from_sources`` afterwards.
    """
    if unknown_sources := set(changed) - {*SOURCE_COLUMNS, "token_vectors"}:
        raise ValueError(f"These are no sources: {sorted(unknown_sources)}.")

    def is_affected(block: Block) -> bool:
        dependencies = changed if block.sources is None else block.sources
        return not set(changed).isdisjoint(dependencies) or any(
            map(is_affected, block.encodings)
        )

    output = TableStore(spark, output_dir)
    tables = StaffTables(spark, data_dir)
    stale_blocks = [
        block
        for block in blocks
        if is_affected(block) or not get_block_store(output).is_finished(block.name)
    ]
    outcomes = {block.name: "reused" for block in blocks} | build_blocks(
        tables, output, stale_blocks, "all", reuse=False
    )
    return _build_block_report(tables, output, blocks, outcomes)


def roll_store_forward(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Refresh the store with a new month of overtime, and return selected employee features before and after.

    The report for all blocks is written to ``last_refresh``.
    """
    output = TableStore(spark, output_dir)

    def load_overtime_features() -> DataFrame:
        blocks = overtime.OVERTIME_SUMMARY, overtime.OVERTIME_SERIES_FEATURES
        summary_df, series_df = (
            get_block_store(output).load(block.name, for_join=True) for block in blocks
        )
        feature_cols = "hours_count", "hours_median", "mean_3", "missing_36", "spikes"
        return summary_df.join(series_df, EMPLOYEE).select(EMPLOYEE, *feature_cols)

    previous_df = materialize(
        load_overtime_features().selectExpr(
            EMPLOYEE, "hours_count earlier_hours_count", "mean_3 earlier_mean_3"
        )
    )
    output.write(
        "last_refresh",
        refresh_changed_sources(spark, data_dir, output_dir, ["overtime_months"]),
    )
    return load_overtime_features().join(previous_df, EMPLOYEE, "left")


def build_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    blocks: Sequence[Block] = ALL_BLOCKS,
) -> DataFrame:
    """Compute, validate and write the feature blocks from scratch, and report each block's stored shape."""
    return update_feature_store(spark, data_dir, output_dir, blocks, reuse=False).drop(
        "outcome", "ignored_rows"
    )


def join_stored_blocks(
    store: BlockStore,
    spine_df: DataFrame,
    blocks: Sequence[Block],
    employees_df: DataFrame | None = None,
) -> DataFrame:
    """Join stored blocks onto pairs. ``employee_blocks`` counts the employee-level blocks with a matching row.

    Employee-level blocks use a bucketed join to avoid a shuffle. With ``employees_df``, only those employees' buckets
    are read, so small lookups scan few files.

    Blocks that grow with the number of employees are never broadcast. Spark estimates their size from the files, but
    wide, sparse rows take far more space in driver memory.
    """
    if employees_df is None:
        block_dfs = [
            store.load(block.name, for_join=block.keys == (EMPLOYEE,))
            for block in blocks
        ]
    else:
        block_dfs = store.look_up([block.name for block in blocks], employees_df)
    features = [
        KeyedFeatures(
            df.hint("merge") if EMPLOYEE in block.keys else df, block.keys, block.prefix
        )
        for df, block in zip(block_dfs, blocks, strict=True)
    ]
    return assemble_features(
        spine_df, features, coverage={(EMPLOYEE,): "employee_blocks"}
    )


def load_pairs_with_features(
    store: TableStore, blocks: Sequence[Block], folds: DataFrame | None = None
) -> DataFrame:
    """Load all pairs with their target and features. ``folds`` is joined first, while the rows are still narrow."""
    keys_df, targets_df = (
        get_block_store(store).load(block.name) for block in SPINE_BLOCKS
    )
    labelled_df = (
        targets_df.join(folds.hint("merge"), folds.drop("fold").columns)
        if folds
        else targets_df
    )
    return join_stored_blocks(
        get_block_store(store),
        keys_df.join(labelled_df.hint("merge"), list(PAIR), "left"),
        blocks,
    )


def write_model_tables(store: TableStore, rows: DataFrame) -> ModelTables:
    """Write pairs with features to ``model_table`` in one pass, partitioned into ``split=train`` and ``split=test``."""
    split_df = rows.withColumn(
        "split", F.when(F.col(TARGET).isNull(), "test").otherwise("train")
    )
    with store.replacing("model_table") as path:
        split_df.write.partitionBy("split").parquet(path)
        files.write_json(
            store.spark,
            files.child_path(path, "_schema.json"),
            split_df.schema.jsonValue(),
        )
    return read_model_tables(store)


def read_model_tables(store: TableStore) -> ModelTables:
    """Read the train and test partitions of the model table from an output directory or run."""
    schema = StructType.fromJson(
        files.read_json(
            store.spark, files.child_path(store.path("model_table"), "_schema.json")
        )
    )
    model_df = store.read("model_table", schema)
    return ModelTables(
        *(
            model_df.filter(F.col("split") == split).drop("split")
            for split in ModelTables._fields
        )
    )


def snapshot_run_features(
    store: TableStore, run_store: TableStore, blocks: Sequence[Block]
) -> None:
    """Save the block list and a copy of the encodings with the run, so later builds cannot affect it."""
    encoding_names = {encoding.name for block in blocks for encoding in block.encodings}
    map_concurrently(
        store.spark,
        lambda name: get_encoding_store(run_store).copy_from(
            get_encoding_store(store), name
        ),
        encoding_names,
    )
    files.write_json(
        store.spark, run_store.claim("blocks.json"), [block.name for block in blocks]
    )


def get_run_blocks(
    run_store: TableStore, available_blocks: Sequence[Block] = FEATURE_BLOCKS
) -> list[Block]:
    """Return the blocks from ``available_blocks`` that the run was trained on."""
    blocks_by_name = {block.name: block for block in available_blocks}
    required_names = files.read_json(run_store.spark, run_store.path("blocks.json"))
    if missing_names := [name for name in required_names if name not in blocks_by_name]:
        raise ValueError(
            f"The run in {run_store.folder} also needs the blocks {missing_names}."
        )
    return [blocks_by_name[name] for name in required_names]


def require_matching_encodings(
    store: TableStore, run_store: TableStore, blocks: Sequence[Block]
) -> None:
    """Raise if a stored block's encoding versions differ from the run's, which would cause training-serving skew."""
    for block in blocks:
        for name, version in (
            get_block_store(store).version(block.name)["encodings"].items()
        ):
            if get_encoding_store(run_store).version(name) != version:
                raise ValueError(
                    f"{name} was fitted anew since the run was trained. Score it with score_from_sources."
                )


def assemble_model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training and scoring tables with all features, and return the overview features for each pair."""
    store = TableStore.at(spark, output_dir)
    build_blocks(StaffTables(spark, data_dir), store, ALL_BLOCKS)
    model_tables = write_model_tables(
        store, load_pairs_with_features(store, FEATURE_BLOCKS)
    )
    return union_all(
        df.select(*PAIR, TARGET, *OVERVIEW_FEATURES) for df in model_tables
    )
