from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from talentloom.functions.names import clean_name
from talentloom.operators.keys import MissingColumnError, DuplicateKeyError
from talentloom.operators.labels import Vocabulary, build_vocabulary_table
from talentloom.plans import pairs
from talentloom.plans.delivery import build_features_with_folds
from talentloom.plans.feature_store import (
    FEATURE_BLOCKS,
    build_feature_store,
    join_stored_blocks,
    update_feature_store,
)
from talentloom.plans.lessons import LESSON_FEATURES, LESSON_YEAR_GROWTH
from talentloom.plans.overtime import OVERTIME_SERIES_FEATURES, OVERTIME_SUMMARY
from talentloom.plans.tables import StaffTables, get_block_store
from talentloom.plans.trainings import HR_LABEL_COUNTS
from talentloom.runtime import create_local_df, get_shared_dir
from talentloom.sources.blocks import Block, BlockStore
from talentloom.sources.store import TableStore
from tests.made_up import make_edge_case_tables, write_tables
from tests.support import get_executed_plan, collect_records, read_table_records


def make_range_block(spark, name: str, value_expr: str = "id * 2") -> Block:
    return Block(
        name,
        ("id",),
        lambda n_rows: spark.range(n_rows).withColumn("value", F.expr(value_expr)),
    )


def get_file_mtimes(directory: str) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_build_resumes_from_failed_block(spark, store):
    block_store = BlockStore(store)
    good_block = make_range_block(spark, "good")
    other_block = make_range_block(spark, "other")
    with pytest.raises(Exception, match="lost"):
        block_store.build(
            [
                good_block,
                make_range_block(spark, "other", "IF(id = 3, raise_error('lost'), id)"),
            ],
            5,
        )
    mtimes_before = get_file_mtimes(store.path("good"))
    assert block_store.build([good_block, other_block], 5) == {
        "good": "reused",
        "other": "computed",
    }
    assert block_store.build([good_block, other_block], 6, refresh=["other"]) == {
        "good": "reused",
        "other": "computed",
    }
    assert get_file_mtimes(store.path("good")) == mtimes_before
    assert (block_store.load("good").count(), block_store.load("other").count()) == (
        5,
        6,
    )
    assert block_store.build([good_block], 7, version=lambda block: "new") == {
        "good": "computed"
    }


def test_block_with_missing_or_truncated_manifest_is_incomplete(spark, store):
    block_store = BlockStore(store)
    store.write("partial", spark.range(2))
    assert not block_store.is_finished("partial")
    # Simulate a truncated manifest.
    Path(store.path("partial"), "_block.json").write_text('{"keys": ["id"], "vers')
    with pytest.raises(FileNotFoundError):
        block_store.load("partial")
    assert block_store.build([make_range_block(spark, "partial")], 4) == {
        "partial": "computed"
    }


def test_save_rejects_invalid_keys_and_preserves_existing_block(spark, store):
    block_store = BlockStore(store)
    block_store.save("block", spark.range(3), ["id"])
    with pytest.raises(DuplicateKeyError, match="block"):
        block_store.save("block", spark.range(3).union(spark.range(1)), ["id"])
    with pytest.raises(MissingColumnError, match="block lacks the column.* key"):
        block_store.save("block", spark.range(3), ["key"])
    assert block_store.load("block").count() == 3


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build all blocks from a copy of the edge-case tables and return the data directory, store and build report."""
    data_dir = write_tables(tmp_path_factory.mktemp("data"), make_edge_case_tables())
    store = TableStore(spark, str(tmp_path_factory.mktemp("built")))
    existing_paths = set(Path(get_shared_dir(spark)).glob("s*"))
    report = {
        row["block"]: row
        for row in collect_records(build_feature_store(spark, data_dir, store.folder))
    }
    assert (
        set(Path(get_shared_dir(spark)).glob("s*")) == existing_paths
    ), "the build should release its intermediate tables"
    return data_dir, store, report


def test_all_blocks_are_stored_with_expected_shapes(built):
    data_dir, store, report = built
    assert len(report) == 21
    assert sum(row["keyed_by"] == "employee" for row in report.values()) == 14
    n_train, n_test = (
        len(read_table_records(data_dir, name))
        for name in ("train_pairs", "test_pairs")
    )

    def count_employees(table_name):
        return len(
            {row["employee_id"] for row in read_table_records(data_dir, table_name)}
        )

    expected = {
        "pair_keys": (n_train + n_test, 0),
        "pair_targets": (n_train, 1),
        "hr_affinity": (n_train + n_test, 6),
        "category_codes": (6, 1),
        "survey_features": (count_employees("career_survey"), 15),
        "lesson_features": (count_employees("lesson_activity"), 22),
        "course_id_embedding": (count_employees("lesson_activity"), 16),
        "hr_category_embedding": (count_employees("hr_programs"), 16),
        "digital_features": (count_employees("digital_trainings"), 39),
        "overtime_series_features": (count_employees("overtime_months"), 69),
        "position_label_counts": (count_employees("position_history"), 8),
    }
    assert {
        name: (report[name]["n_rows"], report[name]["n_features"]) for name in expected
    } == expected
    for name in report:
        columns = get_block_store(store).load(name).columns
        assert columns == list(map(clean_name, columns))


def test_fold_join_scans_blocks_once_and_avoids_shuffling_wide_rows(
    spark, built, many_tasks
):
    data_dir, store, _ = built
    plan = get_executed_plan(
        build_features_with_folds(StaffTables(spark, data_dir), store, FEATURE_BLOCKS)
    )
    assert len(re.findall(r"FileScan parquet [\w.]*\[[^]]*hours_median", plan)) == 1
    # Only the final join's output contains all feature columns, and it must not be shuffled again.
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]
    assert re.search(r"SortMergeJoin.*", plan)[0].endswith("LeftOuter")


def test_employee_blocks_use_bucketed_joins(spark, built, many_tasks):
    data_dir, store, _ = built
    blocks = [block for block in FEATURE_BLOCKS if block.keys == ("employee_id",)]
    plan = get_executed_plan(
        join_stored_blocks(
            get_block_store(store), StaffTables(spark, data_dir)["test_pairs"], blocks
        )
    )
    assert (plan.count("Bucketed: true"), len(re.findall("[+:]- Exchange ", plan))) == (
        14,
        1,
    )


def test_point_lookup_reads_one_file_per_block_and_matches_full_join(spark, built):
    data_dir, store, _ = built
    block_store = get_block_store(store)
    requests_df = StaffTables(spark, data_dir)["test_pairs"]
    full_df = join_stored_blocks(block_store, requests_df, FEATURE_BLOCKS)
    expected = max(collect_records(full_df), key=lambda row: row["employee_blocks"])
    single_request_df = requests_df.filter(F.col("row_no") == expected["row_no"])
    lookup_df = join_stored_blocks(
        block_store,
        single_request_df,
        FEATURE_BLOCKS,
        single_request_df.select("employee_id"),
    )
    assert collect_records(lookup_df) == [expected]
    scanned_files = [path for path in lookup_df.inputFiles() if "/blocks/" in path]
    assert len(scanned_files) == len(FEATURE_BLOCKS) < len(full_df.inputFiles()) / 6
    assert block_store.look_up(
        ["overtime_summary"], requests_df.select("employee_id").limit(0)
    )[0].isEmpty()


def test_employee_blocks_are_reused_when_test_pairs_change(spark, built):
    data_dir, store, _ = built
    Path(data_dir, "test_pairs.parquet").touch()
    report = collect_records(update_feature_store(spark, data_dir, store.folder))
    assert [row["outcome"] for row in report if row["keyed_by"] == "employee"] == [
        "reused"
    ] * 14
    assert sum(row["outcome"] == "computed" for row in report) == 5


def test_block_requires_only_its_own_source_tables(spark, odd_dir, tmp_path, store):
    shutil.copy(f"{odd_dir}/hr_programs.parquet", tmp_path)
    assert (
        update_feature_store(spark, str(tmp_path), store.folder, [HR_LABEL_COUNTS])
        .first()
        .outcome
        == "computed"
    )


def test_vocabulary_table_matches_fitted_vocabulary_and_has_no_size_limit(spark):
    labels = [
        "a b",
        "a-b",
        "A.b",
        "a_b_2",
        "a b 4",
        "a_b 2",
        "🌱",
        "🌲",
        "営業 ",
        "",
        None,
    ]
    sources = dict.fromkeys(
        ["x", "x_a"],
        create_local_df(
            spark, [(label, "b") for label in labels], "x string, x_a string"
        ),
    )
    assert Vocabulary.from_frame(build_vocabulary_table(sources)) == Vocabulary.fit(
        sources
    )
    large_vocab_df = build_vocabulary_table(
        {"x": spark.range(50_000).selectExpr("translate(id, '123', '+-*') AS x")}
    )
    assert large_vocab_df.selectExpr(
        "count(DISTINCT lower(feature_name))", "max(code)"
    ).first() == (50_000, 49_999)


def test_stored_vocabulary_produces_same_columns_on_new_data(
    spark, odd_dir, sample_dir, store
):
    vocabulary = Vocabulary.from_frame(
        pairs.label_vocabulary(spark, odd_dir, store.folder)
    )
    update_feature_store(spark, odd_dir, store.folder, [HR_LABEL_COUNTS])
    training_columns = get_block_store(store).load(HR_LABEL_COUNTS.name).columns
    report = update_feature_store(
        spark, sample_dir, store.folder, [HR_LABEL_COUNTS], vocabulary=vocabulary
    )
    assert report.first().outcome == "computed"
    assert get_block_store(store).load(HR_LABEL_COUNTS.name).columns == training_columns


def test_blocks_are_reused_until_source_file_changes(spark, tmp_path, store):
    def update():
        return (
            update_feature_store(spark, data_dir, store.folder, [pairs.PAIR_KEYS])
            .select("outcome", "n_rows")
            .first()
        )

    data_dir = write_tables(tmp_path / "data", {"train_pairs": [("a", "x", 1)]})
    assert [update(), update()] == [("computed", 1), ("reused", 1)]
    write_tables(tmp_path / "data", {"train_pairs": [("a", "x", 1), ("b", "x", 0)]})
    assert update() == ("computed", 2)


def test_pair_in_both_train_and_test_raises_duplicate_key_error(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"train_pairs": [("a", "x", 1)], "test_pairs": [(1, "a", "x"), (2, "A", "x")]},
    )
    with pytest.raises(DuplicateKeyError):
        pairs.pair_spine(spark, data_dir)
    with pytest.raises(DuplicateKeyError):
        pairs.key_violations(spark, data_dir, strict=True)
    assert [tuple(row) for row in pairs.key_violations(spark, data_dir).collect()] == [
        ("pairs", "a", "x", 2)
    ]
