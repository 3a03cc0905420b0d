"""Staff tables with timestamps, flags and survey answers cast to the types that all feature jobs read."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from threading import Lock
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.functions.numbers import leading_digit
from talentloom.functions.times import (
    parse_dashed_time,
    parse_date_range,
    parse_slashed_time,
)
from talentloom.operators.cleaning import VIOLATIONS_COL, nans_to_null
from talentloom.operators.embeddings import build_interaction_matrix
from talentloom.operators.labels import Vocabulary
from talentloom.operators.relational import union_with_tag
from talentloom.operators.similarity import AffinityScorer, Encoder, make_static_encoder
from talentloom.runtime import materialize, materialize_in_buckets
from talentloom.sources import files
from talentloom.sources.blocks import Block, BlockStore
from talentloom.sources.staff import (
    CATEGORY,
    EMPLOYEE,
    PAIR,
    SOURCE_COLUMNS,
    TARGET,
    find_table,
    rename_question_columns,
    read_source_file,
    require_table_path,
)
from talentloom.sources.store import TableStore

PAIR_TABLES = ("train_pairs", "test_pairs")

# Which encodings a build may fit: all, those whose sources have changed, only those not stored yet, or none.
RefitMode = Literal["all", "changed", "missing", "none"]

# Maps each label column used for count features to its source table.
LABEL_TABLES = {
    "lesson_type": "lesson_activity",
    "course_category": "lesson_activity",
    "training_category": "digital_trainings",
    "training_name": "digital_trainings",
    "program_category": "hr_programs",
    "program_name": "hr_programs",
    "work_type": "position_history",
    "job_title": "position_history",
}


def _cast_lessons(raw: DataFrame) -> DataFrame:
    timestamp_cols = {
        column: parse_slashed_time(F.col(column))
        for column in ("started_at", "ended_at")
    }
    return nans_to_null(raw).withColumns(
        {**timestamp_cols, "completed": F.col("completed").cast("int")}
    )


def _cast_digital_trainings(raw: DataFrame) -> DataFrame:
    return raw.withColumn("held_at", parse_dashed_time(F.col("held_at")))


def _cast_hr_programs(raw: DataFrame) -> DataFrame:
    start, end = parse_date_range(F.col("held_on"))
    return raw.withColumns({"starts_at": start, "ends_at": end})


def _cast_survey_answers(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            column: leading_digit(F.col(column))
            for column in raw.columns
            if column != EMPLOYEE
        }
    )


_CAST_FUNCTIONS = {
    "lesson_activity": _cast_lessons,
    "digital_trainings": _cast_digital_trainings,
    "hr_programs": _cast_hr_programs,
    "career_survey": _cast_survey_answers,
}


def cast_source(name: str, raw: DataFrame) -> DataFrame:
    """Cast the columns of a raw source table. Unparseable values and NaN become null; no rows are dropped."""
    return _CAST_FUNCTIONS.get(name, nans_to_null)(raw)


def read_typed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table written by ``prepare_sources``, or cast the raw source lazily so only used columns are parsed."""
    path = require_table_path(spark, data_dir, name)
    if not path.endswith(name):
        return cast_source(name, read_source_file(spark, path, name))
    prepared_df = spark.read.parquet(path).drop(VIOLATIONS_COL)
    return (
        rename_question_columns(prepared_df) if name == "career_survey" else prepared_df
    )


def get_block_store(store: TableStore) -> BlockStore:
    """Return the feature block store in a job's output directory, bucketed by employee."""
    return BlockStore(store.substore("blocks"), bucket_by=EMPLOYEE)


def build_label_encoding(*attributes: str) -> Block:
    """Build the encoding that maps each label of the given ``LABEL_TABLES`` columns to a count column."""

    def fit(tables: StaffTables) -> DataFrame:
        return tables.fit_vocabulary(*attributes).to_frame(tables.spark)

    def count_unknown(tables: StaffTables, encoding_df: DataFrame) -> int:
        vocabulary = Vocabulary.from_frame(encoding_df)
        unknown_filters = dict.fromkeys(sources, F.lit(False))
        for name in attributes:
            known_labels = [label.label for label in vocabulary.of(name).labels]
            unknown_filters[LABEL_TABLES[name]] |= F.col(name).isNotNull() & ~F.col(
                name
            ).isin(known_labels)
        return sum(
            tables[table].filter(condition).count()
            for table, condition in unknown_filters.items()
        )

    sources = tuple(LABEL_TABLES[name] for name in attributes)
    keys = ("attribute", "label")
    return Block(
        f"{'_'.join(attributes)}_labels",
        keys,
        fit,
        sources=sources,
        count_unknown=count_unknown,
    )


def build_item_encoding(
    name: str, table: str, item_col: str, fit: Callable[[DataFrame], DataFrame]
) -> Block:
    """Build an encoding with one row per ``item_col`` value by applying ``fit`` to a log's :meth:`~.interactions`."""

    def build(tables: StaffTables) -> DataFrame:
        return fit(tables.interactions(table, item_col))

    def count_unknown(tables: StaffTables, encoding_df: DataFrame) -> int:
        unknown_df = (
            tables[table]
            .groupBy(item_col)
            .count()
            .dropna()
            .join(encoding_df, item_col, "anti")
        )
        return unknown_df.agg(F.sum("count")).first()[0] or 0

    return Block(
        name, (item_col,), build, sources=(table,), count_unknown=count_unknown
    )


class StaffTables:
    """Thread-safe access to a directory's typed tables and the intermediate results shared by feature blocks.

    ``prepared_tables`` holds tables that are already typed. ``vocabulary`` pins the count columns to those
    of an earlier build, and ``encoder`` overrides the directory's token vectors.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        prepared_tables: Mapping[str, DataFrame] | None = None,
        vocabulary: Vocabulary | None = None,
        encoder: Encoder | None = None,
    ) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._vocabulary = vocabulary
        self._encoder = encoder
        self._prepared = dict(prepared_tables or {})
        self._encodings: BlockStore | None = None
        self._fitting: RefitMode = "changed"
        self._made: dict[str, Any] = dict(self._prepared)
        self._locks: dict[str, Lock] = {}

    def encoded_by(
        self, encoding_store: BlockStore, refit_mode: RefitMode
    ) -> StaffTables:
        """Return a copy that persists its encodings in ``encoding_store`` instead of refitting them for each use."""
        tables = StaffTables(
            self.spark, self._data_dir, self._prepared, self._vocabulary, self._encoder
        )
        tables._encodings, tables._fitting = encoding_store, refit_mode
        return tables

    def once(self, key: str, factory: Callable[[], Any]) -> Any:
        """Return the cached value for ``key``, calling ``factory`` to create it on first access."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._made:
                self._made[key] = factory()
            return self._made[key]

    def __getitem__(self, name: str) -> DataFrame:
        return self.once(
            name, lambda: read_typed_table(self.spark, self._data_dir, name)
        )

    def _source_digest(self, block: Block) -> str:
        source_names = (
            (*SOURCE_COLUMNS, "token_vectors")
            if block.sources is None
            else block.sources
        )
        if self._encoder is not None and "token_vectors" in source_names:
            return uuid.uuid4().hex
        paths = filter(
            None,
            (find_table(self.spark, self._data_dir, name) for name in source_names),
        )
        state = [
            {path: files.fingerprint(self.spark, path) for path in paths},
            self._vocabulary,
        ]
        return hashlib.sha256(repr(state).encode()).hexdigest()

    def _encoding_version(self, encoding: Block) -> str:
        if self._fitting == "none" or (
            self._fitting == "missing" and self._encodings.is_finished(encoding.name)
        ):
            return self._encodings.version(encoding.name)
        return self._source_digest(encoding)

    def version(self, block: Block) -> dict[str, Any]:
        """Return digests of the block's source files and encodings. The block is reused only if they are unchanged.

        A custom encoder cannot be compared with an earlier one, so blocks that use it are never reused.
        """
        encoding_versions = {
            encoding.name: self._encoding_version(encoding)
            for encoding in block.encodings
        }
        return {"sources": self._source_digest(block), "encodings": encoding_versions}

    def encoding(self, encoding: Block) -> DataFrame:
        """Load a stored encoding or fit it on these tables. Raise if it is missing and fitting is disabled."""

        def load_or_fit() -> DataFrame:
            if self._encodings is None:
                return encoding.build(self)
            self._encodings.build(
                [encoding],
                self,
                reuse=self._fitting != "all",
                version=self._encoding_version,
            )
            return self._encodings.load(encoding.name)

        return self.once(f"encoding {encoding.name}", load_or_fit)

    def ignored_rows(self, block: Block) -> int:
        """Count the source rows with values that were not seen when the block's stored encodings were fitted."""

        def count_unknown_rows(encoding: Block) -> int:
            is_stale = self._encodings.version(encoding.name) != self._source_digest(
                encoding
            )
            return (
                encoding.count_unknown(self, self._encodings.load(encoding.name))
                if is_stale
                else 0
            )

        return sum(
            count_unknown_rows(encoding)
            for encoding in block.encodings
            if encoding.count_unknown
        )

    def pairs(self) -> DataFrame:
        """Return all pairs tagged with their ``split``. Train pairs have a ``target`` and test pairs a ``row_no``."""
        pairs_df = union_with_tag(
            {"train": self["train_pairs"], "test": self["test_pairs"]}, "split"
        )
        return pairs_df.select(*PAIR, "split", TARGET, "row_no")

    def fit_vocabulary(self, *attributes: str) -> Vocabulary:
        """Fit a vocabulary on the given ``LABEL_TABLES`` columns, or select them from the caller's vocabulary."""
        if self._vocabulary is not None:
            return self._vocabulary.of(*attributes)
        return Vocabulary.fit(
            {attribute: self[LABEL_TABLES[attribute]] for attribute in attributes}
        )

    def vocabulary(self, *attributes: str) -> Vocabulary:
        """Return the vocabulary that defines the count columns for the given attributes."""
        encoding = build_label_encoding(*attributes)
        return self.once(
            f"vocabulary {encoding.name}",
            lambda: Vocabulary.from_frame(self.encoding(encoding)),
        )

    def interactions(self, table: str, item_col: str) -> DataFrame:
        """Aggregate a log to one row per employee and item, materialized so embeddings and affinities share one scan.

        With an encoding store, the result is bucketed by employee like the blocks, so building them needs no shuffle.
        """
        log_df = self[table]
        persist = (
            materialize
            if self._encodings is None
            else partial(materialize_in_buckets, key=EMPLOYEE)
        )
        return self.once(
            f"{table} by {item_col}",
            lambda: persist(build_interaction_matrix(log_df, EMPLOYEE, item_col)),
        )

    def encoder(self) -> Encoder:
        """Return the text encoder."""
        return self._encoder or self.once(
            "encoder", lambda: make_static_encoder(self["token_vectors"])
        )

    def affinity(self) -> AffinityScorer:
        """Return the scorer that compares each pair's job category with the employee's history."""
        return self.once(
            "affinity",
            lambda: AffinityScorer(self.pairs(), EMPLOYEE, CATEGORY, self.encoder()),
        )
