"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from talentloom.runtime import ScratchDirectory, materialize, settings, ship_package
from talentloom.sources import files

Batches = Iterator[pa.RecordBatch]

# At this row count, broadcasting a table with a few numeric columns takes about 100 MB.
MAX_BROADCAST_ROWS = 2_000_000

# A key is hot if it has at least 1 / MAX_HOT_KEYS of all rows, so at most this many keys can be hot.
MAX_HOT_KEYS = 100_000

# Target number of narrow rows per salt value, which limits how much of one key a task processes.
LANE_ROWS = 100_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(files.child_path(data_dir, f"{name}.parquet"))


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` sanitized to valid UTF-8, and ``extra_columns``, dropping rows with a null id."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_columns
    )


def require_one_text_per_id(texts: DataFrame) -> int:
    """Validate that each ``doc_id`` has a single distinct text, and return the number of distinct ids.

    Raises ``ValueError`` on a conflict, since results computed for one text would be applied to the other.
    """
    n_rows, n_ids = texts.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n_rows > n_ids:
        texts_differ = F.min(F.xxhash64("text")) < F.max(F.xxhash64("text"))
        if (
            conflicts := texts.groupBy("doc_id")
            .agg(texts_differ.alias("differ"))
            .where("differ")
            .take(1)
        ):
            raise ValueError(
                f"Different texts share the doc_id {conflicts[0].doc_id}. Give each its own."
            )
    return n_ids


def prepare_for_text_join(
    narrow_df: DataFrame, made_from: DataFrame | None = None
) -> DataFrame:
    """Broadcast a narrow table if it is small enough, so that joining it to texts does not shuffle them.

    If the table aggregates rows into lists, pass its materialized source as ``made_from`` to use that row count.
    """
    return (
        F.broadcast(narrow_df)
        if (made_from or narrow_df).count() <= MAX_BROADCAST_ROWS
        else narrow_df
    )


def skew_join_with_counts(
    rows: DataFrame, key_counts: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``rows`` to ``key_counts``, a materialized narrow table with each key's row ``count``.

    ``key_counts`` is broadcast if it has at most ``MAX_HOT_KEYS`` rows. Otherwise only the hot keys are broadcast, so
    their rows keep their existing partitioning while the rest are shuffled.
    """
    n_keys, n_rows = key_counts.agg(F.count("*"), F.sum("count")).first()
    if n_keys <= MAX_HOT_KEYS:
        return rows.join(F.broadcast(key_counts), key, how)
    hot_keys = F.broadcast(key_counts.where(F.col("count") * MAX_HOT_KEYS >= n_rows))
    return rows.join(hot_keys, key).unionByName(
        rows.join(hot_keys.select(key), key, "anti").join(key_counts, key, how)
    )


def salted_join(
    rows: DataFrame, right: DataFrame, key: str, steps: StepStore
) -> DataFrame:
    """Inner join two materialized narrow tables, where a hot key in ``rows`` may match several rows in ``right``.

    ``right`` is broadcast if it is small. Otherwise ``rows`` is salted and ``right`` is replicated for each salt value.
    """
    if right.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(right), key)
    key_counts = steps.store(
        rows.groupBy(key).count().join(right.select(key).distinct(), key)
    )
    n_salts = F.ceil(F.col("count") / LANE_ROWS)
    salted = skew_join_with_counts(rows, key_counts, key).withColumn(
        "lane", F.pmod(F.xxhash64(*rows.columns), n_salts)
    )
    replicated = right.join(key_counts, key).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("count").join(replicated.drop("count"), [key, "lane"]).drop("lane")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than for each element inside a Spark lambda."""
    return F.transform(F.array(value), func)[0]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Mapping]], ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to arrays or lists."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # The Python worker outlives the task, so release its memory while the executor runs other stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


class StepStore(ScratchDirectory):
    """Scratch storage for a multi-step job. Each step's shuffle files are deleted once its output is written."""

    def store(self, df: DataFrame) -> DataFrame:
        with settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            return super().store(df)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize the final result in the shared directory, so that it outlives the intermediate steps."""
        with settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            return materialize(df)
