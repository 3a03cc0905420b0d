"""Utilities for running safely on a cluster: shared work directories, durable checkpoints and bounded collects."""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from talentloom.sources import files
from talentloom.sources.buckets import BucketSpec

Item = TypeVar("Item")
Result = TypeVar("Result")

LOCAL_WORK_DIR_ENV_VAR = "TALENTLOOM_LOCAL_WORK_DIR"

_SCRATCH_PROPERTY = "talentloom.scratch"
_applications_with_package: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then works in the folder that the variable
    ``TALENTLOOM_LOCAL_WORK_DIR`` names, or else inside the session's warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        fallback_dir = files.child_path(
            spark.conf.get("spark.sql.warehouse.dir"), "talentloom-work"
        )
        sc.setCheckpointDir(
            configured_dir or os.environ.get(LOCAL_WORK_DIR_ENV_VAR) or fallback_dir
        )
    return configured_dir or sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _new_intermediate_path(spark: SparkSession) -> str:
    scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    return (
        files.child_path(scratch_dir, uuid.uuid4().hex)
        if scratch_dir
        else new_work_dir(spark, "step")
    )


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so the result survives executor loss.

    This also gives Spark accurate size statistics, so it broadcasts the table in a join only if it is small.
    """
    path = _new_intermediate_path(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` so that grouping or joining on it needs no shuffle."""
    path = _new_intermediate_path(df.sparkSession)
    bucket_spec = BucketSpec(key, get_shuffle_partitions(df.sparkSession))
    bucket_spec.write(df, path)
    return bucket_spec.open(df.sparkSession, path, df.schema)


class ScratchDirectory:
    """The intermediate tables of one job, in a new folder that is removed when the ``with`` block ends.

    Whatever the job returns must not depend on them, so it is written or materialized inside the block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_work_dir(spark, "scratch")

    def __enter__(self):
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return files.child_path(self._folder, uuid.uuid4().hex)

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the table is deleted when the ``with`` block exits."""
        path = self.new_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_bucketed(self, df: DataFrame, key: str) -> DataFrame:
        """Like :meth:`store`, but bucketed by ``key`` so that joining on it does not shuffle this table."""
        path = self.new_path()
        bucket_spec = BucketSpec(key, get_shuffle_partitions(self.spark))
        bucket_spec.write(df, path)
        return bucket_spec.open(self.spark, path, df.schema)


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized inside the block, including by :func:`map_concurrently` threads."""
    previous_scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    with ScratchDirectory(spark) as scratch:
        spark.sparkContext.setLocalProperty(_SCRATCH_PROPERTY, scratch.new_path())
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCRATCH_PROPERTY, previous_scratch_dir)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package to the executors when it runs from a source directory they may not have."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc.applicationId in _applications_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{new_work_dir(spark, package_dir.name)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _applications_with_package.add(sc.applicationId)


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Intended for narrow, materialized tables."""
    return F.broadcast(df) if df.count() <= max_rows else df


def checkpoint(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserves partitioning and row order, and is cheaper for wide rows."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the block, preserving partitioning and row order. Uses disk only, to keep memory free."""
    # Identical plans share a cache entry. Make this plan unique so one thread cannot unpersist another's data.
    cached_df = df.withColumn("_owner", F.lit(uuid.uuid4().hex)).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        yield cached_df.drop("_owner")
    finally:
        cached_df.unpersist()


def collect_at_most(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows of ``df``, or return None if there are more than ``limit``. Never returns a partial result."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it has a known size and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark will not coalesce: the session setting, or one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def storage_memory(spark: SparkSession) -> int:
    """Return the total on-heap storage memory of all executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def repartition_for_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that a step with a high per-row cost uses all cores.

    Adaptive query execution sizes partitions by bytes, and would run such a step with too few tasks.
    """
    spark = df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool so their Spark jobs overlap. Return results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
