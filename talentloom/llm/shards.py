"""Helpers for binary shard files written by parallel tasks, and the manifest that lists them.

Each shard is written to a per-attempt temporary path and renamed on completion, so a failed or retried task never
exposes a partial shard. Spark commits the manifest last, and readers only open the shards it lists.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from talentloom.runtime import get_shuffle_partitions
from talentloom.sources import files

_MANIFEST = "manifest"


def resolve_new_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of ``folder``, raising ``FileExistsError`` if it already exists."""
    if files.exists(spark, str(folder)):
        raise FileExistsError(f"{folder} exists already.")
    return files.qualify_path(spark, folder)


def shard_name(shard_index: int, suffix: str) -> str:
    """Return a shard file name for the current task. Names sort by partition id, then by shard index."""
    return f"shard-{TaskContext.get().partitionId():07d}-{shard_index:05d}{suffix}"


def _resolve_shard_path(folder: str, name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(files.child_path(folder, name), safe=":/@"))


@contextmanager
def create_shard(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, which is renamed to ``name`` if the block exits without an error."""
    filesystem, path = _resolve_shard_path(folder, name)
    parent = posixpath.dirname(path)
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_shard(folder: str, name: str) -> pa.NativeFile:
    """Open a shard for random-access reads."""
    filesystem, path = _resolve_shard_path(folder, name)
    return filesystem.open_input_file(path)


def write_manifest(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Write ``manifest_df`` to Parquet, triggering the tasks that write the shards, and return the stored manifest."""
    manifest_df.write.parquet(files.child_path(folder, _MANIFEST))
    return read_manifest(manifest_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a fully written folder."""
    return spark.read.parquet(files.child_path(folder, _MANIFEST))


def repartition_manifest(manifest_df: DataFrame) -> DataFrame:
    """Repartition the manifest to parallelize shard reads. It is so small that Spark would otherwise use one task."""
    return manifest_df.repartition(get_shuffle_partitions(manifest_df.sparkSession))
