"""Helpers for small metadata files on any file system that Spark is configured for."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

MAX_METADATA_BYTES = 256 << 20

_OUTPUT_MARKERS_DIR = "_outputs"
_STAGING_NAME = "_staged"
_BACKUP_NAME = "_replaced"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def child_path(folder: str, name: str) -> str:
    """Return the path of ``name`` directly under ``folder``, rejecting names that would resolve elsewhere."""
    if name in ("", ".", "..") or "/" in name or "\\" in name:
        raise ValueError(f"{name!r} is not a plain file or folder name.")
    return f"{str(folder).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Return the size, file count and modification time of a file or directory, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getLength(),
        summary.getFileCount(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def read_bytes(
    spark: SparkSession, path: str, max_bytes: int = MAX_METADATA_BYTES
) -> bytes:
    """Read a file into memory, failing if it is larger than ``max_bytes``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > max_bytes:
        raise ValueError(
            f"{path} has {size} bytes; at most {max_bytes} are read into memory."
        )
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a single file, creating its parent directory if needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def claim(spark: SparkSession, folder: str, name: str) -> str:
    """Reserve and return the path of the output ``name`` in ``folder``, which a rerun may overwrite.

    Each output has an ownership marker file in the folder. Existing data without a marker was not written by
    this library, so it raises ``FileExistsError`` instead of being overwritten.
    """
    path = child_path(folder, name)
    marker_path = child_path(child_path(folder, _OUTPUT_MARKERS_DIR), name)
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by this library, so it will not be replaced."
            )
        write_bytes(spark, marker_path, b"")
    return path


def _move(spark: SparkSession, source_path: str, target_path: str) -> None:
    (fs, source), (_, target) = resolve_hadoop_path(
        spark, source_path
    ), resolve_hadoop_path(spark, target_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{source_path} could not be moved to {target_path}.")


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path that is committed as the output ``name`` in ``folder`` only if the block succeeds.

    Any previous output is untouched until then. It is never deleted, but moved to ``_replaced`` with a timestamp.
    """
    path = claim(spark, folder, name)
    version = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_path, backup_path = (
        child_path(child_path(folder, subdir), version)
        for subdir in (_STAGING_NAME, _BACKUP_NAME)
    )
    try:
        yield staging_path
        if exists(spark, path):
            _move(spark, path, backup_path)
        _move(spark, staging_path, path)
    except BaseException:
        if exists(spark, backup_path) and not exists(spark, path):
            _move(spark, backup_path, path)
        fs, partial_output = resolve_hadoop_path(spark, staging_path)
        fs.delete(partial_output, True)
        raise


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write ``value`` as pretty-printed JSON."""
    write_bytes(spark, path, json.dumps(value, indent=2, ensure_ascii=False).encode())
