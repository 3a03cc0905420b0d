"""Named Parquet tables stored under one directory."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from talentloom.runtime import new_work_dir
from talentloom.sources import files


@dataclass(frozen=True)
class TableStore:
    """A directory with one subdirectory per table. Writing a table does not affect the others."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> TableStore:
        """Open the store in ``folder``, or create a new one in the cluster's shared directory."""
        return cls(spark, str(folder) if folder else new_work_dir(spark, "tables"))

    def path(self, name: str) -> str:
        """Return the path of the table or file ``name``."""
        return files.child_path(self.folder, name)

    def claim(self, name: str) -> str:
        """Reserve and return the path of ``name`` for writing. Fails if it holds data not owned by this store."""
        return files.claim(self.spark, self.folder, name)

    def replacing(self, name: str) -> AbstractContextManager[str]:
        """Return a context manager that yields a staging path and commits it as ``name`` on success."""
        return files.replacing(self.spark, self.folder, name)

    def substore(self, name: str) -> TableStore:
        """Return a nested store in the subdirectory ``name``."""
        return TableStore(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored table. Passing ``schema`` skips schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table. An existing table is replaced only after the write succeeds."""
        with self.replacing(name) as staging_path:
            df.write.parquet(staging_path)
        return self.read(name, df.schema)
