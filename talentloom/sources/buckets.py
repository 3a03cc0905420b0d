"""Parquet tables hash-bucketed by a key, with one sorted file per bucket.

Tables with matching bucket specs join without a shuffle, and key lookups read only the relevant files. Spark gets
bucketing metadata only from the catalog, so writing or opening a table creates a catalog entry and then drops it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentloom.functions.names import quoted
from talentloom.sources import files


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"talentloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketSpec(NamedTuple):
    """A table's bucket column (``key``) and bucket count (``number``)."""

    key: str
    number: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` as a bucketed table to a new directory."""
        writer = (
            df.repartition(self.number, self.key)
            .write.bucketBy(self.number, self.key)
            .sortBy(self.key)
        )
        with _temporary_catalog_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=files.qualify_path(df.sparkSession, path),
            )

    def open(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the full table with its bucketing metadata available to the optimizer."""
        bucket_clause = f"CLUSTERED BY ({quoted(self.key)}) SORTED BY ({quoted(self.key)}) INTO {self.number} BUCKETS"
        location = (
            files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        columns_ddl = schema.toNullable().toDDL()
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)

    def holding(self, keys_df: DataFrame) -> list[int]:
        """Return the IDs of the buckets that the keys hash to. The keys must match the bucket column's data type."""
        return sorted(
            row[0]
            for row in keys_df.select(F.pmod(F.hash(self.key), self.number))
            .distinct()
            .collect()
        )

    def read(
        self, spark: SparkSession, path: str, schema: StructType, buckets: Iterable[int]
    ) -> DataFrame:
        """Read only the given buckets. Spark includes the bucket ID in each file name, so other files are pruned."""
        bucket_ids = ",".join(f"{bucket:05}" for bucket in buckets)
        return spark.read.schema(schema).parquet(
            path, pathGlobFilter=f"*_{{{bucket_ids}}}.*"
        )
