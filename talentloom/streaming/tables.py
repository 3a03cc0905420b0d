"""A streaming file source and idempotent sinks that write micro-batches to Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from talentloom.operators.relational import latest_per_key, union_all
from talentloom.sources import files
from talentloom.sources.csv import READ_OPTIONS
from talentloom.sources.store import TableStore


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory that 'parquet' or 'csv' files are moved into, with its trigger settings.

    Without ``every``, the query processes the available files and stops; the next run resumes from the checkpoint.
    With a trigger interval such as '5 minutes', it keeps running.
    """

    folder: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the files as a streaming DataFrame with the given schema."""
        options = dict(READ_OPTIONS) if self.file_format == "csv" else {}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        return (
            spark.readStream.format(self.file_format)
            .schema(schema)
            .options(**options)
            .load(self.folder)
        )

    def start(
        self, writer: DataStreamWriter, store: TableStore, name: str
    ) -> StreamingQuery:
        """Start a streaming query whose checkpoint is stored next to the table ``name``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", store.path(f"{name}_progress"))
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class StreamingTable:
    """A started streaming query and the table that it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the query to terminate, and return the stored table."""
        self.query.awaitTermination()
        return self.read()


def stored_or_empty(store: TableStore, name: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns of a stored table, or return an empty DataFrame if it does not exist yet."""
    if files.exists(store.spark, store.path(name)):
        return store.read(name, schema).select(*schema.names)
    return store.spark.createDataFrame([], schema).limit(0)


def append_batch(store: TableStore, name: str, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch as its own partition. Replaying the batch overwrites that partition."""
    writer = rows.withColumn("batch", F.lit(batch_id)).write.partitionBy("batch")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        store.claim(name)
    )


@dataclass(frozen=True)
class UpsertSink:
    """A ``foreachBatch`` sink that upserts rows by key, at a cost proportional to the batch size.

    Each batch writes only its changed rows, with its ID in ``batch``. Every ``compact_every``-th batch writes a full
    snapshot instead, and readers start from there. Batches rotate through a ring buffer of directories, twice as many
    as readers need, so storage does not grow with the batch count and a failed write never overwrites data in use.
    ``compact_every`` must not change across restarts.
    """

    store: TableStore
    name: str
    keys: Sequence[str]
    schema: StructType
    compact_every: int = 16

    def _slot(self, batch_id: int) -> str:
        return files.child_path(
            self.store.path(self.name), f"slot={batch_id % (2 * self.compact_every)}"
        )

    @property
    def _marker(self) -> str:
        return files.child_path(self.store.path(self.name), "_last_batch.json")

    def _changes_up_to(self, last_id: int) -> DataFrame:
        slot_paths = [
            self._slot(batch_id)
            for batch_id in range(last_id - last_id % self.compact_every, last_id + 1)
        ]
        return self.store.spark.read.schema(
            StructType(list(self.schema)).add("batch", "long")
        ).parquet(*slot_paths)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.claim(self.name)
        output_df = batch_df.withColumn("batch", F.lit(batch_id).cast("long"))
        if batch_id > 0 and batch_id % self.compact_every == 0:
            output_df = latest_per_key(
                union_all([output_df, self._changes_up_to(batch_id - 1)]),
                self.keys,
                "batch",
            )
        output_df.write.mode("overwrite").parquet(self._slot(batch_id))
        files.write_json(self.store.spark, self._marker, batch_id)

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        spark = self.store.spark
        if not files.exists(spark, self._marker):
            return spark.createDataFrame([], self.schema).limit(0)
        changes_df = self._changes_up_to(files.read_json(spark, self._marker))
        return latest_per_key(changes_df, self.keys, "batch").drop("batch")
