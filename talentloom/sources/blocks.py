"""Feature blocks: keyed tables that are validated, written once and reused by later builds."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from talentloom.operators.keys import require_columns, require_unique
from talentloom.runtime import map_concurrently, get_shuffle_partitions
from talentloom.sources import files
from talentloom.sources.buckets import BucketSpec
from talentloom.sources.store import TableStore

_MANIFEST = "_block.json"
_VERSION_SLOTS = ("a", "b")


@dataclass(frozen=True)
class Block:
    """The definition of a feature table that is unique on ``keys``.

    ``build`` computes it from the inputs passed to :meth:`BlockStore.build`. ``prefix`` is prepended to its
    feature names when it is joined with other blocks. ``sources`` lists the tables that it reads (all by
    default). ``encodings`` are the fitted tables that its features depend on, such as category codes or
    item embeddings; each is itself a block. For an encoding, ``count_unknown`` takes the inputs and a
    previously fitted version, and counts the source rows with values missing from that version.
    """

    name: str
    keys: tuple[str, ...]
    build: Callable[[Any], DataFrame]
    prefix: str = ""
    sources: tuple[str, ...] | None = None
    encodings: tuple[Block, ...] = ()
    count_unknown: Callable[[Any, DataFrame], int] | None = None


@dataclass(frozen=True)
class BlockStore:
    """Storage for blocks. Each version is written once, alongside the current one, then committed via a manifest.

    Blocks whose keys include ``bucket_by`` are bucketed by that column, with one bucket per shuffle partition.
    """

    tables: TableStore
    bucket_by: str | None = None

    def _manifest_path(self, name: str) -> str:
        return files.child_path(self.tables.path(name), _MANIFEST)

    def _manifest(self, name: str) -> dict | None:
        try:
            manifest = files.read_json(self.tables.spark, self._manifest_path(name))
        except (FileNotFoundError, ValueError):
            return None
        return manifest if "slot" in manifest else None

    def _finished_manifest(self, name: str) -> dict:
        manifest = self._manifest(name)
        if manifest is None:
            raise FileNotFoundError(f"{self.tables.folder} holds no finished {name!r}.")
        return manifest

    def is_finished(self, name: str, version: Any = None) -> bool:
        """Return whether the block is committed and, if ``version`` is given, was built from that input version."""
        manifest = self._manifest(name)
        return manifest is not None and version in (None, manifest["version"])

    def version(self, name: str) -> Any:
        """Return the input version that a committed block was built from."""
        return self._finished_manifest(name)["version"]

    def _located(self, name: str) -> tuple[str, StructType, BucketSpec | None]:
        manifest = self._finished_manifest(name)
        path = self.tables.substore(name).path(manifest["slot"])
        bucket_args = manifest.get("buckets")
        return (
            path,
            StructType.fromJson(manifest["schema"]),
            bucket_args and BucketSpec(*bucket_args),
        )

    def load(self, name: str, for_join: bool = False) -> DataFrame:
        """Load a committed block. With ``for_join``, retain its bucketing so joins on the bucket key skip a shuffle."""
        spark, (path, schema, buckets) = self.tables.spark, self._located(name)
        return (
            buckets.open(spark, path, schema)
            if buckets and for_join
            else spark.read.schema(schema).parquet(path)
        )

    def look_up(self, names: Sequence[str], keys_df: DataFrame) -> list[DataFrame]:
        """Return each block's rows for the keys in the single-column ``keys_df``, reading only matching buckets.

        Blocks without the key column are returned unfiltered.
        """
        (key,) = keys_df.columns

        @cache
        def get_bucket_ids(buckets: BucketSpec, key_type: DataType) -> list[int]:
            return buckets.holding(keys_df.select(keys_df[key].cast(key_type)))

        def read_matching_rows(name: str) -> DataFrame:
            path, schema, buckets = self._located(name)
            if buckets and buckets.key == key:
                block_df = buckets.read(
                    self.tables.spark,
                    path,
                    schema,
                    get_bucket_ids(buckets, schema[key].dataType),
                )
            else:
                block_df = self.load(name)
            return (
                block_df.join(keys_df, key, "semi") if key in schema.names else block_df
            )

        return [read_matching_rows(name) for name in names]

    def _write(
        self, name: str, df: DataFrame, keys: Sequence[str], version: Any, check: bool
    ) -> DataFrame:
        spark = self.tables.spark
        slot = _VERSION_SLOTS[
            (self._manifest(name) or {}).get("slot") == _VERSION_SLOTS[0]
        ]
        buckets = (
            BucketSpec(self.bucket_by, get_shuffle_partitions(spark))
            if self.bucket_by in keys
            else None
        )
        slot_store = TableStore(spark, self.tables.claim(name))
        with slot_store.replacing(slot) as path:
            buckets.write(df, path) if buckets else df.write.parquet(path)
            if check:
                staged_df = (
                    buckets.open(spark, path, df.schema)
                    if buckets
                    else spark.read.schema(df.schema).parquet(path)
                )
                require_unique(staged_df, keys, name)
        manifest = {
            "keys": keys,
            "version": version,
            "slot": slot,
            "buckets": buckets,
            "schema": df.schema.jsonValue(),
        }
        files.write_json(spark, self._manifest_path(name), manifest)
        return slot_store.read(slot, df.schema)

    def save(
        self, name: str, df: DataFrame, keys: Sequence[str], version: Any = ""
    ) -> DataFrame:
        """Write a block and return the stored table. Invalid keys raise and leave the previous version intact."""
        require_columns(df, keys, name)
        return self._write(name, df, keys, version, check=True)

    def copy_from(self, source_store: BlockStore, name: str) -> None:
        """Copy a committed block from another store, preserving its version."""
        manifest = source_store._finished_manifest(name)
        self._write(
            name,
            source_store.load(name),
            manifest["keys"],
            manifest["version"],
            check=False,
        )

    def build(
        self,
        blocks: Sequence[Block],
        inputs: Any,
        reuse: bool = True,
        refresh: Collection[str] = (),
        version: Callable[[Block], Any] = lambda block: "",
    ) -> dict[str, str]:
        """Build and store the blocks, and return each block's status: 'reused' or 'computed'.

        With ``reuse``, a committed block is skipped unless it is listed in ``refresh`` or was built
        from a different ``version`` of its inputs. A version can be any JSON-serializable value.
        """
        names = [block.name for block in blocks]
        if len(set(names)) < len(names):
            raise ValueError(f"Block names repeat in {names}.")
        if unknown_names := set(refresh) - set(names):
            raise ValueError(
                f"Cannot refresh blocks that are not being built: {sorted(unknown_names)}."
            )

        def build_or_reuse(block: Block) -> str:
            current_version = version(block)
            if (
                reuse
                and block.name not in refresh
                and self.is_finished(block.name, current_version)
            ):
                return "reused"
            self.save(block.name, block.build(inputs), block.keys, current_version)
            return "computed"

        return dict(
            zip(
                names,
                map_concurrently(self.tables.spark, build_or_reuse, blocks),
                strict=True,
            )
        )
