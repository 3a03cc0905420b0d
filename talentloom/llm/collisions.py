"""Find the few colliding hash keys in a very large set of keys.

Signatures produce dozens of keys per line or passage, and nearly all are unique. Shuffling one row per key would cost
far more than shuffling the text, so keys are packed into one array per bucket before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from talentloom.llm.arrays import (
    to_binary_array,
    flatten_utf8,
    run_starts,
    iter_runs,
    chunk_text_batches,
    rebatch_by_key,
)
from talentloom.llm.corpus import Batches, map_batches
from talentloom.runtime import get_shuffle_partitions

_PACK_BYTES = 8 << 20
_BUCKETS_PER_PARTITION = 8
_HOT_KEY_THRESHOLD = 8

# Target bucket size. Each bucket is sorted in memory by a single task.
_BUCKET_BYTES = 32 << 20

# A task clears its hot key cache when it exceeds this size. Keys that are still hot are quickly detected again.
_MAX_HOT_KEYS = 1 << 20


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= _PACK_BYTES:
            yield np.concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer)


def _pack_into_buckets(
    packs: Iterable[np.ndarray], buckets: int, max_hot_keys: int
) -> Iterator[dict]:
    """Hash-partition entries into buckets by key, salting keys that this task detects as hot to avoid skew.

    Entries with a hot key are flagged in the key's lowest bit and spread evenly across buckets. Only the first goes to
    the key's own bucket, so that collisions with entries sent there by other tasks are still detected.
    """
    hot_keys = np.empty(0, np.int64)
    for entries in packs:
        if len(hot_keys) > max_hot_keys:
            hot_keys = hot_keys[:0]
        keys = entries["key"] >> 1
        unique_keys, counts = np.unique(keys, return_counts=True)
        new_hot_keys = np.setdiff1d(
            unique_keys[counts >= _HOT_KEY_THRESHOLD], hot_keys, assume_unique=True
        )
        hot_keys = np.union1d(hot_keys, new_hot_keys)
        bucket_ids = keys % buckets
        entries["key"] = keys << 1
        if len(hot_keys):
            hot_indices = np.flatnonzero(
                hot_keys.take(hot_keys.searchsorted(keys), mode="clip") == keys
            )
            entries["key"][hot_indices] |= 1
            batch_hot_keys, first_indices = np.unique(
                keys[hot_indices], return_index=True
            )
            salted_indices = np.delete(
                hot_indices, first_indices[np.isin(batch_hot_keys, new_hot_keys)]
            )
            bucket_ids[salted_indices] = (
                salted_indices + keys.sum() % buckets
            ) % buckets
        order = np.argsort(bucket_ids)
        starts = run_starts(bucket_ids[order])
        bounds = np.append(starts, len(order)) * entries.itemsize
        yield {
            "bucket": bucket_ids[order[starts]],
            "entries": to_binary_array(entries.take(order).view(np.uint8), bounds),
        }


def find_key_collisions(
    texts_df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], np.ndarray],
    dtype: np.dtype,
    n_entries: int = 0,
) -> DataFrame:
    """Return every entry whose ``key`` also occurs with a different ``id``.

    The result may include false positives for keys that are repeated many times within a single id.

    ``extract_entries`` converts a batch of ``doc_id`` and ``text`` into records of ``dtype``, whose fields must be
    integers and include ``key`` and ``id``. The lowest bit of each key is ignored and is cleared in the result.

    ``n_entries`` is the estimated number of entries. It keeps buckets small even with few shuffle partitions.
    """
    min_buckets = -(-n_entries * dtype.itemsize // _BUCKET_BYTES)
    n_buckets = max(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(texts_df.sparkSession),
        min_buckets,
    )
    bucketize = partial(
        _pack_into_buckets, buckets=n_buckets, max_hot_keys=_MAX_HOT_KEYS
    )

    def pack_entries(batches: Batches):
        return bucketize(
            _coalesce_arrays(map(extract_entries, chunk_text_batches(batches)))
        )

    def filter_collisions(batches: Batches):
        for batch in rebatch_by_key(batches, ["bucket"], _PACK_BYTES):
            for start, end in iter_runs(batch["bucket"].to_numpy()):
                entries = np.frombuffer(
                    flatten_utf8(batch["entries"][start:end])[0], dtype
                )
                entries = entries.take(np.argsort(entries["key"]))
                starts = run_starts(entries["key"] >> 1)
                is_collision = np.minimum.reduceat(
                    entries["id"], starts
                ) < np.maximum.reduceat(entries["id"], starts)
                is_collision |= np.maximum.reduceat(entries["key"] & 1, starts) > 0
                collisions = entries[
                    np.repeat(is_collision, np.diff(starts, append=len(entries)))
                ]
                collisions["key"] &= ~1
                yield {
                    name: np.ascontiguousarray(collisions[name]) for name in dtype.names
                }

    # Bucket assignment depends on row order, so sort the input to keep task retries deterministic.
    packed_df = map_batches(
        texts_df.sortWithinPartitions("doc_id", "text"),
        pack_entries,
        "bucket long, entries binary",
    )
    schema = ", ".join(f"{name} long" for name in dtype.names)
    return map_batches(
        packed_df.repartition("bucket").sortWithinPartitions("bucket"),
        filter_collisions,
        schema,
    )
