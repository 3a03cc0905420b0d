"""Find the first document containing each of a large number of hash keys, and join the result back to the documents.

Nearly all keys are unique, so one row per key would cost far more than the text itself. Instead, each task combines
the entries of several documents into a *pack* and shuffles them as arrays: first to their keys' buckets and then, for
keys that also occur in another document, back to their pack. Only the first document with a key in each pack sends a
lookup request, and the pack's other documents reuse the response. This limits skew: a key that occurs in every
document adds just one entry per pack to its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from talentloom.llm.arrays import (
    to_binary_array,
    flatten_utf8,
    offsets_to_row_indices,
    run_starts,
    iter_runs,
    chunk_text_batches,
    rebatch_by_key,
)
from talentloom.llm.corpus import Batches, map_batches

_PACK_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20
_MAX_PENDING_PER_ROW = 512


def _iter_key_groups(batches: Batches, key: str) -> Batches:
    for batch in rebatch_by_key(batches, [key], _BATCH_BYTES):
        for start, end in iter_runs(batch[key].to_numpy()):
            yield batch.slice(start, end - start)


def _records_to_binary(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_binary_array(records.view(np.uint8), bounds * records.itemsize)


@dataclass(frozen=True)
class FirstOccurrenceSearch:
    """A distributed first-occurrence lookup with configurable request and response records.

    ``entries_of`` converts a batch with a ``text`` column into records of dtype ``entry``, which must have the 64-bit
    fields ``key`` and ``id``. The lowest bit of each key is ignored. ``describe`` receives the entries from each key's
    first document and the start offset of each key, and returns one record of dtype ``holder`` per key.
    """

    entry: np.dtype
    entries_of: Callable[[pa.RecordBatch], np.ndarray]
    holder: np.dtype = np.dtype("<i8")
    describe: Callable[[np.ndarray, np.ndarray], np.ndarray] = (
        lambda entries, starts: entries["id"][starts]
    )

    def _packs(self, batches: Batches) -> Iterator[np.ndarray]:
        buffers = []
        for entries in map(self.entries_of, chunk_text_batches(batches)):
            buffers.append(entries.view(np.uint8))
            if sum(map(len, buffers)) >= _PACK_BYTES:
                yield np.concatenate(buffers).view(self.entry)
                buffers = []
        if sum(map(len, buffers)):
            yield np.concatenate(buffers).view(self.entry)

    def _ask(self, entries: np.ndarray, buckets: int) -> Iterator[dict]:
        """Yield a pack's lookup requests by bucket, then distribute the entries awaiting a response round-robin."""
        entries = entries.take(np.argsort(entries["key"]))
        ids = entries["id"].copy()
        keys = entries["key"] >> 1
        starts, pack_id = run_starts(keys), int(ids.min())
        key_indices = offsets_to_row_indices(np.append(starts, len(keys)))
        min_ids = np.minimum.reduceat(ids, starts)
        # The lowest bit flags keys that already occur in multiple documents within this pack.
        entries["key"] = (
            keys << 1 | (min_ids < np.maximum.reduceat(ids, starts))[key_indices]
        )
        requests, pending = (
            entries.compress(mask)
            for mask in (ids == min_ids[key_indices], ids > min_ids[key_indices])
        )
        bucket_ids = (requests["key"] >> 32) * buckets >> 32
        starts = run_starts(bucket_ids)
        payloads = _records_to_binary(requests, np.append(starts, len(requests)))
        yield {
            "bucket": bucket_ids[starts],
            "pack": [pack_id] * len(payloads),
            "asks": [True] * len(payloads),
            "entries": payloads,
        }
        payloads = _records_to_binary(
            pending,
            np.append(np.arange(0, len(pending), _MAX_PENDING_PER_ROW), len(pending)),
        )
        pending_buckets = (pack_id % buckets + np.arange(len(payloads))) % buckets
        yield {
            "bucket": pending_buckets,
            "pack": [pack_id] * len(payloads),
            "asks": [False] * len(payloads),
            "entries": payloads,
        }

    def _answer(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Resolve a bucket's requests, yielding each pack's shared-key entries with their first occurrences.

        Pending entries are passed through unchanged.
        """
        pending = batch.filter(pc.invert(batch["asks"]))
        batch = batch.filter(batch["asks"])
        if len(pending):
            yield {
                "pack": pending["pack"],
                "entries": pending["entries"],
                "holders": [None] * len(pending),
            }
        if not len(batch):
            return
        data, bounds = flatten_utf8(batch["entries"])
        entries = np.frombuffer(data, self.entry)
        order = np.argsort(entries["key"])
        keys = entries["key"][order]
        ids = entries["id"][order]
        starts = run_starts(keys >> 1)
        key_indices = offsets_to_row_indices(np.append(starts, len(keys)))
        min_ids = np.minimum.reduceat(ids, starts)
        is_shared = np.logical_or.reduceat(
            (ids > min_ids[key_indices]) | (keys & 1 > 0), starts
        )[key_indices]
        is_first = is_shared & (ids == min_ids[key_indices])
        first_occurrences = self.describe(
            entries.take(order[is_first]), run_starts(key_indices[is_first])
        )
        response_indices = np.full(len(entries), -1)
        response_indices[order[is_shared]] = offsets_to_row_indices(
            np.append(run_starts(key_indices[is_shared]), is_shared.sum())
        )
        shared_indices = np.flatnonzero(response_indices >= 0)
        bounds = shared_indices.searchsorted(bounds // self.entry.itemsize)
        responses = {
            "entries": entries.take(shared_indices),
            "holders": first_occurrences.take(response_indices[shared_indices]),
        }
        yield {"pack": batch["pack"]} | {
            name: _records_to_binary(records, bounds)
            for name, records in responses.items()
        }

    def _share_out(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return all of a pack's shared-key entries, including pending ones, and the first occurrence of each."""
        responses = batch.filter(batch["holders"].is_valid())
        pending = batch.filter(batch["holders"].is_null())
        first_occurrences = np.frombuffer(
            b"".join(responses["holders"].to_pylist()), self.holder
        )
        entries = np.frombuffer(
            b"".join(responses["entries"].to_pylist() + pending["entries"].to_pylist()),
            self.entry,
        )
        resolved_keys, pending_keys = np.split(
            entries["key"] >> 1, [len(first_occurrences)]
        )
        order = np.argsort(resolved_keys)
        return entries, first_occurrences.take(
            np.append(
                np.arange(len(first_occurrences)),
                order[resolved_keys[order].searchsorted(pending_keys)],
            )
        )

    def run(
        self,
        texts: DataFrame,
        buckets: int,
        process_pack: Callable[[int, np.ndarray, np.ndarray], Mapping],
        ddl: str,
    ) -> DataFrame:
        """Run the search and return the columns produced by ``process_pack``.

        ``process_pack`` receives a pack's id, its shared-key entries and their first occurrences. An input row's
        entries are never split across packs. Each task holds one pack or one bucket in memory at a time.
        """

        def build_requests(batches: Batches):
            return (
                columns
                for entries in self._packs(batches)
                for columns in self._ask(entries, buckets)
            )

        def resolve_requests(batches: Batches):
            return (
                columns
                for batch in _iter_key_groups(batches, "bucket")
                for columns in self._answer(batch)
            )

        def process_responses(batches: Batches):
            for batch in _iter_key_groups(batches, "pack"):
                entries, first_occurrences = self._share_out(batch)
                if len(entries):
                    yield process_pack(
                        batch["pack"][0].as_py(), entries, first_occurrences
                    )

        # Pack membership depends on row order, so sort to keep it deterministic across task retries.
        sorted_texts = texts.sortWithinPartitions(texts.columns)
        requests = map_batches(
            sorted_texts,
            build_requests,
            "bucket long, pack long, asks boolean, entries binary",
        )
        by_bucket = requests.repartition("bucket").sortWithinPartitions("bucket")
        responses = map_batches(
            by_bucket, resolve_requests, "pack long, entries binary, holders binary"
        )
        return map_batches(
            responses.repartition("pack").sortWithinPartitions("pack"),
            process_responses,
            ddl,
        )
