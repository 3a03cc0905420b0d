"""Vectorized word tokenization, n-gram extraction and hashing for batches of texts, using flat NumPy arrays.

A ragged array is a flat array plus row offsets (``bounds``): row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 19

# Lookup tables marking which bytes can be part of a word, one per tokenization mode.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
LETTER_OR_DIGIT = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets (prefix sums starting at 0)."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def row_sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each run of consecutive equal values."""
    return pairwise([*run_starts(values).tolist(), len(values)])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def chunk_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` row ranges whose sizes total roughly ``target_size``. Rows are never split."""
    return iter_runs(sizes_to_offsets(sizes)[:-1] // target_size)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of roughly ``target_bytes`` of ``text`` to limit the size of derived arrays."""
    for batch in batches:
        for start, end in chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy() + 16, target_bytes
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``keys`` into batches of roughly ``target_bytes``, never splitting a key's rows."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            if last_run_start := run_starts(
                *(combined[key].to_numpy() for key in keys)
            )[-1]:
                yield combined.slice(0, last_run_start)
            buffer = [combined.slice(last_run_start)]
            buffered_bytes = 0
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_utf8(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Convert non-null strings to a ragged array of their UTF-8 bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def to_binary_array(
    data: bytes | np.ndarray, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """Convert a ragged byte array to an Arrow binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def byte_mask(data: bytes, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that map to 1 in ``lookup_table``."""
    return np.frombuffer(data.translate(lookup_table), bool)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts. ``data`` holds the concatenated texts, each terminated by a newline."""

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NOT_SPACE, lower: bool = False
    ) -> Words:
        """Tokenize texts into runs of bytes from ``alphabet``. ``lower`` lowercases ASCII letters only."""
        data, text_bounds = flatten_utf8(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        )
        boundaries = np.flatnonzero(np.diff(byte_mask(data, alphabet), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data.lower() if lower else data,
            text_bounds,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def count_bytes(self, lookup_table: bytes) -> np.ndarray:
        """Count the bytes in each text that map to 1 in ``lookup_table``."""
        return np.diff(
            np.searchsorted(
                np.flatnonzero(byte_mask(self.data, lookup_table)), self.text_bounds
            )
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.arange(len(sizes))
        for offset in range(8, _LONG_WORD_BYTES, 8):
            pending = pending[sizes[pending] > offset]
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[sizes[pending] > _LONG_WORD_BYTES]
        spans = zip(
            self.starts[pending].tolist(), self.ends[pending].tolist(), strict=True
        )
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[a:b]) for a, b in spans), np.uint64
        )
        return hashes


def rolling_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` uint64 tokens."""
    n_windows = max(len(tokens) - width + 1, 0)
    hashes = tokens[:n_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += tokens[offset : offset + n_windows]
    return mix64(hashes)


def ngram_hashes(
    tokens: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's n-gram hashes as a ragged array. Rows shorter than ``width`` have no n-grams."""
    sizes = np.diff(bounds)
    counts = np.maximum(sizes - width + 1, 0)
    is_valid_start = np.ones(len(tokens), bool)
    is_valid_start[concat_ranges(bounds[:-1] + counts, sizes - counts)] = False
    hashes = rolling_hashes(tokens, width)
    return hashes[is_valid_start[: len(hashes)]], sizes_to_offsets(counts)


def shingles(
    tokens: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`ngram_hashes`, but pad non-empty rows shorter than ``width`` so that they produce one shingle."""
    sizes = np.diff(bounds)
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    if padding.any():
        tokens = np.insert(tokens, np.repeat(bounds[1:], padding), GOLDEN_RATIO_64)
    return ngram_hashes(tokens, sizes_to_offsets(sizes + padding), width)


def sorted_unique_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row of a ragged array, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, bounds)


def jaccard_at_least(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Check whether two sorted sets have a Jaccard similarity of at least ``threshold``. Empty sets never match."""
    smaller, larger = (left, right) if len(left) <= len(right) else (right, left)
    if len(smaller) == 0 or len(smaller) / len(larger) < threshold:
        return False
    intersection_size = np.count_nonzero(
        larger.take(larger.searchsorted(smaller), mode="clip") == smaller
    )
    return (
        intersection_size / (len(smaller) + len(larger) - intersection_size)
        >= threshold
    )
