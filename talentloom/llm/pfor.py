"""Vectorized patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

A block of 128 values is stored as:

- a header: the minimum (4 bytes), then the bit width, exception count and high bytes per exception (1 byte each);
- the low ``width`` bits of each value minus the minimum, bit-packed with the least significant bit first;
- for each exception (a value too large for the width): its index in the block (1 byte) and its remaining high bits.

The width is sized to a given percentile of the block, so a few outliers do not increase it. All numbers are
little-endian.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from talentloom.llm.arrays import sizes_to_offsets, offsets_to_row_indices

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK_SIZE // 8


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1].astype(np.int64)


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each row of values into a row of bytes. Every 32 values fill exactly ``width`` 32-bit words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 32).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, 32)
        words[word_idx] |= lane << shift
        if shift + width > 32:
            words[word_idx + 1] |= lane >> (32 - shift)
    return np.ascontiguousarray(words.T).reshape(len(values), -1).view(np.uint8)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, 32)
        np.right_shift(words[word_idx], shift, out=lane)
        if shift + width > 32:
            lane |= words[word_idx + 1] << (32 - shift)
    lanes &= (1 << width) - 1
    return lanes.T.reshape(-1, BLOCK_SIZE)


def _exception_offsets(
    starts: np.ndarray, widths: np.ndarray, counts: np.ndarray, high_bytes: np.ndarray
):
    """Return the block index and byte offset of each exception entry."""
    bounds = sizes_to_offsets(counts)
    block_idx = offsets_to_row_indices(bounds)
    exception_starts = starts + _HEADER_DTYPE.itemsize + _BYTES_PER_BIT * widths
    return block_idx, exception_starts[block_idx] + (
        np.arange(len(block_idx)) - bounds[block_idx]
    ) * (1 + high_bytes[block_idx])


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's start offset. A partial final block is padded with its last value."""
    values = values.astype(np.uint32, copy=False)
    blocks = np.append(
        values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0]
    widths = _bit_lengths(
        sorted_blocks[:, max(int(np.ceil(BLOCK_SIZE * percentile / 100)), 1) - 1]
        - minima
    )
    high_bytes = (_bit_lengths(sorted_blocks[:, -1] - minima) - widths + 7) // 8
    deltas = blocks - minima[:, None]
    masks = ((1 << widths) - 1).astype(np.uint32)[:, None]
    exception_idx = np.flatnonzero(deltas > masks)
    counts = np.bincount(exception_idx // BLOCK_SIZE, minlength=len(blocks))
    bounds = sizes_to_offsets(
        _HEADER_DTYPE.itemsize + _BYTES_PER_BIT * widths + counts * (1 + high_bytes)
    )
    data = np.empty(bounds[-1], np.uint8)
    starts = bounds[:-1]

    headers = np.rec.fromarrays(
        [minima, widths, counts, high_bytes], dtype=_HEADER_DTYPE
    )
    data[(starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)).ravel()] = np.frombuffer(
        headers.tobytes(), np.uint8
    )
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        payloads = sliding_window_view(data, _BYTES_PER_BIT * width, writeable=True)
        payloads[starts[has_width] + _HEADER_DTYPE.itemsize] = _pack_bits(
            deltas[has_width] & ((1 << width) - 1), width
        )
    block_idx, offsets = _exception_offsets(starts, widths, counts, high_bytes)
    data[offsets] = exception_idx % BLOCK_SIZE
    high_bits = deltas.ravel()[exception_idx] >> widths[block_idx]
    for byte_idx in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_idx] > byte_idx
        data[offsets[has_byte] + 1 + byte_idx] = (
            high_bits[has_byte] >> 8 * byte_idx & 0xFF
        )
    return data, starts


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets ``starts`` into a flat array with 128 values per block."""
    headers = data[(starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)).ravel()].view(
        _HEADER_DTYPE
    )
    widths, counts, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        payloads = sliding_window_view(data, _BYTES_PER_BIT * width)
        blocks[has_width] = _unpack_bits(
            payloads[starts[has_width] + _HEADER_DTYPE.itemsize], width
        )
    block_idx, offsets = _exception_offsets(starts, widths, counts, high_bytes)
    high_bits = np.zeros(len(block_idx), np.int64)
    for byte_idx in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_idx] > byte_idx
        high_bits[has_byte] |= (
            data[offsets[has_byte] + 1 + byte_idx].astype(np.int64) << 8 * byte_idx
        )
    blocks[block_idx, data[offsets]] |= (high_bits << widths[block_idx]).astype(
        np.uint32
    )
    blocks += headers["minimum"][:, None]
    return blocks.ravel()
