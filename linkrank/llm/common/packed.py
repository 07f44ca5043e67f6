"""Encode ragged integer arrays as Arrow binary columns, far smaller than lists of longs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.common.arrays import lengths_to_bounds
from linkrank.llm.common.words import LOW_BYTE_MASKS, eight_byte_windows

# A varint (LEB128) stores seven bits per byte, low bits first; the eighth is the continuation bit.
VARINT_PAYLOAD_BITS = 7
CONTINUATION_BIT = 1 << VARINT_PAYLOAD_BITS
VARINT_SIZE_THRESHOLDS = np.array(
    [1 << bits for bits in range(VARINT_PAYLOAD_BITS, 64, VARINT_PAYLOAD_BITS)],
    np.uint64,
)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary column from a byte buffer and its row offsets."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _flatten_bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)


def encode_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> pa.BinaryArray:
    """Encode each 64-bit hash as its ``width`` least significant bytes."""
    data = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return to_binary_array(data.flatten(), bounds * width)


def decode_hashes(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode the output of ``encode_hashes`` into a flat array, in row order."""
    return eight_byte_windows(_flatten_bytes(column))[:-1:width] & LOW_BYTE_MASKS[width]


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode longs losslessly as varints: one byte for a small count, ten for a negative number."""
    remaining = values.astype(np.int64).view(np.uint64)
    byte_bounds = lengths_to_bounds(
        np.searchsorted(VARINT_SIZE_THRESHOLDS, remaining, side="right") + 1
    )
    data = np.empty(byte_bounds[-1], np.uint8)
    offsets = byte_bounds[:-1]
    while len(remaining):
        data[offsets] = remaining.astype(np.uint8)
        has_more = remaining >= CONTINUATION_BIT
        data[offsets[has_more]] |= CONTINUATION_BIT
        offsets = offsets[has_more] + 1
        remaining = remaining[has_more] >> VARINT_PAYLOAD_BITS
    return to_binary_array(data, byte_bounds[bounds])


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``encode_varints`` into a flat array, in row order."""
    data = _flatten_bytes(column)
    last_offsets = np.flatnonzero(data < CONTINUATION_BIT)
    values = data[last_offsets].astype(np.uint64)
    sizes = np.diff(last_offsets, prepend=-1)
    for i in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > i)
        values[pending] = (
            values[pending] << VARINT_PAYLOAD_BITS
            | data[last_offsets[pending] - i] % CONTINUATION_BIT
        )
    return values.view(np.int64)


def varint_bounds(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the row offsets into the output of ``decode_varints``."""
    byte_bounds = lengths_to_bounds(np.asarray(pc.binary_length(column)))
    return np.searchsorted(
        np.flatnonzero(_flatten_bytes(column) < CONTINUATION_BIT), byte_bounds
    )


def encode_deltas(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Delta-encode longs that ascend within each row, so they fit in small varints."""
    deltas = np.diff(values, prepend=0)
    row_starts = bounds[bounds < len(values)]
    deltas[row_starts] = values[row_starts]
    return encode_varints(deltas, bounds)


def decode_deltas(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``encode_deltas`` into a flat array, in row order."""
    bounds = varint_bounds(column)
    prefix_sums = lengths_to_bounds(decode_varints(column))
    return prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
