"""Elias-Fano encoding of sorted integers, using about ``2 + log2(mean gap)`` bits per value.

Values are stored as offsets from the first. The low bits of each offset are stored verbatim. The
high bits are unary-coded in a bit vector, by setting the bit at position ``high + index``.
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: the first value, the number of values, and the number of low bits.
_HEADER_FORMAT = "<QIB"


def pack_ascending(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of unsigned 64-bit integers."""
    offsets = (values - values[0]).astype("<u8")
    width = max((int(offsets[-1]) // len(offsets)).bit_length() - 1, 0)
    low = np.unpackbits(
        offsets.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    bit_positions = (offsets >> np.uint64(width)).astype(np.int64) + np.arange(
        len(offsets)
    )
    high = np.zeros(bit_positions[-1] + 1, np.uint8)
    high[bit_positions] = 1
    bits = np.packbits(np.append(low, high))
    return (
        struct.pack(_HEADER_FORMAT, int(values[0]), len(values), width) + bits.tobytes()
    )


def unpack_ascending(packed: bytes) -> np.ndarray:
    """Decode the bytes produced by ``pack_ascending``."""
    first, count, width = struct.unpack_from(_HEADER_FORMAT, packed)
    bits = np.unpackbits(
        np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    low_bytes = np.packbits(
        bits[: count * width].reshape(count, width), axis=1, bitorder="little"
    )
    low = np.zeros((count, 8), np.uint8)
    low[:, : low_bytes.shape[1]] = low_bytes
    high = np.flatnonzero(bits[count * width :].view(bool)) - np.arange(count)
    return (
        high.astype(np.uint64) << np.uint64(width) | low.view("<u8").ravel()
    ) + np.uint64(first)
