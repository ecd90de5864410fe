"""Bit packing for unsigned integers of 1 to 32 bits, stored contiguously in LSB-first order.

Each group of eight values fills exactly `bits` bytes. The n-th value of every group has the same
bit shift and a fixed stride, so packing and unpacking each take eight vectorized operations
regardless of input length.
"""

from collections.abc import Iterator

import numpy as np


def packed_size(count: int, bits: int) -> int:
    """Return the number of bytes needed to pack `count` values."""
    return (count * bits + 7) // 8


def pack(values: np.ndarray, bits: int) -> bytes:
    """Pack values, which must all fit into `bits` bits."""
    if len(values) and int(values.max()) >> bits:
        raise ValueError(f"{values.max()} does not fit into {bits} bits")
    groups = np.zeros((-(-len(values) // 8), bits + 8), np.uint8)
    for lane, words, shift in _lanes(groups, bits):
        lane_values = values[lane::8]
        words[: len(lane_values)] |= lane_values.astype(np.uint64) << shift
    return groups[:, :bits].tobytes()[: packed_size(len(values), bits)]


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """Unpack the first `count` values from `data`."""
    packed = np.frombuffer(data, np.uint8, packed_size(count, bits))
    groups = np.zeros((-(-count // 8), bits + 8), np.uint8)
    groups[:, :bits] = np.pad(packed, (0, len(groups) * bits - len(packed))).reshape(
        -1, bits
    )
    values = np.empty((len(groups), 8), np.uint32)
    for lane, words, shift in _lanes(groups, bits):
        values[:, lane] = words >> shift & (1 << bits) - 1
    return values.ravel()[:count]


def _lanes(groups: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield each lane (position within a group), a view of its 64-bit words, and its bit shift."""
    if not 1 <= bits <= 32:
        raise ValueError("bits must be from 1 to 32")
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        yield lane, groups[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], shift
