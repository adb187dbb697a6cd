"""Compact binary encodings for arrays of counts and hashes."""

import math

import numpy as np
import zstandard


def compress_ints(integers: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, so the zero high bytes of small values use almost no space."""
    byte_width = max(math.ceil(int(integers.max()).bit_length() / 8), 1)
    planes = integers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    return bytes([byte_width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpacked(value: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(value[1:]), np.uint8).reshape(
        value[0], -1
    )
    buffer = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        buffer[:, byte_index] = plane
    return buffer.view("<i8").ravel()


def packed_ascending(hashes: np.ndarray) -> bytes:
    """Delta-encode sorted hashes: store the first in full, then the compressed deltas, which need fewer bytes."""
    return hashes[:1].astype("<u8").tobytes() + compress_ints(
        np.diff(hashes, prepend=hashes[0])
    )


def unpacked_ascending(value: bytes) -> np.ndarray:
    return np.frombuffer(value, "<u8", 1) + np.cumsum(
        unpacked(value[8:]).view(np.uint64)
    )
