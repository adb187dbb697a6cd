"""Fixed-width bit packing for unsigned integers of up to 32 bits.

Value ``i`` starts at bit ``i * bit_width``, least significant bit first. Each group of eight values therefore
fills exactly ``bit_width`` bytes, and every eighth value has the same offset within its group.
"""

import math

import numpy as np


def packed_size(count: int, bit_width: int) -> int:
    return (count * bit_width + 7) // 8


def pack(values: np.ndarray, bit_width: int) -> bytes:
    if not 1 <= bit_width <= 32 or int(values.max(initial=0)) >> bit_width:
        raise ValueError(f"the numbers do not fit in {bit_width} bits")
    buffer = np.zeros((math.ceil(len(values) / 8), bit_width), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        shifted = (values[lane::8].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte_index in range(math.ceil((shift + bit_width) / 8)):
            buffer[: len(shifted), byte_offset + byte_index] |= shifted[:, byte_index]
    return buffer.tobytes()[: packed_size(len(values), bit_width)]


def unpack(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    if len(packed) < packed_size(count, bit_width):
        raise ValueError(
            f"{len(packed)} bytes cannot hold {count} numbers of {bit_width} bits"
        )
    values = np.empty((math.ceil(count / 8), 8), "<u4")
    padded = packed + bytes(bit_width + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        values[:, lane] = np.ndarray(
            len(values), "<u8", padded, byte_offset, (bit_width,)
        ) >> shift & (2**bit_width - 1)
    return values.ravel()[:count]
