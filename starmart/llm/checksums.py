"""Vectorized masked CRC-32C checksums, as defined by the TFRecord format.

The standard library does not support this polynomial. Because a CRC is linear, messages are split
into blocks that are processed together, and each block's remainder is then shifted past the
remaining blocks of its message.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from starmart.llm import ragged

# The bit-reversed Castagnoli polynomial, and the constant added when masking.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

_BLOCK_BYTES = 64
# This prefix advances a zeroed register to the all-ones initial value.
_PRESET = bytes.fromhex("54641f64")


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return each CRC rotated and offset, so checksums stay reliable on data that embeds CRCs."""
    checksums = crc32c(messages)
    return ((checksums >> 15) | (checksums << 17)) + np.uint32(MASK_DELTA)


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message."""
    block_counts = [
        -(-(len(_PRESET) + len(message)) // _BLOCK_BYTES) for message in messages
    ]
    padded = b"".join(
        (_PRESET + message).rjust(count * _BLOCK_BYTES, b"\0")
        for message, count in zip(messages, block_counts, strict=True)
    )
    remainders = np.zeros(sum(block_counts), np.uint32)
    for words in np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
        remainders = _advance_by_zero_bytes(remainders ^ words, 4)

    offsets = ragged.offsets_from_sizes(block_counts)
    trailing_blocks = np.repeat(offsets[1:], block_counts) - 1 - np.arange(offsets[-1])
    for bit in range(int(trailing_blocks.max(initial=0)).bit_length()):
        indices = np.flatnonzero(trailing_blocks >> bit & 1)
        remainders[indices] = _advance_by_zero_bytes(
            remainders[indices], _BLOCK_BYTES << bit
        )
    return ~np.bitwise_xor.reduceat(remainders, offsets[:-1])


def _advance_by_zero_bytes(registers: np.ndarray, count: int) -> np.ndarray:
    """Return the registers advanced by ``count`` zero bytes. ``count`` must be a power of two."""
    low_table, high_table = _tables(count)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _tables(count: int) -> np.ndarray:
    registers = np.arange(2**16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    if count > 1:
        return _advance_by_zero_bytes(
            _advance_by_zero_bytes(registers, count // 2), count // 2
        )
    for _ in range(8):
        registers = (registers >> 1) ^ (registers & 1) * np.uint32(POLYNOMIAL)
    return registers
