"""Patched frame-of-reference coding of unsigned 32-bit integers (Zukowski and others, 2006).

A block stores 128 values as deltas from their minimum, bit-packed at a ``width`` that fits most of
them. The exceptions follow: for each value that does not fit, its slot in 7 bits and its remaining
high bits. Bits are packed least significant first, and every block is byte-aligned.
"""

from __future__ import annotations

import math

import numpy as np

from boxtally.llm.batches import lengths_to_offsets

_SLOT_BITS = 7
BLOCK_SIZE = 1 << _SLOT_BITS

INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("start", "<i8"),
        ("base", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("high_width", "u1"),
    ]
)


def pack(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array and return the packed blocks and their index.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. The last
    block is padded by repeating the last value.
    """
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    index = np.zeros(len(blocks), INDEX_ENTRY_DTYPE)
    index["base"] = bases = sorted_blocks[:, 0]
    index["width"] = _bit_lengths(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - bases
    )
    index["high_width"] = _bit_lengths(sorted_blocks[:, -1] - bases) - index["width"]

    deltas = (blocks - bases[:, None]).astype(np.int64)
    widths = index["width"][:, None]
    high_bits = deltas >> widths
    block_ids, slots = np.nonzero(high_bits)
    index["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    block_offsets = lengths_to_offsets(block_sizes(index))
    index["start"] = block_offsets[:-1]

    value_offsets, _, exception_offsets = _compute_bit_offsets(index)
    # Accumulate each 32-bit word in 64 bits, so overflow can be carried into the next word later.
    words = np.zeros(block_offsets[-1] // 4 + 2, np.int64)
    for bit_offsets, fields in (
        (value_offsets, deltas - (high_bits << widths)),
        (exception_offsets, slots),
        (exception_offsets + _SLOT_BITS, high_bits[block_ids, slots]),
    ):
        np.add.at(
            words, bit_offsets.ravel() >> 5, (fields << (bit_offsets & 31)).ravel()
        )
    words[1:] |= words[:-1] >> 32
    return words.astype("<u4").tobytes()[: block_offsets[-1]], index


def unpack(data: bytes, index: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks. ``data`` must start at the first block of ``index``."""
    unaligned_words = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=1)

    def read_bits(bit_offsets: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << np.int64(widths)) - 1
        )

    value_offsets, block_ids, exception_offsets = _compute_bit_offsets(index)
    deltas = read_bits(value_offsets, index["width"][:, None])
    high_bits = read_bits(
        exception_offsets + _SLOT_BITS, index["high_width"][block_ids]
    )
    deltas[block_ids, read_bits(exception_offsets, _SLOT_BITS)] |= (
        high_bits << index["width"][block_ids]
    )
    return (deltas + index["base"][:, None]).astype(np.uint32).ravel()


def block_sizes(index: np.ndarray) -> np.ndarray:
    """Return the size of each block in bytes."""
    exception_bits = index["exceptions"] * (
        index["high_width"].astype(np.int64) + _SLOT_BITS
    )
    return (BLOCK_SIZE * index["width"].astype(np.int64) + exception_bits + 7) // 8


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _compute_bit_offsets(
    index: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bit offset of each value, and the block id and bit offset of each exception."""
    block_offsets = 8 * (index["start"] - index["start"][0])
    widths = index["width"].astype(np.int64)
    block_ids = np.repeat(np.arange(len(index)), index["exceptions"])
    ranks = (
        np.arange(len(block_ids)) - lengths_to_offsets(index["exceptions"])[block_ids]
    )
    exception_offsets = (block_offsets + BLOCK_SIZE * widths)[block_ids]
    exception_offsets += ranks * (index["high_width"][block_ids] + _SLOT_BITS)
    return (
        block_offsets[:, None] + widths[:, None] * np.arange(BLOCK_SIZE),
        block_ids,
        exception_offsets,
    )
