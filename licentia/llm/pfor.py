"""Vectorized patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Each block of ``BLOCK_SIZE`` values has the following little-endian layout:

* a header with the minimum (4 bytes), bit width, exception count and bytes per exception (1 byte each);
* the low ``width`` bits of each value's delta from the minimum;
* the positions of the exceptions, the deltas that need more bits (1 byte each);
* the remaining high bits of those exceptions.
"""

import math

import numpy as np

BLOCK_SIZE = 256
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and each block's size. The last block is padded with the last value.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas.
    """
    blocks = (
        np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    header["minimum"] = blocks.min(axis=1)
    deltas = blocks - header["minimum"][:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    widths = _bit_lengths(np.partition(deltas, rank, axis=1)[:, rank])
    high_bits = deltas >> widths[:, None].astype(np.uint32)
    exception_counts = np.count_nonzero(high_bits, axis=1)
    high_bytes = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8
    header["width"], header["exceptions"], header["high_bytes"] = (
        widths,
        exception_counts,
        high_bytes,
    )

    sizes = (
        _HEADER_DTYPE.itemsize
        + widths * BLOCK_SIZE // 8
        + exception_counts * (1 + high_bytes)
    )
    starts = np.cumsum(sizes) - sizes
    data = np.zeros(sizes.sum(), np.uint8)
    data[_offset_ranges(starts, _HEADER_DTYPE.itemsize)] = header.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for width in np.unique(widths[widths > 0]):
        width_mask = widths == width
        bits = np.unpackbits(
            deltas[width_mask].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :width]
        packed_offsets = _offset_ranges(
            starts[width_mask] + _HEADER_DTYPE.itemsize, width * BLOCK_SIZE // 8
        )
        data[packed_offsets.ravel()] = np.packbits(bits.ravel(), bitorder="little")

    block_ids, position_offsets, high_offsets = _exception_offsets(header, starts)
    positions = np.nonzero(high_bits)[1]
    data[position_offsets] = positions
    exception_bits = high_bits[block_ids, positions]
    for byte in range(4):
        has_byte = high_bytes[block_ids] > byte
        data[high_offsets[has_byte] + byte] = (
            exception_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that begin at the byte offsets ``starts`` in ``data``."""
    header = (
        data[_offset_ranges(starts, _HEADER_DTYPE.itemsize)].view(_HEADER_DTYPE).ravel()
    )
    widths = header["width"].astype(np.int64)
    deltas = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width in np.unique(widths[widths > 0]):
        width_mask = widths == width
        packed = data[
            _offset_ranges(
                starts[width_mask] + _HEADER_DTYPE.itemsize, width * BLOCK_SIZE // 8
            )
        ]
        bits = np.zeros((len(packed) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        deltas[width_mask] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )

    block_ids, position_offsets, high_offsets = _exception_offsets(header, starts)
    exception_bits = np.zeros(len(block_ids), np.uint32)
    for byte in range(4):
        has_byte = header["high_bytes"][block_ids] > byte
        exception_bits[has_byte] |= (
            data[high_offsets[has_byte] + byte].astype(np.uint32) << 8 * byte
        )
    deltas[block_ids, data[position_offsets]] |= (
        exception_bits << header["width"][block_ids]
    )
    return (deltas + header["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _offset_ranges(starts: np.ndarray, length: int) -> np.ndarray:
    """Return one row of ``length`` consecutive offsets for each start offset."""
    return starts[:, None] + np.arange(length)


def _exception_offsets(
    header: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each exception's block index and the byte offsets of its position and its high bits."""
    exception_counts = header["exceptions"].astype(np.int64)
    block_ids = np.repeat(np.arange(len(header)), exception_counts)
    exception_indices = (
        np.arange(len(block_ids))
        - (np.cumsum(exception_counts) - exception_counts)[block_ids]
    )
    section_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + header["width"].astype(np.int64) * BLOCK_SIZE // 8
    )[block_ids]
    return (
        block_ids,
        section_starts + exception_indices,
        section_starts
        + exception_counts[block_ids]
        + exception_indices * header["high_bytes"][block_ids],
    )
