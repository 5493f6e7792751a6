"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128, and the last block is padded with its minimum. Block layout, little-endian:

- header: the minimum (4 bytes), then the bit width, exception count and high bytes per exception (1 byte each);
- bit-packed values: the low ``width`` bits of each value after subtracting the minimum;
- exceptions: for each value that needs more bits, its index in the block (1 byte), then its remaining high bits.
"""

import math

import numpy as np

from clickwise.llm.batches import offsets, segment_ids, concat_ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("high_bytes", "u1")]
)


def encode(
    values: np.ndarray, percentile: float = 0.9
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block start offsets. Each block's bit width covers ``percentile`` of its values."""
    n_padding = -len(values) % BLOCK_SIZE
    padding = np.full(
        n_padding, values[n_padding - BLOCK_SIZE :].min() if n_padding else 0
    )
    blocks = np.concatenate([values, padding], dtype="<u4", casting="unsafe").reshape(
        -1, BLOCK_SIZE
    )

    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    blocks -= headers["base"][:, None]
    rank = max(math.ceil(percentile * BLOCK_SIZE) - 1, 0)
    headers["width"] = _bit_length(np.sort(blocks, axis=1)[:, rank])
    high_bits = blocks >> headers["width"][:, None]
    headers["n_exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    bounds = offsets(
        _exceptions_offset(headers)
        + headers["n_exceptions"] * (headers["high_bytes"] + np.int64(1))
    )
    data = np.zeros(bounds[-1], np.uint8)
    starts = bounds[:-1]
    _sliding_view(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for width, indices in _group_by_width(headers):
        _sliding_view(data, BLOCK_SIZE * width // 8)[
            starts[indices] + _HEADER_DTYPE.itemsize
        ] = _pack(blocks[indices], width)

    block_ids, byte_offsets = _locate_exceptions(headers, starts)
    exception_indices = np.flatnonzero(high_bits)
    data[byte_offsets] = exception_indices % BLOCK_SIZE
    for byte in range(4):
        has_byte = headers["high_bytes"][block_ids] > byte
        data[byte_offsets[has_byte] + 1 + byte] = (
            high_bits.ravel()[exception_indices[has_byte]] >> 8 * byte & 0xFF
        )
    return data, starts


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in ``starts``, including padding. Only those blocks are read."""
    headers = (
        _sliding_view(data, _HEADER_DTYPE.itemsize)[starts].ravel().view(_HEADER_DTYPE)
    )
    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width, indices in _group_by_width(headers):
        blocks[indices] = _unpack(
            _sliding_view(data, BLOCK_SIZE * width // 8)[
                starts[indices] + _HEADER_DTYPE.itemsize
            ],
            width,
        )

    block_ids, byte_offsets = _locate_exceptions(headers, starts)
    high_bits = np.zeros(len(block_ids), np.uint32)
    for byte in range(4):
        has_byte = headers["high_bytes"][block_ids] > byte
        high_bits[has_byte] |= (
            data[byte_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_ids, data[byte_offsets]] |= high_bits << headers["width"][block_ids]
    blocks += headers["base"][:, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _sliding_view(data: np.ndarray, size: int) -> np.ndarray:
    """Return a sliding window view whose row i is ``data[i : i + size]``."""
    return np.lib.stride_tricks.as_strided(
        data, (max(len(data) - size + 1, 0), size), (1, 1)
    )


def _group_by_width(headers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    widths = headers["width"]
    return [
        (width, np.flatnonzero(widths == width))
        for width in np.unique(widths).tolist()
        if width
    ]


def _exceptions_offset(headers: np.ndarray) -> np.ndarray:
    return _HEADER_DTYPE.itemsize + headers["width"] * np.int64(BLOCK_SIZE // 8)


def _locate_exceptions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception."""
    counts = headers["n_exceptions"]
    block_ids = segment_ids(counts)
    ordinals = concat_ranges(np.zeros(len(counts), np.int64), counts)
    return block_ids, (starts + _exceptions_offset(headers))[block_ids] + ordinals * (
        headers["high_bytes"][block_ids] + 1
    )


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(blocks.view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(bits[:, :width], bitorder="little").reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(packed) * BLOCK_SIZE, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
    return np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
