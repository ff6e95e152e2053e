"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Follows Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). The block layout is:

    minimum (4 bytes) | width (1) | exceptions (1) | 128 deltas of ``width`` bits | exception list

Deltas are relative to the block minimum and packed least significant bit first. A delta wider than
``width`` bits keeps its low bits in place; its position (1 byte) and high bits (4 bytes) are stored
in the exception list.
"""

import math

import numpy as np

from tillworks.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
# An exception costs 40 bits and one less bit of width saves 128, so three always pay off.
PERCENTILE = 97.5

_HEADER_DTYPE = np.dtype([("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high", "<u4")])


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values``, returning the encoded bytes and the block boundary offsets.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas. The last
    block is padded with its final value.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    cutoffs = np.sort(deltas, axis=1)[:, math.ceil(percentile / 100 * BLOCK_SIZE) - 1]
    widths = np.frexp(cutoffs)[1].astype(np.int64)
    masks = ((1 << widths) - 1).astype(np.uint32)[:, None]

    block_idx, positions = np.divmod(np.flatnonzero(deltas > masks), BLOCK_SIZE)
    exception_counts = np.bincount(block_idx, minlength=len(blocks))
    high_bits = deltas[block_idx, positions] >> widths[block_idx]
    exceptions = np.rec.fromarrays([positions, high_bits], dtype=_EXCEPTION_DTYPE)
    headers = np.rec.fromarrays(
        [minimums, widths, exception_counts], dtype=_HEADER_DTYPE
    )

    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize
        + widths * BLOCK_SIZE // 8
        + exception_counts * _EXCEPTION_DTYPE.itemsize
    )
    starts = offsets[:-1]
    data = np.zeros(offsets[-1], np.uint8)
    _record_view(data, _HEADER_DTYPE)[starts] = headers
    _record_view(data, _EXCEPTION_DTYPE)[
        _exception_offsets(starts, widths, exception_counts)
    ] = exceptions
    deltas &= masks
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        _block_body_view(data, width)[starts[has_width] + _HEADER_DTYPE.itemsize] = (
            _pack_bits(deltas[has_width], width)
        )
    return data, offsets


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data`` and concatenate their values."""
    headers = _record_view(data, _HEADER_DTYPE)[starts]
    widths = headers["width"].astype(np.int64)
    exception_counts = headers["exceptions"].astype(np.int64)
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        deltas[has_width] = _unpack_bits(
            _block_body_view(data, width)[starts[has_width] + _HEADER_DTYPE.itemsize],
            width,
        )
    exceptions = _record_view(data, _EXCEPTION_DTYPE)[
        _exception_offsets(starts, widths, exception_counts)
    ]
    block_idx = np.repeat(np.arange(len(starts)), exception_counts)
    deltas[block_idx, exceptions["position"]] |= (
        exceptions["high"] << headers["width"][block_idx]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _record_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view of ``data`` whose element ``i`` is the record at byte offset ``i``."""
    return np.ndarray(max(0, len(data) - dtype.itemsize + 1), dtype, data, strides=1)


def _block_body_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view of ``data`` whose row ``i`` is the packed block body at byte offset ``i``."""
    return np.lib.stride_tricks.sliding_window_view(
        data, width * BLOCK_SIZE // 8, writeable=True
    )


def _exception_offsets(
    starts: np.ndarray, widths: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    list_starts = starts + _HEADER_DTYPE.itemsize + widths * BLOCK_SIZE // 8
    return (
        np.repeat(list_starts, counts)
        + concat_ranges(0, counts) * _EXCEPTION_DTYPE.itemsize
    )


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each row into bytes. Every 64 values fill exactly ``width`` 64-bit words."""
    columns = values.reshape(-1, 64).T.astype(np.uint64, order="C")
    words = np.zeros((width, columns.shape[1]), "<u8")
    for position, column in enumerate(columns):
        word_idx, shift = divmod(position * width, 64)
        words[word_idx] |= column << shift
        if shift + width > 64:
            words[word_idx + 1] |= column >> (64 - shift)
    return words.T.ravel().view(np.uint8).reshape(len(values), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.ravel().view("<u8").reshape(-1, width).T.copy()
    columns = np.empty((64, words.shape[1]), np.uint32)
    for position in range(64):
        word_idx, shift = divmod(position * width, 64)
        column = words[word_idx] >> shift
        if shift + width > 64:
            column |= words[word_idx + 1] << (64 - shift)
        columns[position] = column & ((1 << width) - 1)
    return columns.T.reshape(-1, BLOCK_SIZE)
