"""Patched frame-of-reference coding of unsigned 32-bit integers.

Values are cut into blocks. Each block stores its minimum, and the distances
from it packed at the bit width that a chosen percentile of them needs.
Larger distances are exceptions: their positions and full distances follow in
a list. An index of block starts lets a reader decode any block alone.

Layout, all little-endian: a header (value count, block size, block count);
the index (for each block its minimum, byte start, width and number of
exceptions); then each block's packed bits, exception positions and distances.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
PERCENTILE = 0.95
_HEADER = np.dtype("<u4")
_INDEX = np.dtype([("minimum", "<u4"), ("start", "<u4"), ("width", "u1"), ("exceptions", "<u2")])


def encode(values: np.ndarray, block: int = BLOCK, percentile: float = PERCENTILE) -> bytes:
    """``values`` as one byte string; an empty array gives a header alone."""
    if not 8 <= block <= 1 << 15 or block % 8:
        raise ValueError("the block size must be a multiple of 8 from 8 to 32,768")
    count = len(values)
    blocks = -(-count // block)
    header = np.array([count, block, blocks], _HEADER).tobytes()
    if not count:
        return header
    padded = np.pad(np.asarray(values, np.uint32), (0, blocks * block - count), mode="edge")
    grid = padded.reshape(blocks, block)
    minimum = grid.min(axis=1)
    distance = grid - minimum[:, None]
    rank = min(block - 1, int(percentile * block))
    typical = np.partition(distance, rank, axis=1)[:, rank]
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    outlier = distance.astype(np.uint64) >> width[:, None].astype(np.uint64) > 0
    index = np.zeros(blocks, _INDEX)
    index["minimum"], index["width"], index["exceptions"] = minimum, width, outlier.sum(axis=1)
    packed: list[bytes] = [b""] * blocks
    for bits in np.unique(width).tolist():
        rows = np.flatnonzero(width == bits)
        unpacked = np.unpackbits(distance[rows].astype(">u4").view(np.uint8), axis=1)
        kept = unpacked.reshape(len(rows), block, 32)[:, :, 32 - bits:]
        for row, data in zip(rows, np.packbits(kept.reshape(len(rows), -1), axis=1), strict=True):
            packed[row] = data.tobytes()
    start = len(header) + index.nbytes
    body = []
    for i in range(blocks):
        positions = np.flatnonzero(outlier[i])
        body += [packed[i], positions.astype("<u2").tobytes(), distance[i, positions].astype("<u4").tobytes()]
        index["start"][i] = start
        start += sum(map(len, body[-3:]))
    return b"".join([header, index.tobytes(), *body])


def _header(data: bytes) -> tuple[int, int, np.ndarray]:
    count, block, blocks = np.frombuffer(data, _HEADER, 3).tolist()
    return count, block, np.frombuffer(data, _INDEX, blocks, offset=12)


def decode(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The values of blocks ``first`` up to ``last`` (default: all blocks)."""
    count, block, index = _header(data)
    last = len(index) if last is None else min(last, len(index))
    chosen = index[first:last]
    grid = np.zeros((len(chosen), block), np.uint32)
    for bits in np.unique(chosen["width"]).tolist():
        rows = np.flatnonzero(chosen["width"] == bits)
        size = block * bits // 8
        packed = np.stack([np.frombuffer(data, np.uint8, size, offset=int(s)) for s in chosen["start"][rows]])
        unpacked = np.zeros((len(rows), block, 32), np.uint8)
        unpacked[:, :, 32 - bits:] = np.unpackbits(packed, axis=1).reshape(len(rows), block, bits)
        grid[rows] = np.packbits(unpacked.reshape(len(rows), -1), axis=1).view(">u4")
    for i in np.flatnonzero(chosen["exceptions"]):
        at = int(chosen["start"][i]) + block * int(chosen["width"][i]) // 8
        many = int(chosen["exceptions"][i])
        positions = np.frombuffer(data, "<u2", many, offset=at)
        grid[i, positions] = np.frombuffer(data, "<u4", many, offset=at + 2 * many)
    values = (grid + chosen["minimum"][:, None]).ravel()
    return values[:max(0, count - first * block)]
