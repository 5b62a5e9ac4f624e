"""Golomb-Rice coding of sorted 64-bit fingerprints.

The gaps between neighbours are stored as a quotient in unary and a remainder
of fixed width. The two parts lie in separate bit strings, so that both
directions work on whole arrays.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Remainder width, unary quotients and packed remainders of ascending
    unsigned 64-bit ``values``."""
    if not len(values):
        return 0, b"", b""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    bits = np.unpackbits(gaps.astype(">u8").view(np.uint8)).reshape(len(gaps), 64)
    return width, np.packbits(unary).tobytes(), np.packbits(bits[:, 64 - width:]).tobytes()


def decode(count: int, width: int, unary: bytes, remainders: bytes) -> np.ndarray:
    """The ``count`` values that :func:`encode` was given."""
    if not count:
        return np.zeros(0, np.uint64)
    zeros = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)) == 0)[:count]
    quotients = (np.diff(zeros, prepend=-1) - 1).astype(np.uint64)
    bits = np.zeros((count, 64), np.uint8)
    packed = np.unpackbits(np.frombuffer(remainders, np.uint8))[:count * width]
    bits[:, 64 - width:] = packed.reshape(count, width)
    low = np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum((quotients << np.uint64(width)) | low, dtype=np.uint64)
