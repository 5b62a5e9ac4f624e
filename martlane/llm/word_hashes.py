"""Hashes of all words in many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
The hash of a word is a polynomial in its bytes, taken as a difference of
running sums over the whole buffer, and then mixed.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _power(base: int, size: int) -> np.ndarray:
    if len(_powers.get(base, ())) < size:
        steps = np.full(max(size, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a row, and the number of words per text."""
    lengths = np.array([len(text or b"") for text in texts], np.int64)
    data = np.frombuffer(b" ".join(text or b"" for text in texts).lower() + b" ", np.uint8)
    inside = np.concatenate([[False], ~SPACE[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * _power(_INVERSE, len(data))[begins])
    stops = np.cumsum(lengths + 1)
    counts = np.diff(np.searchsorted(begins, stops), prepend=0)
    return hashes, counts


def text_groups(texts: list, limit: int = 1 << 21):
    """Consecutive ranges of ``texts`` with about ``limit`` bytes each."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or b"") > limit:
            yield begin, i
            begin, size = i, 0
        size += len(text or b"")
    if begin < len(texts):
        yield begin, len(texts)
