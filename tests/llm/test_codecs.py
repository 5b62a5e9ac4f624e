"""Codings give back what they were given."""

import numpy as np
import pytest

from martlane.llm import frame_codec, rice_codec


@pytest.mark.parametrize("values", [
    [], [7], [0, 2 ** 32 - 1], list(range(3000)), [5] * 2048, [3, 1, 2] * 700 + [2 ** 31] * 3])
def test_frames_round_trip(values):
    values = np.array(values, np.uint32)
    data = frame_codec.encode(values, block=64)
    assert frame_codec.decode(data).tolist() == values.tolist()
    assert frame_codec.decode(data, 1, 3).tolist() == values[64:192].tolist()


def test_outliers_do_not_widen_a_block():
    values = np.arange(1024, dtype=np.uint32) % 16
    plain = len(frame_codec.encode(values))
    values[5] = 2 ** 31
    assert len(frame_codec.encode(values)) <= plain + 6


@pytest.mark.parametrize("values", [[], [0], [2 ** 64 - 1], [0, 0, 1, 2 ** 63, 2 ** 64 - 1]])
def test_fingerprints_round_trip(values):
    values = np.array(values, np.uint64)
    width, unary, remainders = rice_codec.encode(values)
    assert rice_codec.decode(len(values), width, unary, remainders).tolist() == values.tolist()
