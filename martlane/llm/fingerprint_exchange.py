"""Which fingerprints occur more than once, without shuffling them as rows.

Each sender, a task that holds some of the data, sorts its distinct fingerprints
and sends every owner of a range its share, Golomb-coded. Each owner marks those
that occur more than once, and answers every sender with one mark per
fingerprint, in the order received.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm import rice_codec

MESSAGE = "sender long, owner int, n int, width int, unary binary, remainders binary, repeated binary"


def messages(sender: int, values: np.ndarray, repeated: np.ndarray, bits: int, owners: int) -> pd.DataFrame:
    """A sender's messages, as rows of ``MESSAGE``. ``values`` are its ascending
    distinct fingerprints of ``bits`` bits; ``repeated`` tells which of them it
    holds more than once itself."""
    owner = ((values >> np.uint64(bits - 32)) * np.uint64(owners)) >> np.uint64(32)
    found, begins = np.unique(owner, return_index=True)
    out = []
    for number, begin, end in zip(found, begins, [*begins[1:], len(values)], strict=True):
        width, unary, remainders = rice_codec.encode(values[begin:end])
        out.append((sender, int(number), end - begin, width, unary, remainders, np.packbits(repeated[begin:end]).tobytes()))
    return pd.DataFrame(out, columns=["sender", "owner", "n", "width", "unary", "remainders", "repeated"])


def marks(sent: DataFrame) -> DataFrame:
    """For every sender, ``marks``: a 1 for each of its fingerprints that occurs
    more than once in all, and a 0 for each other, in ascending order."""
    def answer(key, rows):
        received = [rice_codec.decode(m.n, m.width, m.unary, m.remainders) for m in rows.itertuples()]
        repeated = [np.unpackbits(np.frombuffer(m.repeated, np.uint8))[:m.n] == 1 for m in rows.itertuples()]
        values, place, counts = np.unique(np.concatenate(received), return_inverse=True, return_counts=True)
        twice = counts > 1
        twice[place[np.concatenate(repeated)]] = True
        marked = np.where(twice[place], b"1", b"0").tobytes().decode()
        ends = np.cumsum(rows["n"])
        return pd.DataFrame({"sender": rows["sender"], "owner": rows["owner"],
                             "marks": [marked[e - n:e] for e, n in zip(ends, rows["n"], strict=True)]})

    return (sent.groupBy("owner").applyInPandas(answer, "sender long, owner int, marks string").groupBy("sender")
            .agg(F.sort_array(F.collect_list(F.struct("owner", "marks"))).alias("parts"))
            .select("sender", F.concat_ws("", F.col("parts.marks")).cast("binary").alias("marks")))
