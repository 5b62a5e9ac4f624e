"""Packing token ids into power-of-two sequences.

A document of L tokens is cut along the binary digits of L: as many pieces of
``max_length`` tokens as fit, then one piece for each set bit of the rest,
longest first. Every piece is a sequence of its own, whose length is a power
of two, so nothing is padded and no sequence crosses documents. A trainer
draws each batch from one length bucket.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm.word_tokens import read_tokenizer, worker_tokenizer
from martlane.llm.workers import find_package

MAX_LENGTH = 4096


def binary_lengths(tokens: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece lengths of all documents in a row, and the number per document."""
    top = max_length.bit_length() - 1
    bits = np.arange(top - 1, -1, -1)
    counts = np.column_stack([tokens >> top, (tokens[:, None] >> bits) & 1])
    sizes = np.concatenate([[max_length], 1 << bits])
    return np.repeat(np.tile(sizes, len(tokens)), counts.ravel()), counts.sum(axis=1)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2,
                   max_length: int = MAX_LENGTH, with_ids: bool = True) -> DataFrame:
    """One row per piece of every document in ``docs`` (``doc_id``, ``text``).

    Columns: ``doc_id``; ``start``, the document's tokens before the piece;
    ``length``; ``ids_crc32`` of the ids as little-endian unsigned 32-bit
    integers; ``doc_tokens``, the document's tokens with its closing
    ``end_id``; ``sequence_id``, unique within the result; ``offset`` in the
    sequence, always 0; and ``ids`` unless ``with_ids`` is false. Write the
    rows partitioned by ``length`` to get one bucket per length.

    A null or empty text has the closing id alone. Repeated rows are packed
    each on their own, and an empty table gives no rows. Further columns of
    ``docs`` are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    find_package(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def pack(batches):
        tokenizer = worker_tokenizer(tokenizer_json.value, end_id)
        sequence = TaskContext.get().partitionId() << 33
        # Small parts, as a text's ids take many times its own memory while they are looked up.
        parts = (whole.slice(begin, 1000) for whole in batches for begin in range(0, whole.num_rows, 1000))
        for batch in parts:
            ids, ends = tokenizer.encode(batch.column("text"))
            tokens = np.diff(ends, prepend=0)
            lengths, pieces = binary_lengths(tokens, max_length)
            stops = np.cumsum(lengths)
            begins = stops - lengths
            raw = memoryview(ids.astype("<u4").tobytes())
            crcs = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begins.tolist(), stops.tolist())]
            owner = np.repeat(np.arange(len(tokens)), pieces)
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(owner)),
                "start": begins - (ends - tokens)[owner],
                "length": lengths,
                "ids_crc32": pa.array(crcs, pa.int64()),
                "doc_tokens": tokens[owner],
                "sequence_id": sequence + np.arange(len(lengths)),
                "offset": np.zeros(len(lengths), np.int64),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    pa.array(np.append(begins, stops[-1]), pa.int32()), pa.array(ids, pa.int32()))
            sequence += len(lengths)
            yield pa.RecordBatch.from_pydict(columns)

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + (", ids array<int>" if with_ids else ""))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(pack, schema)
