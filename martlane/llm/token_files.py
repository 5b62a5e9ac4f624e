"""Token-id files: every document's ids, in document order, in coded blocks.

Documents are spread over ranges of ``doc_id``. Each range is written as
segments of about a million ids, and each segment is one record that holds its
documents' ids and token counts and the ids in the coding of
:mod:`martlane.llm.frame_codec`, whose block index allows random access.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlane.llm import frame_codec
from martlane.llm.word_tokens import read_tokenizer, worker_tokenizer
from martlane.llm.workers import find_package

# A segment is closed once it has this many ids; it ends with a document.
SEGMENT_IDS = 1 << 20

_SEGMENT = ("shard int, segment int, n_tokens long, doc_ids array<bigint>, "
            "lengths array<bigint>, ids binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) to folder ``path``.

    Documents follow each other by ascending ``doc_id``, null first; rows that
    repeat a ``doc_id`` are ordered by text. A null or empty text has only the
    closing ``end_id``. An empty table gives a folder without records. Further
    columns of ``docs`` are ignored.
    """
    find_package(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches):
        tokenizer = worker_tokenizer(tokenizer_json.value, end_id)
        shard, segment = TaskContext.get().partitionId(), 0
        waiting: list[tuple] = []

        def close():
            names, lengths, ids = zip(*waiting, strict=True)
            values = np.concatenate(ids)
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "n_tokens": pa.array([len(values)], pa.int64()),
                "doc_ids": pa.array([[x for part in names for x in part]], pa.list_(pa.int64())),
                "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                "ids": pa.array([frame_codec.encode(values)], pa.binary())})

        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                ids, ends = tokenizer.encode(part.column("text"))
                waiting.append((part.column("doc_id").to_pylist(), np.diff(ends, prepend=0), ids))
                if sum(len(x[2]) for x in waiting) >= SEGMENT_IDS:
                    yield close()
                    segment += 1
                    waiting.clear()
        if waiting:
            yield close()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, _SEGMENT).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a folder; ``ids`` decodes with ``frame_codec.decode``."""
    return spark.read.schema(_SEGMENT).parquet(path)


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold for each document, decoded from them.

    Columns: ``doc_id``; ``start``, the ids of all documents before it;
    ``n_tokens`` with the closing id; ``ids_crc32`` of the ids as little-endian
    unsigned 32-bit integers.
    """
    find_package(spark)
    segments = read_token_files(spark, path)

    def digest(batches):
        for batch in batches:
            for row in batch.to_pylist():
                raw = memoryview(frame_codec.decode(row["ids"]).astype("<u4").tobytes())
                ends = np.cumsum(np.array(row["lengths"], np.int64))
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                    "segment": pa.array([row["segment"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "begin": begins,
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b])
                                           for a, b in zip(begins.tolist(), ends.tolist())], pa.int64())})

    documents = segments.select("shard", "segment", "ids", "doc_ids", "lengths").mapInArrow(
        digest, "shard int, segment int, doc_id long, begin long, n_tokens long, ids_crc32 long")
    sizes = segments.select("shard", "segment", "n_tokens")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, then the segments of each shard.
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before.orderBy("shard")), F.lit(0)).alias("shard_start"))
    starts = sizes.join(shards, "shard").select(
        "shard", "segment", (F.col("shard_start") + F.coalesce(
            F.sum("n_tokens").over(before.partitionBy("shard").orderBy("segment")), F.lit(0))).alias("base"))
    return documents.join(starts, ["shard", "segment"]).select(
        "doc_id", (F.col("base") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
