"""Exact duplicates by an exchange of compressed fingerprints.

Texts stay where they are until they are suspect:

1. Each reading task (a sender) stores its rows and their fingerprints.
2. Each sender sorts its distinct fingerprints and sends every owner of a
   fingerprint range its share, Golomb-coded.
3. Each owner marks the fingerprints that occur more than once, and answers
   every sender with one mark per fingerprint, in the order received.
4. Senders look their rows up in the marks. Only suspects are shuffled, and
   grouped by their whole text, which verifies them byte for byte.

Fingerprints that many rows share travel once per sender, and equal texts
merge before they are shuffled. Only short rows of copies, without their texts, are
joined with their group, and Spark splits that join where one group is huge.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.fingerprint_exchange import MESSAGE, marks, messages
from martlane.llm.staging import staged, staged_alone, staged_in_place
from martlane.llm.workers import find_package


def normalised(text):
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _stored_by_sender(docs: DataFrame) -> DataFrame:
    """Rows with the task that read them as their sender."""
    rows = (docs.select(F.col("doc_id").cast("long"), "row", normalised(F.col("text")).alias("text"))
            .withColumns({"sender": F.spark_partition_id().cast("long"), "text_sha256": F.sha2("text", 256),
                          "fingerprint": F.xxhash64("text")}))
    return staged_in_place(rows, "sender", "senders")


def _unsigned(values) -> np.ndarray:
    """Signed fingerprints as unsigned numbers of the same order."""
    return np.asarray(values, np.int64).view(np.uint64) ^ np.uint64(1 << 63)


def _messages(stored: DataFrame, owners: int) -> DataFrame:
    def send(key, rows):
        values, counts = np.unique(_unsigned(rows["fingerprint"]), return_counts=True)
        return messages(key[0], values, counts > 1, 64, owners)

    return stored.select("sender", "fingerprint").groupBy("sender").applyInPandas(send, MESSAGE)


def _duplicates(docs: DataFrame) -> DataFrame:
    """:func:`exact_duplicates` of numbered rows, with their ``row``."""
    spark = docs.sparkSession
    find_package(spark)
    stored = _stored_by_sender(docs)
    marked_fingerprints = marks(_messages(stored, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    rank = F.dense_rank().over(Window.partitionBy("sender").orderBy("fingerprint"))
    suspect = F.substring("marks", F.col("rank"), 1) == F.lit(b"1")
    marked = staged(
        stored.withColumn("rank", rank).join(marked_fingerprints, "sender")
        .select("doc_id", "row", "text_sha256", F.when(suspect, F.col("text")).alias("text")), "suspects")
    suspects = marked.where(F.col("text").isNotNull())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = suspects.groupBy("text").agg(
        first.alias("first"), F.count("*").alias("group_size"),
        F.first("text_sha256").alias("text_sha256")).drop("text")
    verified = suspects.drop("text").join(groups, "text_sha256").select(
        "row", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    single = marked.where(F.col("text").isNull()).select(
        "row", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    return single.unionByName(verified)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal when they are identical after :func:`normalised`; null and
    empty texts are one group. Columns: ``doc_id``; ``keep_id``, the ``doc_id``
    of the row that stays, the smallest of the group; ``group_size``;
    ``kept``; ``text_sha256`` of the normalised text. Where rows repeat both
    ``doc_id`` and text, one of them stays. A null ``doc_id`` comes after all
    others. An empty table gives no rows; further columns are ignored.
    """
    return _duplicates(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))).drop("row")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one row of each group of equal texts: the one
    with the smallest ``doc_id``, nulls last. Null and empty texts are one group.
    Rows are told apart by a number of their own, so a ``doc_id`` may be null or
    stand for several texts. An empty table stays empty."""
    # Written once, as the numbers depend on how the rows are read.
    numbered = staged(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")
    copies = staged_alone(lambda: _duplicates(numbered.select("document.doc_id", "document.text", "row"))
                          .where("not kept").select("row"), "copies")
    return numbered.join(copies, "row", "left_anti").select("document.*")
