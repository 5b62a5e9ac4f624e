"""From raw documents to packed training sequences, in five stages.

``run(spark, source_dir)`` applies the stages to the folder's ``documents``:
rejected texts go, of equal and of similar texts one stays, the sources are
mixed to their target weights, and the mix is packed into token sequences.
Every stage reads what its predecessor wrote.

All stages take rows as they come: null and empty texts are equal to each other,
null ids and sources are values like any other, repeated rows are copies of which
one stays, further columns are kept up to the last stage, and an empty table gives
no sequences.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from martlane.llm.exact_dedup import without_copies
from martlane.llm.jaccard_join import without_near_copies
from martlane.llm.mixing import mixed_documents
from martlane.llm.packing import pack_documents
from martlane.llm.quality import fit_quality, keep_good
from martlane.llm.queries import THRESHOLD, in_fold, table, tokenizer_path
from martlane.llm.staging import made_count, made_since, release, staged


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = table(spark, source_dir, "labels").where(~in_fold(4, 2))
    model = fit_quality(table(spark, source_dir, "documents"), labels, metadata=("n_chars",))
    return keep_good(docs, model, THRESHOLD)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares its 5-word shingles."""
    return without_near_copies(docs)


def weighted_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixed_documents(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack_documents(docs, tokenizer_path())


_last_made: list[tuple] = []


def _releasing(stage):
    """``stage``, which first removes what the stage before it had staged: its
    result has been written by then, and ``docs`` reads that."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        read = set(docs.inputFiles())
        release([f for f in _last_made if not any(f[1].getName() in file for file in read)])
        before = made_count()
        result = stage(spark, docs, source_dir)
        _last_made[:] = made_since(before)
        return result
    return run_stage


STAGES = [
    ("quality classifier", _releasing(good_documents)),
    ("exact dedup", _releasing(distinct_documents)),
    ("near-duplicate join", _releasing(dissimilar_documents)),
    ("source mixing", _releasing(weighted_documents)),
    ("packing", _releasing(packed_documents)),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), "pipeline")
    return docs
