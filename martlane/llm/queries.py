"""Corpus jobs over a folder of Parquet tables.

Every function takes a Spark session and the folder that holds ``documents``,
``labels``, ``benchmark`` and ``pages``, works on the whole tables and returns a DataFrame.
The tokenizer is read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm.decontamination import find_contamination
from martlane.llm.exact_dedup import exact_duplicates
from martlane.llm.jaccard_join import similar_documents
from martlane.llm.lexical_search import rank_documents
from martlane.llm.merkle import lower_cased_leaf, merkle_manifest
from martlane.llm.mixing import mix_counts
from martlane.llm.packing import pack_documents
from martlane.llm.quality import fit_quality, score_quality
from martlane.llm.secrets import find_secrets
from martlane.llm.staging import new_folder
from martlane.llm.token_files import document_digests, write_token_files
from martlane.llm.toxicity import fit_toxicity, score_toxicity
from martlane.llm.url_templates import judge_urls
from martlane.llm.version_sketch import compare_versions

TOKENIZER = "word_bpe_49k.json"
# A document is taken to have a property from this probability on.
THRESHOLD = 0.7
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def in_fold(folds: int, fold: int):
    """Whether a document lies in the given fold of its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _decided(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select("doc_id", F.coalesce(in_fold(folds, fold), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; labels of fold 1 of 3 are never learnt."""
    docs = table(spark, source_dir, "documents")
    model = fit_toxicity(docs, table(spark, source_dir, "labels").where(~in_fold(3, 1)))
    return _decided(score_toxicity(docs, model), 3, 1)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return exact_duplicates(table(spark, source_dir, "documents"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids as coded blocks and read them back."""
    path = new_folder(spark, "tokens")
    write_token_files(table(spark, source_dir, "documents"), path, tokenizer_path())
    return document_digests(spark, path)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens as sequences of power-of-two lengths."""
    return pack_documents(table(spark, source_dir, "documents"), tokenizer_path(), with_ids=False)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; labels of fold 2 of 4 are never learnt."""
    docs = table(spark, source_dir, "documents")
    labels = table(spark, source_dir, "labels").where(~in_fold(4, 2))
    return _decided(score_quality(docs, fit_quality(docs, labels, metadata=("n_chars",))), 4, 2)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, keys and other random strings in every document."""
    return find_secrets(table(spark, source_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to allow or block every page's url."""
    return judge_urls(table(spark, source_dir, "pages"), URL_RULES)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix to the target weights takes."""
    return mix_counts(table(spark, source_dir, "documents"))


def similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return similar_documents(table(spark, source_dir, "documents"), width=3, percent=90)


def version_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return compare_versions(table(spark, source_dir, "documents"))


def best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark."""
    found = find_contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents' Merkle manifest, with every third text lower-cased after
    the manifest was made."""
    return merkle_manifest(table(spark, source_dir, "documents"), lower_cased_leaf())
