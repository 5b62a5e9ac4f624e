"""Benchmark passages in documents, found by winnowing.

Texts are sequences of words. Of every ``GRAM`` consecutive words a hash is
taken, and of every window of ``WINDOW`` words the smallest of its hashes is
kept, the first one if several are equal. Equal windows keep the same hash at the
same place, so a document and an item that share a window always meet in a
fingerprint, while most hashes are never stored or joined. Where they meet, the
match is extended word by word, and counts if it spans a whole window.

An item shorter than a window is looked for as a whole, at every word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.staging import staged

WINDOW = 10
GRAM = 5
# Fingerprints of items, each of fixed size, that one pass over the documents looks for.
PASS_FINGERPRINTS = 100_000
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Low bits of a hash that make room for its place in the window.
_PLACE = 7


def split_words(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, _BREAKS), "")


def _hash_words(begin: Column, count: int) -> Column:
    return F.xxhash64(*(F.get("words", begin + i) for i in range(count)))


def _each_place(texts: DataFrame) -> DataFrame:
    """One row for each of ``places``, as ``at``.

    A plain explode would also filter by the array's size before the texts are
    split, and so split them again for every word.
    """
    return texts.withColumn("at", F.explode_outer("places")).where("at is not null").drop("places")


def _fingerprints(texts: DataFrame) -> DataFrame:
    """``texts`` with one row for each fingerprint of their ``words``: its
    ``hash``, and ``at``, the place of its first word."""
    places = WINDOW - GRAM + 1
    grams = F.transform(F.sequence(F.lit(0), F.size("words") - GRAM), lambda i: _hash_words(i, GRAM).bitwiseAND(F.lit(~_PLACE)))
    smallest = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: i + F.least(
        *(F.get("grams", i + j).bitwiseOR(F.lit(j)) for j in range(places))).bitwiseAND(F.lit(_PLACE)).cast("int"))
    kept = F.when(F.size("words") >= WINDOW, F.array_distinct(smallest))
    return (_each_place(texts.withColumn("grams", F.when(F.size("words") >= WINDOW, grams)).withColumn("places", kept))
            .withColumn("hash", F.get("grams", F.col("at"))).drop("grams"))


def _in_passes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` joined with the ``wanted`` fingerprints, as many at a time as
    may be sent to every task."""
    passes = max(1, -(-wanted.count() // PASS_FINGERPRINTS))
    found = None
    for number in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("hash", "item"), F.lit(passes)) == number)
        joined = texts.join(F.broadcast(part), "hash")
        found = joined if found is None else found.union(joined)
    return found


def _shared_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Stretches of at least a window that documents share with items."""
    reach = WINDOW - GRAM
    around = F.array(*(F.when(F.get("words", F.col("at") + i).isNotNull(), F.xxhash64(F.get("words", F.col("at") + i)))
                       for i in range(-reach, GRAM + reach)))
    wanted = staged(_fingerprints(items).select("hash", "item", around.alias("around")).distinct(), "benchmark")

    def same(i):
        word = F.get("words", F.col("at") + i)
        return F.coalesce(word.isNotNull() & (F.xxhash64(word) == F.get("around", F.lit(i + reach))), F.lit(False))

    def run(offsets):
        length = F.lit(len(offsets))
        for i in reversed(range(len(offsets))):
            length = F.when(~same(offsets[i]), i).otherwise(length)
        return length

    met = _in_passes(_fingerprints(docs), wanted)
    return (met.select("doc_id", "text_hash", "item", "at", run(range(-1, -reach - 1, -1)).alias("before"),
                       run(range(GRAM + reach)).alias("after")).where(f"after >= {GRAM} and before + after >= {WINDOW}")
            .select("doc_id", "text_hash", "item", (F.col("at") - F.col("before")).alias("begin"),
                    (F.col("at") + F.col("after")).alias("end")))


def _whole_items(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Stretches of documents that equal an item of ``length`` words."""
    wanted = items.where(F.size("words") == length).select(_hash_words(F.lit(0), length).alias("hash"), "item", F.col(
        "words").alias("item_words")).distinct()
    places = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length))
    met = _in_passes(_each_place(docs.withColumn("places", places)).withColumn("hash", _hash_words(F.col("at"), length)), wanted)
    return (met.where(F.slice("words", F.col("at") + 1, length) == F.col("item_words"))
            .select("doc_id", "text_hash", "item", F.col("at").alias("begin"), (F.col("at") + length).alias("end")))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every row of ``docs`` (``doc_id``, ``text``) occurs in
    ``benchmark`` (``item_id``, ``text``).

    A word of a document is hit where it lies in any window of an item that the
    document holds. Columns: ``doc_id``; ``n_words``; ``n_hit``; ``n_items``, the
    items with such windows; ``items``, their ids as a sorted array of strings;
    ``contaminated``, whether any word is hit.

    Null and empty texts have no words. Repeated rows, of documents and items,
    each count as they are and find the same. Items without an id count as one
    but are not named. An empty table of documents gives no rows, an empty
    benchmark no hits, and further columns are ignored.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    texts = named.select("doc_id", "text_hash", split_words(F.col("text")).alias("words"))
    items = staged(benchmark.select(F.col("item_id").cast("string").alias("item"), split_words(F.col("text")).alias("words")), "items")
    hits = _shared_windows(texts, items)
    short = items.where(F.size("words").between(1, WINDOW - 1)).select(F.size("words")).distinct().collect()  # below WINDOW rows
    for (length,) in short:
        hits = hits.union(_whole_items(texts, items, length))
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    found = (hits.distinct().withColumn("fresh", fresh).groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
             .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"),
                  F.max(F.col("item").isNull().cast("int")).alias("unnamed")))
    counted = named.select("doc_id", "text_hash", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("long").alias("n_words"))
    zero = F.lit(0).cast("long")
    return (counted.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", zero).alias("n_hit"),
                    F.coalesce((F.size("items") + F.col("unnamed")).cast("long"), zero).alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))
