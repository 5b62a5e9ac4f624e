"""Ranked lexical search for many queries at once, by bag deduplication.

Documents are cut down to the words that any query uses. What is left of a
document is a bag: its words with their counts, and the penalty for its length.
Documents with equal bags have equal scores for every query, so they are one
class. Each class is scored once, and only the best classes of each query are
expanded into their documents, by ascending id.

Scores are whole numbers throughout, so ties are real and reruns agree.
"""

from __future__ import annotations

from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.staging import staged
from martlane.llm.word_hashes import text_groups
from martlane.llm.workers import find_package
from martlane.operators.ranking import top_k_per_group

# How strongly the length of a document weighs, in per cent.
LENGTH_WEIGHT = 90
# Distinct words of queries, counted per query, that one pass over the documents looks for.
PASS_TERMS = 1 << 18
# Most scores that a task holds at once.
_CELLS = 1 << 21
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def split_terms(texts: list[bytes | None]) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts`` in a row, A-Z lower-cased, and how many each has."""
    data = np.frombuffer(b" ".join(text or b"" for text in texts).lower() + b" ", np.uint8)
    inside = _TERM_BYTE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    begins, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    stops = np.cumsum([len(text or b"") + 1 for text in texts])
    return terms, np.diff(np.searchsorted(begins, stops), prepend=0)


def _bags(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Every document's number of terms, and its terms of the vocabulary with
    their counts."""
    def count(batches):
        known = pa.array(vocabulary, pa.large_binary())
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in text_groups(texts):
                terms, sizes = split_terms(texts[begin:end])
                place = pc.index_in(terms, value_set=known).fill_null(-1).to_numpy()
                owner = np.repeat(np.arange(end - begin), sizes)[place >= 0]
                pairs, counts = np.unique(owner * len(vocabulary) + place[place >= 0], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(end - begin + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row").slice(begin, end - begin), "doc_id": batch.column("doc_id").slice(begin, end - begin),
                    "n": pa.array(sizes, pa.int64()),
                    "terms": pa.ListArray.from_arrays(offsets, pa.array(pairs % max(1, len(vocabulary)), pa.int32())),
                    "counts": pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))})

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col(
        "text").cast("binary").alias("text")).mapInArrow(count, "row long, doc_id long, n long, terms array<int>, counts array<int>")


def _score(classes: DataFrame, queries: list[np.ndarray], weights: np.ndarray, top: int) -> DataFrame:
    """The ``top`` classes of every query among those that a task reads at a time."""
    users = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
    terms = np.concatenate(queries)
    order = np.argsort(terms, kind="stable")
    users, begins = users[order], np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def best(batch):
        sizes = batch.column("terms").value_lengths().to_numpy()
        term, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * batch.column("penalty").to_numpy()[owner]))
        shared = begins[term + 1] - begins[term]
        step = np.arange(shared.sum()) - np.repeat(np.cumsum(shared) - shared, shared)
        cell = np.repeat(owner, shared) * len(queries) + users[np.repeat(begins[term], shared) + step]
        # Sums stay far below 2**53, where doubles are exact.
        scores = np.bincount(cell, np.repeat(value, shared), len(sizes) * len(queries)).astype(np.int64).reshape(len(sizes), -1)
        chosen = np.argsort(-scores, axis=0, kind="stable")[:top]
        score = np.take_along_axis(scores, chosen, 0)
        place, query = np.nonzero(score)
        return pa.RecordBatch.from_pydict({
            "query": pa.array(query, pa.int32()), "class": batch.column("class").take(pa.array(chosen[place, query])),
            "first": batch.column("first").take(pa.array(chosen[place, query])), "score": pa.array(score[place, query], pa.int64())})

    def scan(batches):
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("first")))  # ties go to the smaller id, nulls last
            rows = max(1, _CELLS // len(queries))
            for begin in range(0, batch.num_rows, rows):
                yield best(batch.slice(begin, rows))

    return classes.mapInArrow(scan, "query int, class long, first long, score long")


def _by_score(document: str) -> list[Column]:
    return [F.desc("score"), F.col(document).asc_nulls_last(), F.asc("class")]


def _rank_pass(docs: DataFrame, queries: dict, top: int) -> DataFrame:
    """The best documents of ``queries``, a bounded number of ids with terms."""
    spark = docs.sparkSession
    vocabulary = sorted({term for terms in queries.values() for term in terms})
    place = {term: i for i, term in enumerate(vocabulary)}
    bags = staged(_bags(docs, vocabulary), "bags")
    n_docs, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per vocabulary word
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)

    penalty = F.lit(100 - LENGTH_WEIGHT) + F.expr(f"({LENGTH_WEIGHT} * n * {n_docs}L) div {max(1, n_terms)}L")
    bag = ["bag", "penalty", "terms", "counts"]
    same = Window.partitionBy(*bag).orderBy(F.col("doc_id").asc_nulls_last(), "row").rowsBetween(Window.unboundedPreceding, 0)
    # No query takes more than top documents, so no class needs more members.
    members = staged(
        bags.where(F.size("terms") > 0).withColumn("penalty", penalty).withColumn("bag", F.xxhash64("penalty", "terms", "counts"))
        .withColumns({"member": F.row_number().over(same), "class": F.first("row").over(same)}).where(F.col("member") <= top)
        .select("class", "member", "doc_id", *(F.when(F.col("member") == 1, F.col(c)).alias(c) for c in bag[1:])), "classes")
    scored = _score(members.where("member = 1").select("class", F.col("doc_id").alias("first"), *bag[1:]),
                    [np.array([place[term] for term in terms], np.int64) for terms in queries.values()], weights, top)
    chosen = top_k_per_group(scored, ["query"], _by_score("first"), top).drop("rank", "first")
    expanded = members.select("class", "member", "doc_id").join(F.broadcast(chosen), "class")  # at most top rows per query
    ranked = top_k_per_group(expanded, ["query"], [*_by_score("doc_id"), F.asc("member")], top)
    ids = spark.createDataFrame(list(enumerate(queries)), "query int, item_id long")
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) for every item (``item_id``,
    ``text``), as ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term that few documents hold weighs more; repeats in a document add less
    and less, the more so the longer it is. Documents that share no term with an
    item are not listed. Equal scores go by ascending ``doc_id``.

    Null and empty texts have no terms. Repeated documents are ranked one by one,
    a null ``doc_id`` last. Rows that repeat an ``item_id`` are one item with the
    terms of all. If either table is empty there are no rows, and further columns
    are ignored.
    """
    find_package(docs.sparkSession)
    lowered = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_TERM), F.lit(0))
    terms = staged(items.select(F.col("item_id").cast("long").alias("item_id"), F.explode(lowered).alias("term")).select(
        "item_id", F.translate("term", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("term")).distinct(), "terms")
    passes = max(1, -(-terms.count() // PASS_TERMS))
    ranked = None
    for number in range(passes):
        part = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        queries: dict = {}
        for item, term in part.collect():  # about PASS_TERMS rows
            queries.setdefault(item, []).append(term.encode())
        if queries:
            found = _rank_pass(docs, queries, top)
            ranked = found if ranked is None else ranked.union(found)
    return ranked if ranked is not None else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
