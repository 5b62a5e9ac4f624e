"""Similar documents by a size-aware join of their word-shingle sets.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Exactly equal sets are one node from the start. Then sets are
treated by size:

* **Light sets** list all subsets that a partner may share with them, by leaving
  out as many shingles as the threshold allows. Sets that meet in a subset are
  checked against the smallest of them by their sizes alone: if any two of them
  link, both link to that one.
* **Heavy sets** put their smallest shingle hashes into inverted lists, so many
  that two linked sets meet in about half of them. Sets that share fewer lists
  with all others drop out, as most do that have only a passage in common. The
  others leave their longest lists and still meet every partner. Sets that meet
  are scanned together, in blocks of bounded size, and counted exactly.

The boundary is the largest size at which listing subsets costs less than
inverted lists. Only links that join groups leave a task, never all pairs.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm.fingerprint_exchange import MESSAGE, marks, messages
from martlane.llm.staging import staged, staged_alone, staged_in_place
from martlane.llm.word_hashes import mix, text_groups, word_hashes
from martlane.llm.workers import find_package

# Most sets, and about the most shingles, in one scanned block.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 19
# Text that a task hashes at a time; hashing needs some 50 times as much memory.
GROUP_BYTES = 1 << 19
# Bits of the hashes by which tasks tell each other their lists.
EXCHANGE_BITS = 48
_SALT = [np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]


def _list_count(size: int, percent: int) -> int:
    """Lists that a set of ``size`` goes into.

    A partner has at least ``percent`` per cent of the set. Leaving out the
    others, one list would do for them to meet; the rest is spare.
    """
    return size - -(-size * percent // 100) + 1 + size * (100 - percent) // 100


def _spare_lists(size, percent: int):
    """Lists, beyond the first, that sets of ``size`` share with every partner: the
    spare ones of the smallest partner. They are about half of all its lists."""
    return -(-size * percent // 100) * (100 - percent) // 100


@lru_cache(maxsize=None)
def light_limit(percent: int) -> int:
    """Largest size at which subsets cost less than lists and a scan."""
    size = 0
    while True:
        subsets = sum(comb(size + 1, out) for out in range((size + 1) * (100 - percent) // 100 + 1))
        if subsets > _list_count(size + 1, percent) + size + 1:
            return size
        size += 1


@np.errstate(over="ignore")
def shingle_sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text with fewer than
    ``width`` words has its whole sequence as its only shingle."""
    hashes, counts = word_hashes(texts)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    joined = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        joined = mix(joined + padded[i:len(hashes) + i] * _SALT[0])
    sets, begin = [], 0
    for count in counts.tolist():
        if count >= width:
            sets.append(np.unique(joined[begin:begin + count - width + 1]))
        else:
            whole = np.uint64(count)
            for word in hashes[begin:begin + count]:
                whole = mix(np.atleast_1d(whole * _SALT[1] + word))[0]
            sets.append(np.array([whole] if count else [], np.uint64))
        begin += count
    return sets


@np.errstate(over="ignore")
def _set_name(total: np.uint64, size: int) -> int:
    """A set's own hash, from the sum of its mixed elements."""
    return int(mix(np.array([total], np.uint64) + np.uint64(size)).astype(np.int64)[0])


@np.errstate(over="ignore")
def _describe(values: np.ndarray, percent: int) -> tuple[int, list[int], list[int], np.ndarray | list]:
    """A set's hash, its subset keys with the subsets' sizes, and its lists."""
    size = len(values)
    if not size:
        return 0, [], [], []
    elements = mix(values ^ _SALT[0])
    total = elements.sum(dtype=np.uint64)
    name = _set_name(total, size)
    subsets, kept = [], []
    limit = light_limit(percent)
    if size <= limit:
        for out in range(size * (100 - percent) // 100 + 1):
            left = [total - elements[list(c)].sum(dtype=np.uint64) for c in combinations(range(size), out)]
            subsets += mix(np.array(left, np.uint64) + np.uint64(size - out)).astype(np.int64).tolist()
            kept += [size - out] * len(left)
    lists = []
    if size * 100 // percent > limit:
        lists = values[:_list_count(size, percent)].astype(np.int64)
    return name, subsets, kept, lists


def _described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def describe(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in text_groups(texts, GROUP_BYTES):
                sets = shingle_sets(texts[begin:end], width)
                name, subsets, kept, lists = zip(*(_describe(s, percent) for s in sets), strict=True)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(begin, end - begin),
                    "n_shingles": pa.array(map(len, sets), pa.int64()), "node": pa.array(name, pa.int64()),
                    "subsets": pa.array(subsets, pa.list_(pa.int64())), "kept": pa.array(kept, pa.list_(pa.int32())),
                    "lists": pa.array(lists, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        describe, "doc_id long, n_shingles long, node long, subsets array<bigint>, kept array<int>, lists array<bigint>"
    ).withColumn("sender", F.spark_partition_id().cast("long"))


def _light_links(described: DataFrame, percent: int) -> DataFrame:
    """Links of light sets to the smallest set that shares a subset."""
    rows = described.select("node", "n_shingles", F.explode(F.arrays_zip("subsets", "kept")).alias("s")).select(
        "node", "n_shingles", "s.*")
    smallest = rows.groupBy("subsets").agg(F.min(F.struct("n_shingles", "node")).alias("low"),
                                           F.max(F.struct("n_shingles", "node")).alias("high")).where("low <> high")
    union = F.col("n_shingles") + F.col("low.n_shingles") - F.col("kept")
    return (rows.join(smallest, "subsets").where((F.col("node") != F.col("low.node")) & (100 * F.col("kept") >= percent * union))
            .select("node", F.col("low.node").alias("other")).distinct())


def _short_hashes(lists) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lists in a row, short ones as they only tell which lists to
    keep, and the number of lists of each set."""
    keys = np.concatenate([np.zeros(0, np.int64), *lists]).view(np.uint64)
    return mix(keys) >> np.uint64(64 - EXCHANGE_BITS), np.array([len(x) for x in lists], np.int64)


def _with_partners(described: DataFrame, percent: int) -> DataFrame:
    """Different sets and their ``lists``, without lists that no other set is in.
    Sets that are left with too few lists for any partner are dropped."""
    owners = int(described.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(key, rows):
        hashes, _ = _short_hashes(rows.drop_duplicates("node")["lists"])
        values, counts = np.unique(hashes, return_counts=True)
        return messages(key[0], values, counts > 1, EXCHANGE_BITS, owners)

    def keep(key, rows, answers):
        rows = rows.drop_duplicates("node")
        hashes, sizes = _short_hashes(rows["lists"])
        if not len(hashes):
            return pd.DataFrame({"node": [], "n_shingles": [], "lists": []})
        shared = np.frombuffer(answers["marks"].iloc[0], np.uint8)[np.unique(hashes, return_inverse=True)[1]] == ord("1")
        lists = [x[s] for x, s in zip(rows["lists"], np.split(shared, np.cumsum(sizes)[:-1]), strict=True)]
        found = pd.DataFrame({"node": rows["node"], "n_shingles": rows["n_shingles"], "lists": lists})
        return found[[len(x) for x in lists] > _spare_lists(rows["n_shingles"], percent)]

    sets = described.where(F.size("lists") > 0).select("sender", "node", "n_shingles", "lists")
    answers = marks(sets.select("sender", "node", "lists").groupBy("sender").applyInPandas(send, MESSAGE))
    return sets.groupBy("sender").cogroup(answers.groupBy("sender")).applyInPandas(
        keep, "node long, n_shingles long, lists array<bigint>")


def _bundles(described: DataFrame, percent: int) -> DataFrame:
    """Heavy sets that may link, as rows of ``bundle`` and ``node``: any two
    linked sets have a bundle in common."""
    postings = staged(_with_partners(described, percent).select("node", "n_shingles", F.explode("lists").alias("key")), "postings")
    shared = (postings.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                          F.count("*").alias("length")).where("low <> high").select("key", "length"))
    # As _spare_lists.
    spare = F.floor(F.ceil(F.col("n_shingles") * percent / 100) * (100 - percent) / 100).cast("int")
    rarest = F.slice(F.sort_array("lists"), F.lit(1), F.greatest(F.size("lists") - F.col("spare"), F.lit(0)))
    kept = staged(postings.join(shared, "key").groupBy("node").agg(
        F.collect_set(F.struct("length", "key")).alias("lists"), F.first(spare).alias("spare"))
        .select("node", F.explode(rarest).alias("list")).select("node", "list.key"), "lists")
    lists = kept.groupBy("key").agg(F.min("node").alias("bundle"), F.max("node").alias("last")).where("bundle <> last")
    members = staged(kept.join(lists.drop("last"), "key").select("bundle", "node").distinct(), "members")
    lowest = members.groupBy(F.col("node").alias("bundle")).agg(F.min("bundle").alias("lower"))
    return members.join(lowest, "bundle").select(F.col("lower").alias("bundle"), "node").distinct()


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first set in its group of links."""
    sizes = np.array([len(s) for s in sets])
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)[counts[place] > 1]
    column = shared[place[counts[place] > 1]]
    common = np.zeros((len(sets), len(sets)), np.int64)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [begin, begin + 8192])
        present = np.zeros((len(sets), 8192), np.float32)
        present[owner[a:b], column[a:b] - begin] = 1
        common += (present @ present.T).astype(np.int64)
    links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(links, True)
    group = np.arange(len(sets))
    while True:
        lower = np.where(links, group, len(sets)).min(axis=1)
        if (lower == group).all():
            return group
        group = lower


def _member_sets(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """The shingles of each set, from the document ``chosen`` for it."""
    def gather(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in text_groups(texts, GROUP_BYTES):
                sets = shingle_sets(texts[begin:end], width)
                yield pa.RecordBatch.from_pydict({
                    "node": pa.array([_set_name(mix(s ^ _SALT[0]).sum(dtype=np.uint64), len(s)) for s in sets], pa.int64()),
                    "members": pa.array([s.tobytes() for s in sets], pa.binary())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi").select("text")
            .mapInArrow(gather, "node long, members binary").dropDuplicates(["node"]))


def _heavy_links(docs: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """Links of heavy sets, by exact counts.

    A bundle that fits into one block is scanned whole. The blocks of a larger
    one are first scanned together with its smallest node, which joins a group of
    near copies in one pass. Only strays, which do not link to that node, are then
    compared with every block.
    """
    bundles = staged(_bundles(described, percent), "bundles")
    chosen = staged(described.groupBy("node").agg(F.min("doc_id").alias("chosen"), F.first("n_shingles").alias("size"))
                    .join(bundles.select("node").distinct(), "node"), "chosen")

    def scan(key, rows):
        rows = rows.sort_values("node")
        found = _linked([np.frombuffer(m, np.uint64) for m in rows["members"]], percent)
        nodes = rows["node"].to_numpy()
        moved = found != np.arange(len(nodes))
        return pd.DataFrame({"bundle": key[0], "node": nodes[moved], "other": nodes[found[moved]]})

    def links(tasks):
        wanted = staged(chosen.join(tasks.select("node").distinct(), "node").select("chosen").distinct(), "chosen")
        return staged(tasks.join(_member_sets(docs, wanted, width), "node").groupBy("bundle", "block", "strays").applyInPandas(
            scan, "bundle long, node long, other long"), "links")

    rows = bundles.join(chosen.select("node", "size"), "node")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int")
    large = staged(rows.groupBy("bundle").agg(blocks.alias("blocks"), F.min("node").alias("first"), F.count("*").alias("members"))
                   .where("blocks > 1"), "large")
    placed = (rows.select("bundle", "node").join(large, "bundle", "left")  # few bundles are large
              .withColumn("block", F.pmod(F.hash("node"), F.coalesce("blocks", F.lit(1)))))
    everywhere = large.select("bundle", F.col("first").alias("node"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    tasks = placed.where("first is null or node <> first").select("bundle", "node", "block").union(everywhere)
    found = links(tasks.withColumn("strays", F.lit(-1)))

    in_large = placed.where("node <> first").select("bundle", "node", "block", "blocks", "members", F.col("first").alias("other"))
    strays = staged(in_large.join(found, ["bundle", "node", "other"], "left_anti").drop("other"), "strays")
    if not strays.isEmpty():
        # As many strays at a time as a block has sets.
        parts = staged(strays.groupBy("bundle").agg(F.ceil(F.count("*") * F.max("blocks") / F.max("members")).cast("int").alias("parts")), "strays")
        sent = strays.join(parts, "bundle").select("bundle", "node", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
            "block"), F.pmod(F.hash("node", F.lit(1)), "parts").alias("strays"))
        met = in_large.join(parts, "bundle").select("bundle", "node", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("strays"))
        found = found.union(links(sent.union(met).distinct()))
    return found.select("node", "other").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every ``node`` of ``links`` (``node``,
    ``other``), as ``low``. Every round passes labels along all links and then
    replaces each label by its own label, until nothing changes."""
    both = links.union(links.select("other", "node")).distinct()
    labels = staged(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("low").alias("near"))
        passed = labels.join(near, "node").select("node", "low", F.least("low", "near").alias("next"))
        jumped = passed.join(labels.select(F.col("node").alias("next"), F.col("low").alias("jump")), "next", "left")
        after = staged(jumped.select("node", "low", F.least("next", F.coalesce("jump", "next")).alias("next")), "labels")
        labels = after.select("node", F.col("next").alias("low"))
        if after.where("low <> next").isEmpty():
            return labels


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of linked documents of every row of ``docs`` (``doc_id``, ``text``).

    Sets hold the distinct shingles of ``width`` words, A-Z lower-cased; two
    rows link when their Jaccard similarity is at least ``percent`` per cent.
    Columns: ``doc_id``; ``n_shingles``; ``component_id``, the smallest
    ``doc_id`` reachable by links, itself included. A text without words has an
    empty set and links with nothing. Repeated rows link like other copies, an
    empty table gives no rows, and further columns are ignored.
    """
    find_package(docs.sparkSession)
    described = staged_in_place(_described(docs, width, percent), "sender", "sets")
    links = staged_alone(lambda: _light_links(described, percent).union(_heavy_links(docs, described, width, percent)), "links")
    nodes = described.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    named = nodes.join(connected(links), "node", "left").withColumn("low", F.coalesce("low", "node"))
    groups = named.groupBy("low").agg(F.min("first").alias("component_id"))
    found = named.join(groups, "low").select("node", "component_id")
    rows = described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    return rows.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, all columns, with one row of each group of links: the one with
    the smallest ``doc_id``, nulls last. Rows are told apart by a number of their
    own, so a ``doc_id`` may be null or stand for several texts."""
    # Written once, as the numbers depend on how the rows are read.
    numbered = staged(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")

    def near_copies():
        groups = staged_alone(lambda: similar_documents(numbered.select(F.col("row").alias("doc_id"), "document.text"), width, percent)
                              .select(F.col("doc_id").alias("row"), "component_id"), "groups")
        name = F.col("document.doc_id")
        first = F.min(F.struct(name.isNull().alias("unnamed"), name.alias("doc_id"), "row"))
        kept = groups.join(numbered.select("row", "document"), "row").groupBy("component_id").agg(first.alias("first"))
        return groups.select("row").join(kept.select("first.row"), "row", "left_anti")

    return numbered.join(staged_alone(near_copies, "dropped"), "row", "left_anti").select("document.*")
