"""A Merkle manifest of a dataset: one digest that stands for every row.

Each row is a leaf. Within a partition (a language), leaves in order of their
id are hashed in runs of ``FANOUT`` until one node is left, and the nodes of the
partitions are hashed in the same way to the root.

A run is one row: conditional aggregates spread its nodes into slot columns.
Hashing all slots gives the parent, and leaving out a node's own slot gives its
siblings. These are handed down from the root, so that every row can prove that
it belongs to the manifest, and a changed row is found without the others.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.staging import staged
from martlane.operators.keys import number_rows
from martlane.sources.tables import Scratch

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SLOTS = [f"slot{i}" for i in range(FANOUT)]


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(changed: dict[str, Column] | None = None) -> Column:
    """The digest of a row. Every field is preceded by its length in bytes, so
    that no two rows are written alike; null is a dash."""
    parts = []
    for name in FIELDS:
        text = (changed or {}).get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return digest(*parts)


def _hash_runs(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash ``nodes`` (``tree``, ``place``, ``left``, ``digest``) upwards, where
    ``left`` counts the nodes of the tree's level. Returns the runs of every
    level and each tree's last node, with its ``level``."""
    levels, tops = [], []
    most = nodes.agg(F.max("left")).first()[0] or 0
    while most:
        tops.append(nodes.where("left = 1").select("tree", "digest", F.lit(len(levels)).alias("level")))
        if most == 1:
            break
        slots = [F.max(F.when(F.col("place") % FANOUT == i, F.col("digest"))).alias(name) for i, name in enumerate(_SLOTS)]
        runs = nodes.where("left > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.ceil(F.max("left") / FANOUT).alias("left"), *slots)
        nodes = staged(runs.withColumn("digest", F.sha2(F.concat_ws("", *_SLOTS), 256)), "merkle-runs")
        levels.append(nodes)
        most = -(-most // FANOUT)
    top = tops[0] if tops else nodes.select("tree", "digest", F.lit(0).alias("level"))
    for more in tops[1:]:
        top = top.union(more)
    return levels, staged(top, "merkle-tops")


def _beside(slot: Column) -> Column:
    """The siblings of a run's node: those before and those after its slot."""
    return F.struct(F.concat_ws("", *(F.when(slot > i, F.col(name)) for i, name in enumerate(_SLOTS))).alias("before"),
                    F.concat_ws("", *(F.when(slot < i, F.col(name)) for i, name in enumerate(_SLOTS))).alias("after"))


def _hand_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """For every run of leaves and every tree of one leaf, the siblings of the
    nodes above it, from the bottom up, as ``path``. ``tops`` has the path of
    each tree's last node, with further columns that are handed down."""
    shared = [c for c in tops.columns if c not in ("tree", "level", "path")]
    above = None
    for level in range(len(levels), 0, -1):
        ends = tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("place"), "path", *shared)
        above = ends if above is None else ends.union(above)
        runs = levels[level - 1].select("tree", "place", *_SLOTS).join(above, ["tree", "place"])
        if level == 1:
            return runs
        nodes = F.array(*(F.struct(F.lit(i).alias("slot"), _beside(F.lit(i)).alias("beside"), F.col(name).isNotNull().alias("used"))
                          for i, name in enumerate(_SLOTS)))
        above = runs.select("tree", "place", "path", *shared, F.inline(nodes)).where("used").select(
            "tree", (F.col("place") * FANOUT + F.col("slot")).alias("place"),
            F.concat(F.array("beside"), F.col("path")).alias("path"), *shared)
    return None


def _placed_leaves(docs: DataFrame, claimed: Column) -> tuple[DataFrame, DataFrame]:
    """Leaves with their tree and place in it, and the trees in order."""
    leaves = staged(docs.select("lang", F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("digest"),
                                claimed.alias("claimed")), "merkle-leaves")
    scratch = Scratch(docs.sparkSession, "merkle")
    try:
        order = [F.col("lang"), F.col("doc_id"), F.col("digest"), F.col("claimed")]
        numbered = staged(number_rows(leaves, order, "number", scratch), "merkle-order")
    finally:
        scratch.cleanup()
    trees = staged(numbered.groupBy(F.col("lang").alias("of")).agg(F.min("number").alias("first"), F.count("*").alias("left"))
                   .withColumn("tree", F.row_number().over(Window.orderBy("of")).cast("long") - 1), "merkle-trees")  # one row per lang
    placed = numbered.join(trees, F.col("lang").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "left", "digest", "doc_id", "claimed")
    return placed, trees


def merkle_manifest(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """The manifest of ``docs`` (``FIELDS``) with the proof of every row.

    ``claimed`` is the digest that a row is said to have now, its own by default
    and where it is null. Columns: ``doc_id``; ``leaf``, the row's digest;
    ``subroot`` of its ``lang``; ``root``; ``proof_sha256`` of all siblings from the
    leaf to the root; ``folded_root``, which the claimed digest and the siblings
    give; ``verified``, whether that is the root.

    Nulls are values of their own: a null ``lang`` is the first partition, null
    ids come first. Repeated rows are leaves of their own. A single row is the
    root and has no siblings. An empty table gives no rows, and further columns
    are ignored.
    """
    leaves, trees = _placed_leaves(docs, F.lit(None).cast("string") if claimed is None else claimed)
    levels, subroots = _hash_runs(leaves.select("tree", "place", "left", "digest"))
    upper, root = _hash_runs(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"),
                                             F.lit(trees.count()).alias("left"), "digest"))
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    ends = root.select("tree", "level", F.col("digest").alias("root"), no_path.alias("path"))
    named = subroots.withColumnRenamed("digest", "subroot")
    if upper:
        runs = _hand_down(upper, ends).withColumnsRenamed({"tree": "_all", "place": "run"})
        tops = named.join(runs, F.floor(F.col("tree") / FANOUT) == F.col("run")).select(
            "tree", "level", "subroot", "root",
            F.concat(F.array(_beside(F.col("tree") % FANOUT)), F.col("path")).alias("path"))
    else:
        tops = named.join(ends.select("root", "path", F.col("tree").alias("_all")), F.col("tree") == F.col("_all")).drop("_all")
    tops = staged(tops.select("tree", "level", "subroot", "root", "path"), "merkle-tops")

    proven = leaves.where("left = 1").join(tops, "tree").select("doc_id", "digest", "claimed", "subroot", "root", "path")
    if levels:
        runs = _hand_down(levels, tops).withColumnRenamed("place", "run")
        below = leaves.where("left > 1").withColumn("run", F.floor(F.col("place") / FANOUT)).join(runs, ["tree", "run"])
        proven = proven.union(below.select("doc_id", "digest", "claimed", "subroot", "root", F.concat(
            F.array(_beside(F.col("place") % FANOUT)), F.col("path"))))
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    folded = F.aggregate("path", F.coalesce("claimed", "digest"), lambda node, run: digest(run["before"], node, run["after"]))
    return (proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def lower_cased_leaf(every: int = 3) -> Column:
    """The digest of a row whose text was lower-cased, for one id in ``every``;
    null for the others. A standard change to test a manifest with."""
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % every == 0
    return F.when(chosen, leaf_digest({"text": F.translate("text", ascii_uppercase, ascii_lowercase)}))
