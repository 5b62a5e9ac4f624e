"""Document fingerprints that recover what changed between two versions.

A text is a set of paragraph digests; long paragraphs are taken in pieces. The
fingerprint is an invertible Bloom lookup sketch of that set: every digest is
added to one cell in each of three tables, and a cell holds a count, the XOR of
its digests and the XOR of their checks. Subtracting the cells of two versions
cancels all shared digests. A cell left with one digest reveals it; taking it
out of its other cells may free more, and so on. If cells remain that free
nothing, the comparison is repeated with larger tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.staging import staged, staged_in_place

# Code points of a paragraph's pieces, which end with a word where possible.
PIECE = 64
TABLES = 3
# Cells of each table in the fingerprint. A retry has this many times as many,
# and no fewer than twice the digests of both versions.
CELLS = 8
RETRY_FACTOR = 4
# Times that each table is searched for cells with one digest.
PASSES = 3
_PIECES = rf"[^\n]{{1,{PIECE - 1}}}(?:\s|$)|[^\n]{{1,{PIECE}}}"


def digests(text: Column) -> Column:
    """The distinct 32-bit digests of a text's paragraphs, in pieces."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0)), lambda p: F.hash(p)))


def _check(digest: Column) -> Column:
    return F.hash(digest, F.lit("check"))


def _cell(digest: Column, table: int) -> Column:
    return F.pmod(F.hash(digest, F.lit(table), "size"), "size") + F.col("size") * table


def _combined(rows: DataFrame, *keys: str) -> DataFrame:
    """Cells with the same keys added up, empty ones left out."""
    cells = rows.groupBy(*keys).agg(F.sum("count").cast("int").alias("count"), F.bit_xor("digest").alias("digest"),
                                    F.bit_xor("check").alias("check"))
    return cells.where("count <> 0 or digest <> 0 or check <> 0")


def sketch(rows: DataFrame, *keys: str) -> DataFrame:
    """Cells per ``keys`` from rows with a ``digest``, its signed ``count`` and
    the ``size`` of each table."""
    cells = F.array(*(_cell(F.col("digest"), t) for t in range(TABLES)))
    placed = rows.select(*keys, "size", "count", "digest", _check(F.col("digest")).alias("check"), F.explode(cells).alias("cell"))
    return _combined(placed, *keys, "size", "cell")


def peel(cells: DataFrame, *keys: str) -> DataFrame:
    """Recover the differing digests from subtracted ``cells``.

    Returns per ``keys`` the number of ``differing`` digests and of cells
    ``left``, which is 0 if all were recovered. Each step takes single digests
    from one table, where each digest has one cell only, and counts them in a
    cell of their own.
    """
    fields = ("cell", "count", "digest", "check")
    entry = lambda *values: F.struct(*(v.cast("int").alias(f) for v, f in zip(values, fields, strict=True)))
    digest, count, check = F.col("digest"), F.col("count"), F.col("check")
    rows = cells
    for step in range(PASSES * TABLES):
        table = step % TABLES
        single = ((F.abs("count") == 1) & (check == _check(digest)) & (F.col("cell") >= F.col("size") * table)
                  & (F.col("cell") < F.col("size") * (table + 1)))
        rest = [entry(_cell(digest, t), -count, digest, check) for t in range(TABLES) if t != table]
        recovered = entry(F.lit(-1), F.lit(1), F.lit(0), F.lit(0))
        kept = F.array(entry(*(F.col(f) for f in fields)))
        rows = _combined(rows.select(*keys, "size", F.explode(F.when(single, F.array(recovered, *rest)).otherwise(kept)).alias("e"))
                         .select(*keys, "size", "e.*"), *keys, "size", "cell")
    return rows.groupBy(*keys).agg(F.coalesce(F.sum(F.when(F.col("cell") < 0, F.col("count"))), F.lit(0)).alias("differing"),
                                   F.count_if(F.col("cell") >= 0).alias("left"))


def _previous(rows: DataFrame) -> DataFrame:
    """For every text its predecessor by ``doc_id``: ``key``, ``before`` (the
    predecessor's key) and ``before_chars``. The last text precedes the first."""
    order = ("doc_id", "key")
    parts = staged(rows.select("doc_id", "key", F.length("text").alias("chars")).distinct()
                   .repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "order")
    entry = F.struct("doc_id", "key", "chars")
    lasts = parts.groupBy("part").agg(F.max(entry).alias("last"))
    by_part = Window.orderBy("part")  # one row per partition
    ends = lasts.select("part", F.coalesce(F.lag("last").over(by_part), F.last("last").over(
        by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("end"))
    near = F.lag(entry).over(Window.partitionBy("part").orderBy(*order))
    return (parts.withColumn("near", near).join(ends, "part").withColumn("near", F.coalesce("near", "end"))
            .select("key", F.col("near.key").alias("before"), F.col("near.chars").alias("before_chars")))


def _versions(docs: DataFrame) -> DataFrame:
    """Digests of each text, of its edited text and of the next document."""
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("key", F.xxhash64("doc_id", "text")))
    following = (rows.join(_previous(rows), "key").groupBy("before").agg(F.first(F.struct(
        F.col("doc_id").alias("next_id"), F.substring("text", F.lit(1), F.floor(F.col("before_chars") / 4).cast("int")).alias("head"),
        digests(F.col("text")).alias("next"))).alias("n")))
    length = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), length - F.floor(length / 4).cast("int")), "n.head")
    joined = rows.join(following, F.col("key") == F.col("before")).withColumn("edited_text", edited)
    return staged_in_place(joined.select(
        "key", "doc_id", "n.next_id", length.cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"), digests(F.col("edited_text")).alias("edited"), "n.next"), "key", "versions")


def _differences(versions: DataFrame) -> DataFrame:
    """The number of differing digests per ``key`` and ``pair``."""
    texts = versions.dropDuplicates(["key"])
    pair = lambda name: F.struct(F.lit(name).alias("pair"), F.col("own").alias("a"), F.col(name).alias("b"))
    waiting = texts.select("key", F.explode(F.array(pair("edited"), pair("next"))).alias("p")).select(
        "key", "p.*", F.lit(CELLS).alias("size"))
    solved = []
    while True:
        sides = F.array(F.struct(F.lit(1).alias("count"), F.col("a").alias("side")),
                        F.struct(F.lit(-1).alias("count"), F.col("b").alias("side")))
        rows = (waiting.select("key", "pair", "size", F.explode(sides).alias("s"))
                .select("key", "pair", "size", "s.count", F.explode("s.side").alias("digest")))
        result = staged_in_place(peel(sketch(rows, "key", "pair"), "key", "pair"), "key", "differences")
        solved.append(result.where("left = 0").select("key", "pair", "differing"))
        failed = result.where("left > 0").select("key", "pair")
        if failed.isEmpty():
            break
        larger = F.greatest(F.col("size") * RETRY_FACTOR, 2 * (F.size("a") + F.size("b")))
        waiting = waiting.join(failed, ["key", "pair"], "left_semi").withColumn("size", larger)
    found = solved[0]
    for more in solved[1:]:
        found = found.union(more)
    return found


def _written(versions: DataFrame) -> DataFrame:
    """Both fingerprints of every text as strings of their cells."""
    sides = F.array(*(F.struct(F.lit(name).alias("version"), F.col(name).alias("side")) for name in ("own", "edited")))
    rows = (versions.dropDuplicates(["key"]).select("key", F.explode(sides).alias("s"))
            .select("key", "s.version", F.lit(CELLS).alias("size"), F.lit(1).alias("count"), F.explode("s.side").alias("digest")))
    text = F.format_string("%d:%d:%08x%08x", "cell", "count", "digest", "check")
    cells = lambda name: F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.when(
        F.col("version") == name, F.struct("cell", text.alias("text"))))), lambda c: c["text"]))
    return sketch(rows, "key", "version").groupBy("key").agg(
        cells("own").alias("fingerprint"), cells("edited").alias("edited_fingerprint"))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (``doc_id``, ``text``) and an edited
    version of it, whose last quarter is the next document's beginning.

    Columns: ``doc_id``; ``n_chars`` in code points; ``edited_sha256``;
    ``fingerprint`` and ``edited_fingerprint``; ``near_edited`` and
    ``near_next``, the shared part of all digests of the text and its edited
    version or the next document, from 0 to 1; ``next_id``. Null texts count as
    empty, and two empty texts are wholly alike. Rows that repeat ``doc_id`` and
    text have one place in the order and equal results. An empty table gives no
    rows; further columns are ignored.
    """
    versions = _versions(docs)
    differences = staged(_differences(versions).groupBy("key").pivot("pair", ["edited", "next"]).agg(
        F.first("differing")).select("key", F.col("edited").alias("from_edited"), F.col("next").alias("from_next")), "near")

    def likeness(name: str) -> Column:
        total = F.size("own") + F.size(name)
        differing = F.coalesce(f"from_{name}", F.lit(0))
        return F.when(total == 0, F.lit(1.0)).otherwise((total - differing) / (total + differing))

    return (versions.join(differences, "key", "left").join(_written(versions), "key", "left").select(
        "doc_id", "n_chars", "edited_sha256", F.coalesce("fingerprint", F.lit("")).alias("fingerprint"),
        F.coalesce("edited_fingerprint", F.lit("")).alias("edited_fingerprint"),
        likeness("edited").alias("near_edited"), likeness("next").alias("near_next"), "next_id"))
