"""Mixing sources to target weights.

Each source's words, in document order, are packed into blocks of a fixed
number of words. The mix consists of output shards with a fixed number of
slots. Every slot draws its source by weight, which makes a shard's source
counts a multinomial draw. A source's slots are numbered through all shards,
and a pseudorandom permutation of its block indexes says which block each slot
takes: no block comes a second time before all have come once. Sources that the
draws left short of their target fill a closing shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.staging import staged

BLOCK_WORDS = 256
SHARD_SLOTS = 1024
# Equal shares of the draw that are dealt to the sources by weight.
TICKETS = 1 << 16
WEIGHTS = (5.0, 2.0, 1.0)
# Size of the mix, and the most that one source may give, by input size.
TOTAL_SHARE = 1.5
MOST_PASSES = 2
_ROUNDS = 24
_WORD = r"[^\x20\x09-\x0D]+"


def _before(column: str, window) -> Column:
    """The sum of ``column`` over the earlier rows of ``window``."""
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def permuted(index: Column, size: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0..size-1, different for every ``key``.

    Each round pairs every index with a partner and swaps the two or not, by a
    hash of the pair, so the result is a permutation for any size.
    """
    def swap(at, number):
        partner = F.pmod(F.pmod(F.xxhash64(key, number), size) - at, size)
        chosen = F.xxhash64(F.greatest(at, partner), key, number) % 2 == 0
        return F.when(chosen, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Target words of every source in ``sizes`` (``source``, ``size``).

    Sources in code-point order, null last, take the ``weights`` in turn. They
    share ``TOTAL_SHARE`` of all words by weight; what would exceed
    ``MOST_PASSES`` times a source's size goes to the others by weight.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", order)
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights))))
    limit = MOST_PASSES * F.col("source_size")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("full_at", "source_no")
    level = (TOTAL_SHARE * F.sum("source_size").over(everything)
             - MOST_PASSES * _before("source_size", earlier)) / (
        F.sum("weight").over(everything) - _before("weight", earlier))
    # Sources fill up in order of full_at; the first that does not sets the level for the rest.
    return (sources.withColumn("full_at", limit / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_no", "source_size",
                    F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _place_documents(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document's first word in its source, counted over all documents."""
    known = sources.withColumnRenamed("source", "of")
    parts = staged(rows.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                   .repartitionByRange("source_no", "doc_id", "row").withColumn("part", F.spark_partition_id()), "mix")
    bases = parts.groupBy("source_no", "part").agg(F.sum("size").alias("words")).select(
        "source_no", "part", _before("words", Window.partitionBy("source_no").orderBy("part")).alias("base"))
    inside = Window.partitionBy("source_no", "part").orderBy("doc_id", "row")
    return (parts.withColumn("inside", _before("size", inside)).join(bases, ["source_no", "part"])
            .withColumn("first", F.col("base") + F.col("inside")).drop("inside", "base", "part"))


def draw_blocks(sources: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as rows of ``shard``, ``source_no``, ``block`` and ``turn``."""
    spark = sources.sparkSession
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    quotas = sources.where("source_size > 0").withColumn("blocks", blocks).withColumn(
        "quota", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
    slots = quotas.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]
    share = TICKETS / F.lit(max(1, slots))
    first = _before("quota", Window.orderBy("source_no"))
    tickets = (quotas.withColumn("low", F.ceil(first * share)).withColumn("high", F.ceil(
        (first + F.col("quota")) * share) - 1).where("high >= low")
        .select("source_no", F.explode(F.sequence("low", "high")).alias("ticket")))
    drawn = (spark.range(slots).select(F.floor(F.col("id") / SHARD_SLOTS).alias("shard"),
                                       F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(TICKETS)).alias("ticket"))
             .join(tickets, "ticket").groupBy("shard", "source_no").count())
    by_shard = drawn.withColumn("from", _before("count", Window.partitionBy("source_no").orderBy("shard")))
    totals = drawn.groupBy("source_no").agg(F.sum("count").alias("from"))
    closing = (quotas.select("source_no", "quota").join(totals, "source_no", "left")
               .select(F.lit(-(-slots // SHARD_SLOTS)).cast("long").alias("shard"), "source_no",
                       F.coalesce("from", F.lit(0)).alias("from"), F.col("quota").alias("count")))
    numbered = (by_shard.unionByName(closing).join(quotas.select("source_no", "blocks", "quota"), "source_no")
                .withColumn("to", F.least(F.col("from") + F.col("count"), F.col("quota"))).where("`to` > `from`")
                # Few rows stand for many slots, so they are dealt to all tasks before each becomes its slots.
                .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "source_no")
                .select("shard", "source_no", "blocks", F.explode(F.sequence("from", F.col("to") - 1)).alias("number")))
    return numbered.select("shard", "source_no", F.floor(F.col("number") / F.col("blocks")).alias("turn"), permuted(
        F.col("number") % F.col("blocks"), F.col("blocks"), F.xxhash64("source_no", F.lit(seed))).alias("block"))


def _taken_parts(placed: DataFrame, drawn: DataFrame) -> DataFrame:
    """For each document and block, the words they share and how often the mix
    takes the block."""
    times = drawn.groupBy("source_no", "block").agg(F.count("*").alias("times"))
    last = F.col("first") + F.col("size") - 1
    begin = F.greatest(F.col("first"), F.col("block") * BLOCK_WORDS)
    end = F.least(last + 1, (F.col("block") + 1) * BLOCK_WORDS)
    return (placed.where("size > 0").select("row", "source_no", "first", "size", F.explode(F.sequence(
        F.floor(F.col("first") / BLOCK_WORDS), F.floor(last / BLOCK_WORDS))).alias("block"))
        .withColumns({"skip": begin - F.col("first"), "words": end - begin})
        .join(times, ["source_no", "block"]).select("row", "skip", "words", "times"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.select("row", F.col("doc_id").cast("long").alias("doc_id"), "source",
                       F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("long").alias("size"))


def mix_counts(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Columns: ``doc_id``;
    ``size``, its words; ``source_size`` and ``target`` of its source;
    ``taken``, repeats counted, at most ``MOST_PASSES`` times the size. A null
    or empty text has no words, null sources are one source, repeated rows are
    documents of their own, and an empty table gives no rows. The same rows and
    seed give the same mix.
    """
    rows = staged(_measured(docs.select("doc_id", "text", "source", F.monotonically_increasing_id().alias("row"))),
                  "mix-sizes")
    sources = staged(source_targets(rows, weights), "mix-sources")
    placed = staged(_place_documents(rows, sources), "mix-places")
    taken = _taken_parts(placed, draw_blocks(sources, seed)).groupBy("row").agg(
        F.sum(F.col("words") * F.col("times")).alias("taken"))
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    In each turn, the mix takes some of a document's blocks. Every unbroken range
    of them is a row of its own, so words that were apart never become neighbours.
    Where a turn takes all words, the text is unchanged. ``n_chars``, if present,
    is set to the new length. Texts without words are never taken, null sources are
    one source, repeated rows are documents of their own, and an empty table stays
    empty.
    """
    kept = staged(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")),
                  "mix-texts")
    rows = _measured(kept.select("row", "document.doc_id", "document.text", "document.source"))
    sources = staged(source_targets(rows, weights), "mix-sources")
    placed = _place_documents(rows, sources)
    in_turn = Window.partitionBy("row", "turn").orderBy("skip")
    # Within an unbroken range, words skipped and words taken grow alike.
    ranges = (_taken_parts(placed, draw_blocks(sources, seed))
              .withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
              .withColumn("gap", F.col("skip") - _before("words", in_turn))
              .groupBy("row", "turn", "gap").agg(F.min("skip").cast("int").alias("skip"), F.sum("words").cast("int").alias("taken")))
    words = F.regexp_extract_all("document.text", F.lit(_WORD), F.lit(0))
    part = F.array_join(F.slice("all_words", F.col("skip") + 1, F.col("taken")), " ")
    text = F.when(F.size("all_words") == F.col("taken"), F.col("document.text")).otherwise(part)
    mixed = kept.join(ranges, "row").withColumn("all_words", words).withColumn("mixed_text", text)
    changed = {"text": F.col("mixed_text"), "n_chars": F.length("mixed_text").cast("long")}
    return mixed.select(*(changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))
