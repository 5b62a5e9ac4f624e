"""Row numbering and key checks for the keyed marts.

Numbering 1..N without a single-partition window: rows are range-partitioned
and sorted by a deterministic order, every partition counts its rows, and a
running sum of those counts (one row per partition, so its size is bounded by
the partition count) gives each partition its offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlane.sources.tables import Scratch, stage

# Rows that one task sorts at most, unless a group of rows with the same first hash bits is larger.
TASK_ROWS = 500_000
# First bits of the row hash by which rows are counted before they are moved.
HASH_BITS = 8
# Input that one task reads at most while rows are numbered in place, unless a row group is larger.
SPLIT_BYTES = "16m"


def content_order(df: DataFrame, leading: list[Column] | None = None) -> list[Column | str]:
    """A sort order that does not depend on how the data is split.

    Leading expressions (such as a feed rank) first, then two independent
    hashes of the whole row (64 and 32 bits), then the row's own columns by
    name, which are compared only when both hashes tie. Rows that still tie
    are identical, so whichever of them gets which number, the numbered
    table is the same.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return list(leading or []) + [F.xxhash64(*cols), F.hash(*cols)] + list(df.columns)


def number_rows(df: DataFrame, order: list[Column | str], name: str, scratch: Scratch,
                start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering the rows ``start, start+1, ...`` in ``order``.

    The rows are range-partitioned on the computed parts of ``order`` (feed
    rank and row hashes: a few fixed-width values, so the key sample the
    partitioner gathers stays small however wide the rows are) plus a
    tie-breaker, and each partition is then sorted by the full order. Rows
    equal on every computed part are identical apart from a 96-bit hash
    collision, so the partition bounds never split rows the full order
    would tell apart. Identical rows are told apart by their position in the
    input, so even a table that is one third copies of one row spreads over
    all partitions. The sorted rows are staged once; counting and numbering
    both read the staged files, so the partition bounds cannot change in
    between.
    """
    spark = df.sparkSession
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    derived = [(c, f"_ord{i}") for i, c in enumerate(order) if not isinstance(c, str)]
    keys = [c if isinstance(c, str) else f"_ord{i}" for i, c in enumerate(order)] + ["_tie"]
    keyed = df.select("*", *[c.alias(k) for c, k in derived],
                      F.monotonically_increasing_id().alias("_tie"))
    range_cols = [F.col(k) for _, k in derived] + [F.col("_tie")]
    sort_cols = [F.col(f"`{k}`") for k in keys]
    ranged = (keyed.repartitionByRange(n_parts, *range_cols)
              .sortWithinPartitions(*sort_cols)
              .drop(*[k for _, k in derived], "_tie")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    staged = stage(ranged, scratch, "numbering")
    counts = staged.groupBy("_part").agg(F.min("_pos").alias("_first"),
                                         F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    number = (F.col("_pos") - F.col("_first") + F.col("_before") + start_col).cast("long")
    out = (staged.join(F.broadcast(offsets.select("_part", "_first", "_before")), "_part")
           .withColumn(name, number))
    return out.drop("_part", "_pos", "_first", "_before")


def number_by_content(df: DataFrame, columns: list[str], leading: list[Column], name: str, scratch: Scratch,
                      start: int | Column = 1, derived: dict[str, Column] | None = None) -> DataFrame:
    """Number the rows as :func:`number_rows` does in the :func:`content_order`
    of ``columns``, but move them only once and stage none of them.

    A first pass counts the rows per value of ``leading`` and first bits of the
    row hash. These counts tell which task every row belongs to and which number
    that task starts with. Where one such group is too large for a task, as with
    very many copies of one row, :func:`number_rows` splits it. ``df`` is read
    twice and must have the same rows each time. Columns in ``derived`` follow from
    the others by these expressions, so they are made again rather than moved.
    """
    row_hash = F.xxhash64(*(F.col(f"`{c}`") for c in columns))
    groups = {f"_lead{i}": c for i, c in enumerate(leading)} | {"_bits": F.shiftright(row_hash, 64 - HASH_BITS)}
    sizes = stage(df.groupBy(*(c.alias(g) for g, c in groups.items())).agg(F.count(F.lit(1)).alias("_rows")), scratch, "groups")
    total, largest = sizes.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.coalesce(F.max("_rows"), F.lit(0))).first()
    if largest > TASK_ROWS:
        return number_rows(df, content_order(df.select(*columns), leading), name, scratch, start)

    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_ROWS))
    before = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    task_of = (sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
               .withColumn("_task", F.expr(f"_before div {max(1, -(-total // tasks))}").cast("int"))
               .withColumn("_first", F.min("_before").over(Window.partitionBy("_task")))
               .select(*(F.col(g).alias(f"{g}_of") for g in groups), "_task", "_first"))
    same = [F.col(g).eqNullSafe(F.col(f"{g}_of")) for g in groups]
    needed = [c for c in df.columns if c not in (derived or {})]
    moved = (df.withColumns(groups).join(F.broadcast(task_of), same).select(*needed, "_task", "_first")
             .repartitionById(tasks, "_task").withColumns(derived or {}))
    # The hashes are computed again here, as they would be a good part of what is moved.
    order = content_order(df.select(*columns), leading)
    keys = {f"_ord{i}": c for i, c in enumerate(order) if not isinstance(c, str)}
    in_order = moved.withColumns(keys).sortWithinPartitions(*keys, *(F.col(f"`{c}`") for c in columns))
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    return (in_order.withColumn(name, (F.col("_first") + position + start_col).cast("long"))
            .drop("_task", "_first", *keys))


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Inside, files are split among tasks by their sizes alone. Otherwise the
    split also depends on the executors present, which may change between jobs."""
    fixed = {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES, "spark.sql.files.minPartitionNum": "1"}
    before = {key: spark.conf.get(key, None) for key in fixed}
    try:
        for key, value in fixed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def number_in_place(parts: list[DataFrame], name: str, scratch: Scratch, start: int | Column = 1) -> DataFrame:
    """The rows of all ``parts`` with column ``name`` numbering them ``start,
    start+1, ...``, one part after the other, without moving or staging any.

    A first pass counts the rows of every task. The result must be written inside
    the same :func:`fixed_splits`, and ``parts`` must read files without a shuffle,
    so that the tasks have the same rows again. A task without a count gives null.
    """
    placed = reduce(DataFrame.unionByName, parts).withColumn("_place", F.monotonically_increasing_id())
    task, position = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    counts = stage(placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows")), scratch, "counts")
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    return (placed.join(F.broadcast(offsets), task == F.col("_task"), "left")
            .withColumn(name, (F.col("_before") + position + start_col).cast("long")).drop("_place", "_task", "_before"))


def row_fingerprint(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes, ``_print0`` and ``_print1``, that are the same for rows
    equal in ``columns``, nulls included, and together tell all others apart.

    The hash functions skip nulls, so where they stand is hashed as well.
    """
    values = [F.col(f"`{c}`") for c in columns]
    nulls = F.array(*(value.isNull() for value in values))
    return [F.xxhash64(nulls, *values).alias("_print0"), F.xxhash64(*reversed(values), nulls).alias("_print1")]


def key_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values that are null or occur more than once, with their row counts."""
    any_null = None
    for c in cols:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | any_null)


class KeyViolation(ValueError):
    """A key that must be unique and non-null is not."""


def require_unique_key(df: DataFrame, cols: list[str], what: str) -> None:
    """Fail unless ``cols`` form a unique, non-null key of ``df``."""
    bad = key_violations(df, cols).limit(5).collect()
    if bad:
        raise KeyViolation(f"{what}: key {cols} violated by {[r.asDict() for r in bad]}")


def require_numbered_key(df: DataFrame, number: str, key: str, expected: Column, what: str, start: int = 1) -> int:
    """Fail unless the rows have every ``number`` from ``start`` on once and ``key``
    is made from it. Returns the number of rows.

    ``expected`` is the key that the number gives, different for every number.
    Numbers are ticked off in bitmaps, of which each task sends a few kilobytes
    for every 32,768 numbers, so no keys are shuffled and ``df`` is read once.
    """
    ticked = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(number))))
    buckets = (df.groupBy(F.bitmap_bucket_number(F.col(number)).alias("bucket"))
               .agg(ticked.alias("numbers"), F.count(F.lit(1)).alias("rows"), F.min(number).alias("lowest"), F.max(number).alias("highest"),
                    F.count_if(~F.col(key).eqNullSafe(expected)).alias("wrong_keys")))
    wrong = (F.col("numbers") != F.col("rows")) | (F.col("wrong_keys") > 0)
    rows, lowest, highest, bad, example = buckets.agg(
        F.coalesce(F.sum("rows"), F.lit(0)), F.min("lowest"), F.max("highest"), F.count_if(wrong),
        F.first(F.when(wrong, F.struct("bucket", "numbers", "rows", "wrong_keys")), ignorenulls=True)).first()
    if bad:
        raise KeyViolation(f"{what}: {number} or {key} violated in {bad} buckets, such as {example.asDict()}")
    if rows and (lowest, highest) != (start, start + rows - 1):
        raise KeyViolation(f"{what}: {rows} rows numbered from {start} have numbers {lowest} to {highest}")
    return rows
