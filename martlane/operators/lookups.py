"""Lookups against small reference tables.

A reference table is broadcast only after its row count has been checked
against a bound; above the bound the join is left to Spark's shuffle join
(and adaptive execution), so an unexpectedly large lookup never lands whole
in every executor's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.text import contains_ignoring_case, fold

# Largest lookup, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows.

    Counting a reference table is a cheap scan; callers use this only on
    tables whose size does not grow with the feeds.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def first_match_table(lookup: DataFrame, key: str, value: str, key_out: str,
                      value_out: str) -> DataFrame:
    """One row per folded key of ``lookup`` with the smallest value.

    Repeated keys (also in other case or with trailing spaces) collapse to one
    row, so joining to it never multiplies rows. Null keys are dropped.
    """
    return (lookup.where(F.col(key).isNotNull())
            .groupBy(fold(F.col(key)).alias(key_out))
            .agg(F.min(value).alias(value_out)))


def update_from_lookup(df: DataFrame, df_key, table: DataFrame, table_key: str,
                       value: str, target: str) -> DataFrame:
    """Set ``target`` from ``table`` where ``df_key`` matches ``table_key``.

    ``table`` has one row per key (see :func:`first_match_table`). Rows
    without a match get null; the row count never changes.
    """
    joined = df.join(checked_broadcast(table), df_key == F.col(table_key), "left")
    return joined.withColumn(target, F.col(value)).drop(table_key, value)


def names_contained(texts: DataFrame, text: str, names: DataFrame, name: str) -> DataFrame:
    """For each distinct ``text`` value, the smallest ``name`` it contains.

    Containment ignores letter case and matches literally; null and empty
    names are skipped and repeated names count once. Output columns: the text
    column, ``match`` (smallest contained name or null) and ``matches`` (number
    of distinct contained names). Only distinct texts meet the names, so the
    non-equi join works on a small set, whatever the size of the feeds.
    """
    candidates = (names.where(F.col(name).isNotNull() & (F.length(F.col(name)) > 0))
                  .select(F.col(name).alias("_name")).distinct())
    distinct_texts = texts.select(text).distinct()
    pairs = distinct_texts.join(checked_broadcast(candidates),
                                contains_ignoring_case(F.col(text), F.col("_name")), "left")
    return pairs.groupBy(text).agg(F.min("_name").alias("match"),
                                   F.count_distinct("_name").alias("matches"))
