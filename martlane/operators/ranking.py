"""Top-k per group and exact nearest-rank percentiles without unbounded groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    bucket_by: str | None = None, buckets: int | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them 1..k.

    ``order`` must be total (break ties explicitly) so ranks never repeat.
    With ``bucket_by``, rows are first cut to ``k`` per group and hash bucket
    of that column, then ranked across the surviving candidates, so a group
    with millions of members is never sorted in one task. The result is the
    same as ranking each group whole.
    """
    cand = df
    if bucket_by is not None:
        n = buckets or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        bucket = F.pmod(F.xxhash64(F.col(bucket_by)), F.lit(n))
        first = Window.partitionBy(*[F.col(g) for g in groups], F.col("_bucket")).orderBy(*order)
        cand = (df.withColumn("_bucket", bucket)
                .withColumn("_pre", F.row_number().over(first))
                .where(F.col("_pre") <= k).drop("_bucket", "_pre"))
    final = Window.partitionBy(*[F.col(g) for g in groups]).orderBy(*order)
    return (cand.withColumn("rank", F.row_number().over(final).cast("int"))
            .where(F.col("rank") <= k))


def value_histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Row count per group and distinct value (nulls dropped), as ``_count``.

    Nulls are dropped by their count and not by a filter on the value, which
    Spark would apply to the rows and so compute a derived value twice for each.

    Values held to a fixed precision (lead times in hundredths of an hour)
    have few distinct values, so this pre-aggregation shrinks any group to a
    bounded histogram before anything is sorted.
    """
    return df.groupBy(*groups, value).agg(F.count(value).alias("_count")).where(F.col("_count") > 0)


def nearest_rank_percentiles(df: DataFrame, groups: Sequence[str], value: str,
                             percentiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per group.

    The percentile p of n sorted values is the value at position ceil(p*n),
    counting from 1. Computed from the per-value histogram: a running count
    over the distinct values of a group finds the first value whose running
    count reaches that position. Output: the group columns, ``n`` and one
    column per entry of ``percentiles``.
    """
    return percentiles_of_histogram(value_histogram(df, groups, value), groups, value, percentiles)


def percentiles_of_histogram(hist: DataFrame, groups: Sequence[str], value: str, percentiles: dict[str, float],
                             others: Sequence[Column] = ()) -> DataFrame:
    """:func:`nearest_rank_percentiles` of counted values, where ``_count`` is the
    number of rows with a value; a value may have several such counts. ``others``
    are further aggregates over the same rows."""
    w_cum = (Window.partitionBy(*[F.col(g) for g in groups]).orderBy(F.col(value))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy(*[F.col(g) for g in groups])
    cum = (hist.withColumn("_cum", F.sum("_count").over(w_cum))
           .withColumn("_n", F.sum("_count").over(w_all)))
    aggs = [F.first("_n").alias("n")]
    for name, p in percentiles.items():
        # Exact decimal product, so ceil never lands one past an integer.
        position = F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(str(p)).cast("decimal(12,9)"))
        aggs.append(F.min(F.when(F.col("_cum") >= position, F.col(value))).alias(name))
    return cum.groupBy(*groups).agg(*aggs, *others)
