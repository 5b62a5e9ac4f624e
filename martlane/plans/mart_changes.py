"""Which sales lines differ between two versions of the sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.functions.text import fold
from martlane.functions.timeparts import month_start
from martlane.operators.grouping import one_label_per_group
from martlane.operators.keys import row_fingerprint
from martlane.plans.sales_mart import ROW_COLUMNS, SALES_TABLE
from martlane.sources.versions import read_version, version_parts


def changed_groups(old: DataFrame, new: DataFrame, old_lines: DataFrame | None = None,
                   new_lines: DataFrame | None = None) -> DataFrame:
    """Lines added and removed between two marts, and net sales in each, per
    month, distributor and branch that has any.

    Lines are equal if all columns but their keys are, nulls included. Each old
    line counts -1 and each new one +1, and one aggregation over both leaves the
    difference for every distinct line. Lines meet by their 128-bit fingerprints, so
    only these and the group's columns are moved. ``old_lines`` and ``new_lines`` may
    leave out rows that are the same in both.
    """
    month, zero = month_start(F.col("Transaction_date")).alias("month"), F.lit(0).cast("long")

    def signed(rows, sign):
        return rows.select(month.alias("Transaction_date"), "Distributor", "Branch", *row_fingerprint(ROW_COLUMNS), F.lit(sign).alias("sign"))

    lines = signed(old if old_lines is None else old_lines, -1).union(signed(new if new_lines is None else new_lines, 1))
    moved = lines.groupBy(*lines.columns[:-1]).agg(F.sum("sign").alias("change")).where("change <> 0")

    def measured(rows, **columns):
        names = ("lines_added", "lines_removed", "old_net_sales", "new_net_sales")
        return (rows.groupBy(month, F.col("Distributor").alias("distributor"), F.col("Branch").alias("branch"))
                .agg(*(F.coalesce(F.sum(columns[c]), zero).alias(c) if c in columns else zero.alias(c) for c in names)))

    change = F.col("change")
    parts = (measured(moved, lines_added=F.greatest(change, zero), lines_removed=F.greatest(-change, zero))
             .union(measured(old, old_net_sales=F.col("Net_Sales"))).union(measured(new, new_net_sales=F.col("Net_Sales"))))
    groups = parts.groupBy("month", "distributor", fold(F.col("branch")).alias("_key_branch")).agg(
        F.min("branch").alias("branch"), *(F.sum(c).alias(c) for c in parts.columns[3:]))
    return (one_label_per_group(groups, {"branch": "_key_branch"}).where("lines_added + lines_removed > 0")
            .select("month", "distributor", "branch", *parts.columns[3:]))


def compare_mart_versions(spark: SparkSession, old: int, new: int, name: str = SALES_TABLE) -> DataFrame:
    """:func:`changed_groups` of two stored versions. Parts that both versions
    list are the same files, so their lines are not compared."""
    old_parts, new_parts = version_parts(spark, name, old), version_parts(spark, name, new)
    return changed_groups(read_version(spark, name, old), read_version(spark, name, new),
                          read_version(spark, name, old, parts=old_parts - new_parts),
                          read_version(spark, name, new, parts=new_parts - old_parts))
