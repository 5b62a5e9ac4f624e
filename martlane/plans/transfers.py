"""Transfers of surplus stock to branches that run short."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.text import fold
from martlane.operators.grouping import smallest_spellings
from martlane.plans.stock_views import latest_snapshot_rows, sales_units_before_snapshot


def stock_balances(sales: DataFrame, stock: DataFrame, days: int = 90) -> DataFrame:
    """Unexpired units in each branch's latest snapshot minus the units it sold in
    the ``days`` days before, per sub-product in stock or sold."""
    latest = latest_snapshot_rows(stock)
    usable = F.when(F.col("Exp_date").isNull() | (F.col("Exp_date") >= F.col("snapshot_date")), F.col("Available_stock_qty"))
    held = latest.groupBy("_key_branch", fold(F.col("Sub_Product")).alias("_key_sub_product"), "snapshot_date").agg(
        F.coalesce(F.sum(usable), F.lit(0)).alias("units"))
    need = sales_units_before_snapshot(sales, held, days).select(
        "_key_branch", "_key_sub_product", (-F.greatest("units_90d", F.lit(0))).alias("units"))
    return (held.drop("snapshot_date").unionByName(need).where("_key_sub_product is not null")
            .groupBy("_key_branch", "_key_sub_product").agg(F.sum("units").alias("balance")))


def stock_transfer_plan(sales: DataFrame, stock: DataFrame, days: int = 90) -> DataFrame:
    """Units that each branch should send to each other branch of its distributor.

    Surplus units and missing units form two lines, the largest branch first, and
    the n-th surplus unit goes to the n-th missing one. The ends of all branches'
    stretches cut both lines into pieces, and every piece has one sender and one
    receiver: those whose stretches end next.
    """
    distributors = stock.groupBy(fold(F.col("Branch")).alias("_key_branch")).agg(F.min("Distributor").alias("distributor"))
    branches = smallest_spellings(stock, "Branch", "branch").join(distributors.dropna(), "_key_branch")
    balances = stock_balances(sales, stock, days).where("balance <> 0").join(branches, "_key_branch")
    item = ["distributor", "_key_sub_product"]
    surplus = F.col("balance") > 0
    line = Window.partitionBy(*item, surplus).orderBy(F.abs("balance").desc(), "branch")
    ends = balances.select(*item, F.sum(F.abs("balance")).over(line.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
                           F.when(surplus, F.col("branch")).alias("sender"), F.when(~surplus, F.col("branch")).alias("receiver"))
    in_order = Window.partitionBy(*item).orderBy("end")
    onwards = in_order.rowsBetween(0, Window.unboundedFollowing)
    pieces = ends.select(*item, (F.col("end") - F.lag("end", 1, 0).over(in_order)).alias("units"),
                         F.first("sender", ignorenulls=True).over(onwards).alias("from_branch"),
                         F.first("receiver", ignorenulls=True).over(onwards).alias("to_branch"))
    return (pieces.where("units > 0 and from_branch is not null and to_branch is not null")
            .join(smallest_spellings(stock, "Sub_Product", "sub_product"), "_key_sub_product")
            .select("distributor", "sub_product", "from_branch", "to_branch", "units"))
