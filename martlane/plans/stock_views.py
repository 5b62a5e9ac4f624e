"""Stock views over the stock mart: current positions, expiry, write-offs,
trends and cover, plus the merge that maintains current stock positions.

A branch's "current" stock is its rows on the branch's latest snapshot date.
The per-branch latest date is a tiny table (one row per branch), joined back
to the mart; everything else is grouped by branch, sub-product, distributor
or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.arithmetic import percent_of, ratio, truncated_mean
from martlane.functions.text import fold
from martlane.functions.timeparts import month_start
from martlane.operators.grouping import group_folded, one_label_per_group, smallest_spellings


_LABELS = {"branch": "_key_branch", "sub_product": "_key_sub_product"}


def latest_snapshot_rows(stock: DataFrame) -> DataFrame:
    """Rows on each branch group's latest snapshot date, with ``_key_branch``
    and ``snapshot_date``; null branches and dates left out."""
    rows = (stock.where(F.col("Branch").isNotNull() & F.col("Date_Updated").isNotNull())
            .withColumn("_key_branch", fold(F.col("Branch"))))
    latest = rows.groupBy("_key_branch").agg(F.max("Date_Updated").alias("snapshot_date"))
    return (rows.join(latest, "_key_branch")
            .where(F.col("Date_Updated") == F.col("snapshot_date")))


def current_stock_by_branch(stock: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Stock on hand per branch and sub-product on each branch's latest snapshot."""
    rows = latest_snapshot_rows(stock).withColumn("_key_sub_product", fold(F.col("Sub_Product")))
    per = (rows.groupBy("_key_branch", "_key_sub_product", "snapshot_date")
           .agg(F.min("Branch").alias("branch"), F.min("Sub_Product").alias("sub_product"),
                F.sum("Available_stock_qty").alias("stock_units"),
                F.sum("Available_stock_value").alias("stock_value")))
    per = one_label_per_group(per, _LABELS)
    cols = ["branch", "sub_product", "snapshot_date", "stock_units", "stock_value"]
    if keep_keys:
        cols += ["_key_branch", "_key_sub_product"]
    return per.select(*cols)


def near_expiry_stock(stock: DataFrame, days: int = 90) -> DataFrame:
    """Current stock per branch and sub-product that has expired or expires
    within ``days`` days of the snapshot."""
    rows = (latest_snapshot_rows(stock).where(F.col("Exp_date").isNotNull())
            .withColumn("_key_sub_product", fold(F.col("Sub_Product")))
            .withColumn("_left", F.datediff("Exp_date", "Date_Updated"))
            .where(F.col("_left") < days))
    expired = F.col("_left") < 0
    near = F.col("_left") >= 0
    zero = F.lit(0).cast("long")
    per = (rows.groupBy("_key_branch", "_key_sub_product")
           .agg(F.min("Branch").alias("branch"), F.min("Sub_Product").alias("sub_product"),
                F.coalesce(F.sum(F.when(expired, F.col("Available_stock_qty"))), zero).alias("expired_units"),
                F.coalesce(F.sum(F.when(expired, F.col("Available_stock_value"))), zero).alias("expired_value"),
                F.coalesce(F.sum(F.when(near, F.col("Available_stock_qty"))), zero).alias("near_units"),
                F.coalesce(F.sum(F.when(near, F.col("Available_stock_value"))), zero).alias("near_value"),
                F.min("Exp_date").alias("earliest_expiry")))
    return one_label_per_group(per, _LABELS).drop("_key_branch", "_key_sub_product")


def expiry_bucket(days_left) -> F.Column:
    return (F.when(days_left.isNull(), "unknown").when(days_left < 0, "expired")
            .when(days_left <= 90, "0-90").when(days_left <= 180, "91-180")
            .when(days_left <= 365, "181-365").otherwise("over_365"))


def stock_by_expiry_bucket(stock: DataFrame) -> DataFrame:
    """Stock value per month, distributor and remaining shelf-life bucket."""
    rows = stock.where(F.col("Date_Updated").isNotNull())
    left = F.datediff("Exp_date", "Date_Updated")
    return (rows.groupBy(month_start(F.col("Date_Updated")).alias("month"),
                         F.col("Distributor").alias("distributor"), expiry_bucket(left).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("Available_stock_value").alias("stock_value")))


def obsolete_rate_by_branch(stock: DataFrame) -> DataFrame:
    """Obsolete value over the truncated mean stock value per branch and month."""
    rows = stock.withColumn("month", month_start(F.col("Date_Updated")))
    per = group_folded(rows, [("Branch", "branch")], [
        F.sum("Value_obsoleted").alias("obsolete_value"),
        truncated_mean("Available_stock_value").alias("avg_stock_value")], exact=["month"])
    return per.withColumn("rate", ratio(F.col("obsolete_value"), F.col("avg_stock_value")))


def write_off_consistency(stock: DataFrame) -> DataFrame:
    """Per distributor and month: expired rows not written off and rows
    written off before expiry, with their stock value."""
    rows = stock.where(F.col("Date_Updated").isNotNull() & F.col("Exp_date").isNotNull()
                       & F.col("Value_obsoleted").isNotNull())
    expired_kept = (F.col("Exp_date") < F.col("Date_Updated")) & (F.col("Value_obsoleted") == 0)
    early = (F.col("Value_obsoleted") > 0) & (F.col("Exp_date") >= F.col("Date_Updated"))
    value = F.coalesce(F.col("Available_stock_value"), F.lit(0))
    zero = F.lit(0).cast("long")
    return (rows.groupBy(F.col("Distributor").alias("distributor"),
                         month_start(F.col("Date_Updated")).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(expired_kept).alias("expired_not_written"),
                 F.coalesce(F.sum(F.when(expired_kept, value)), zero).alias("expired_not_written_value"),
                 F.count_if(early).alias("written_not_expired"),
                 F.coalesce(F.sum(F.when(early, value)), zero).alias("written_not_expired_value")))


def stock_value_trend(stock: DataFrame) -> DataFrame:
    """Stock value and units per distributor and snapshot month, with the
    change in value against the previous calendar month."""
    zero = F.lit(0).cast("long")
    monthly = (stock.where(F.col("Date_Updated").isNotNull())
               .groupBy(F.col("Distributor").alias("distributor"),
                        month_start(F.col("Date_Updated")).alias("month"))
               .agg(F.coalesce(F.sum("Available_stock_qty"), zero).alias("stock_units"),
                    F.coalesce(F.sum("Available_stock_value"), zero).alias("stock_value")))
    prev = monthly.select(F.col("distributor").alias("_pd"),
                          F.add_months("month", 1).alias("_pm"), F.col("stock_value").alias("_prev"))
    joined = monthly.join(prev, F.col("distributor").eqNullSafe(F.col("_pd"))
                          & (F.col("month") == F.col("_pm")), "left")
    return joined.select("distributor", "month", "stock_units", "stock_value",
                         (F.col("stock_value") - F.col("_prev")).alias("change_value"))


def branch_fill_rate(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Share of the sub-products a branch has ever sold that its latest stock
    snapshot holds; null where the branch has no dated stock."""
    sold = (sales.where(F.col("Branch").isNotNull() & F.col("Sub_Product").isNotNull() & (F.col("Sales_unit") > 0))
            .select(fold(F.col("Branch")).alias("_key_branch"), fold(F.col("Sub_Product")).alias("_key_sub_product")).distinct())
    current = current_stock_by_branch(stock, keep_keys=True)
    snapshots = current.groupBy("_key_branch").agg(F.max("snapshot_date").alias("snapshot_date"))
    held = current.where(F.col("stock_units") > 0).select("_key_branch", "_key_sub_product", F.lit(1).alias("held"))
    per = (sold.join(held, ["_key_branch", "_key_sub_product"], "left").groupBy("_key_branch")
           .agg(F.count(F.lit(1)).alias("sold_sub_products"), F.count("held").alias("held_sub_products")))
    rate = F.when(F.col("snapshot_date").isNotNull(), percent_of(F.col("held_sub_products"), F.col("sold_sub_products")))
    return (per.join(smallest_spellings(sales, "Branch", "branch"), "_key_branch").join(snapshots, "_key_branch", "left")
            .select("branch", "snapshot_date", "sold_sub_products", "held_sub_products", rate.alias("fill_rate_pct")))


def sales_units_before_snapshot(sales: DataFrame, current: DataFrame, days: int) -> DataFrame:
    """Units sold per branch and sub-product in the ``days`` days up to and
    including each branch's snapshot date, and the last sale on or before it."""
    snap = current.select("_key_branch", "snapshot_date").distinct()
    daily = (sales.where(F.col("Transaction_date").isNotNull() & F.col("Branch").isNotNull())
             .groupBy(fold(F.col("Branch")).alias("_key_branch"),
                      fold(F.col("Sub_Product")).alias("_key_sub_product"), "Transaction_date")
             .agg(F.coalesce(F.sum("Sales_unit"), F.lit(0)).alias("_units")))
    within = F.col("Transaction_date").between(F.date_sub("snapshot_date", days - 1), F.col("snapshot_date"))
    return (daily.join(snap, "_key_branch")
            .where(F.col("Transaction_date") <= F.col("snapshot_date"))
            .groupBy("_key_branch", "_key_sub_product")
            .agg(F.coalesce(F.sum(F.when(within, F.col("_units"))), F.lit(0)).cast("long").alias("units_90d"),
                 F.max("Transaction_date").alias("last_sale_date")))


def cover_details(sales: DataFrame, stock: DataFrame, days: int = 90) -> DataFrame:
    """Current stock per branch and sub-product with its recent sales, cover
    in days, stock value and last sale date."""
    current = current_stock_by_branch(stock, keep_keys=True)
    sold = sales_units_before_snapshot(sales, current, days)
    joined = current.join(sold, (current["_key_branch"] == sold["_key_branch"])
                          & (current["_key_sub_product"] == sold["_key_sub_product"]), "left")
    units = F.coalesce(F.col("units_90d"), F.lit(0)).cast("long")
    daily = units.cast("double") / F.lit(float(days))
    return joined.select(
        "branch", "sub_product", "snapshot_date", "stock_units", units.alias("units_90d"),
        daily.alias("daily_units"),
        F.when((daily > 0) & F.col("stock_units").isNotNull(),
               F.col("stock_units").cast("double") / daily).alias("cover_days"),
        F.col("stock_value"), F.col("last_sale_date"))


def stock_cover_days(sales: DataFrame, stock: DataFrame, days: int = 90) -> DataFrame:
    """Days of recent sales the current stock covers, per branch and sub-product:
    stock units over mean daily units of the last ``days`` days (the usual
    stock over daily sales measure)."""
    return cover_details(sales, stock, days).select(
        "branch", "sub_product", "snapshot_date", "stock_units", "units_90d", "daily_units",
        "cover_days")


def slow_moving_stock(sales: DataFrame, stock: DataFrame, days: int = 90) -> DataFrame:
    """Current stock that its branch has not sold in the ``days`` days before
    the snapshot."""
    cover = cover_details(sales, stock, days)
    return (cover.where((F.col("stock_units") > 0) & (F.col("units_90d") == 0))
            .select("branch", "sub_product", "snapshot_date", "stock_units", "stock_value",
                    "last_sale_date"))
