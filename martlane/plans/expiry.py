"""How much of the current stock will expire before it is sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.text import fold
from martlane.operators.grouping import smallest_spellings, sum_or_zero
from martlane.plans.stock_views import latest_snapshot_rows, sales_units_before_snapshot


def expiry_loss_projection(sales: DataFrame, stock: DataFrame, days: int = 90) -> DataFrame:
    """Units and value of every lot in a branch's latest snapshot that will be
    left on its expiry date.

    A branch sells a sub-product at the mean daily units of its last ``days``
    days, always from the unexpired lot that expires first. What it has sold of
    the first i lots by the time the i-th expires is all of their units, less the
    most that any earlier expiry date has cut off:
    ``units_to_i + min(0, min over j <= i of (sold by date j at that rate - units_to_j))``.
    Two running windows over a sub-product's lots therefore replace a day-by-day
    simulation. Units are counted in ``days``-ths, so the sums are exact.
    """
    rows = latest_snapshot_rows(stock).where(F.col("Sub_Product").isNotNull() & F.col("Exp_date").isNotNull())
    lots = (rows.groupBy("_key_branch", fold(F.col("Sub_Product")).alias("_key_sub_product"), "snapshot_date",
                         F.col("Exp_date").alias("exp_date"))
            .agg(sum_or_zero("Available_stock_qty").alias("units"), sum_or_zero("Available_stock_value").alias("value"))
            .where(F.col("units") > 0))
    sold = sales_units_before_snapshot(sales, lots, days).select("_key_branch", "_key_sub_product", "units_90d")
    by_expiry = (Window.partitionBy("_key_branch", "_key_sub_product").orderBy("exp_date")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lot_before = Window.partitionBy("_key_branch", "_key_sub_product").orderBy("exp_date")
    rate = F.greatest(F.coalesce("units_90d", F.lit(0)), F.lit(0))
    left = (lots.join(sold, ["_key_branch", "_key_sub_product"], "left")
            .withColumn("days_left", F.greatest(F.datediff("exp_date", "snapshot_date"), F.lit(0)))
            .withColumn("held", F.sum("units").over(by_expiry) * days)
            .withColumn("cut", F.least(F.lit(0), F.min(rate * F.col("days_left") - F.col("held")).over(by_expiry)))
            .withColumn("sold", F.col("held") + F.col("cut"))
            .withColumn("lot_sold", F.col("sold") - F.lag("sold", 1, 0).over(lot_before))
            .withColumn("unsold_units", F.round((F.col("units") * days - F.col("lot_sold")) / F.lit(float(days)), 2)))
    return (left.join(smallest_spellings(stock, "Branch", "branch"), "_key_branch")
            .join(smallest_spellings(stock, "Sub_Product", "sub_product"), "_key_sub_product")
            .select("branch", "sub_product", "exp_date", "snapshot_date", F.col("days_left").cast("int").alias("days_left"),
                    "units", "value", "unsold_units", (F.col("value") * F.col("unsold_units") / F.col("units")).alias("unsold_value")))
