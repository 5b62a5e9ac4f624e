"""Net sales against targets and against another year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.arithmetic import percent_of, ratio
from martlane.functions.text import fold
from martlane.functions.timeparts import month_start
from martlane.operators.grouping import group_folded, one_label_per_group

# Target levels with the sales mart column that holds their names.
LEVELS = {"BRANCH": "Branch", "SELLER": "Sales_person"}


def sales_target_attainment(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Net sales and the latest issued target per branch or seller and month.

    Months with a target or sales lines are listed. Targets issued on one day, or
    without a date, give way to the largest of them.
    """
    names = F.array(*(F.struct(F.lit(level).alias("level"), F.col(column).alias("name")) for level, column in LEVELS.items()))
    group = ["level", fold(F.col("name")).alias("_name"), "month"]
    sold = (sales.where("Transaction_date is not null")
            .select(month_start(F.col("Transaction_date")).alias("month"), "Net_Sales", F.inline(names)).where("name is not null")
            .groupBy(*group).agg(F.min("name").alias("name"), F.sum("Net_Sales").alias("net_sales")))
    issued = (targets.dropna(subset=["TARGET_MONTH", "TARGET_LEVEL", "TARGET_NAME", "TARGET_NET_SALES"])
              .where(F.col("TARGET_LEVEL").isin(*LEVELS))
              .select(F.col("TARGET_LEVEL").alias("level"), F.col("TARGET_NAME").alias("name"),
                      month_start(F.col("TARGET_MONTH")).alias("month"), "ISSUED_ON", "TARGET_NET_SALES")
              .groupBy(*group).agg(F.min("name").alias("name"),
                                   F.max(F.struct("ISSUED_ON", "TARGET_NET_SALES"))["TARGET_NET_SALES"].alias("target_net_sales")))
    per = (sold.unionByName(issued, allowMissingColumns=True).groupBy("level", "_name", "month")
           .agg(F.min("name").alias("name"), F.max("target_net_sales").alias("target_net_sales"),
                F.coalesce(F.sum("net_sales"), F.lit(0)).alias("net_sales"))
           .withColumn("_group", F.struct("level", "_name")))
    return one_label_per_group(per, {"name": "_group"}).select(
        "level", "name", "month", "target_net_sales", "net_sales",
        percent_of(F.col("net_sales"), F.col("target_net_sales")).alias("attainment_pct"))


def net_sales_bridge(sales: DataFrame, before: int = 2021, after: int = 2022) -> DataFrame:
    """The change in net sales between two years by volume, price and range, per
    branch and sub-product.

    A sub-product that a branch sold in both years has a volume and a price
    effect; for one that came, went or was only returned, the whole change is
    the range effect.
    """
    complete = F.col("Sales_unit").isNotNull() & F.col("Net_Sales").isNotNull()
    year = F.year("Transaction_date")
    sums = [F.coalesce(F.sum(F.when(complete & (year == number), F.col(column))), F.lit(0)).alias(f"{name}_{when}")
            for name, column in (("units", "Sales_unit"), ("net_sales", "Net_Sales"))
            for when, number in (("before", before), ("after", after))]
    # All years are read, as a name's label is its smallest spelling in any of them.
    per = group_folded(sales, [("Branch", "branch"), ("Sub_Product", "sub_product")],
                       [*sums, F.count_if(complete & year.isin(before, after)).alias("lines")]).where("lines > 0")
    units, net = ([F.col(f"{name}_{when}") for when in ("before", "after")] for name in ("units", "net_sales"))
    both = (units[0] > 0) & (units[1] > 0)
    prices = [ratio(net[i], units[i]) for i in (0, 1)]
    effect = lambda value, otherwise: F.round(F.when(both, value).otherwise(otherwise).cast("double"), 2)
    return per.select("branch", "sub_product", *units, *net,
                      effect((units[1] - units[0]) * prices[0], F.lit(0.0)).alias("volume_effect"),
                      effect((prices[1] - prices[0]) * units[1], F.lit(0.0)).alias("price_effect"),
                      effect(F.lit(0.0), net[1] - net[0]).alias("range_effect"))
