"""Sales trends, rankings and distributions over the sales mart.

Every view aggregates the mart first (to days, weeks, months, branches or
sub-products, whose counts do not grow with the feeds) and only then applies
windows, so no window ever sorts raw mart rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.arithmetic import percent_of, ratio
from martlane.functions.text import fold
from martlane.functions.timeparts import month_start, week_start
from martlane.operators.grouping import group_folded, one_label_per_group, sum_or_zero
from martlane.operators.lookups import first_match_table, update_from_lookup
from martlane.operators.ranking import percentiles_of_histogram, top_k_per_group, value_histogram
from martlane.plans.metrics import lead_time_mean


def dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("Transaction_date").isNotNull())


def abc_classification(sales: DataFrame, a: float = 0.8, b: float = 0.95) -> DataFrame:
    """Sub-products in classes A, B and C by cumulative share of net sales.

    The running total runs over one row per sub-product (a fixed catalogue),
    largest first, ties by label. Where all net sales add up to 0 there are no
    shares, and every sub-product is in class C.
    """
    per = group_folded(sales.where(F.col("Sub_Product").isNotNull()),
                       [("Sub_Product", "sub_product")], [sum_or_zero("Net_Sales").alias("net_sales")])
    order = [F.col("net_sales").desc(), F.col("sub_product").asc()]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = per.select(F.sum("net_sales")).scalar()
    out = per.withColumn("cum_share", ratio(F.sum("net_sales").over(running), total))
    cls = (F.when(F.col("cum_share") <= a, "A").when(F.col("cum_share") <= b, "B").otherwise("C"))
    return out.withColumn("class", cls).orderBy(*order)


def branch_days(sales: DataFrame) -> DataFrame:
    """Net sales per branch group and day with rows (nulls as 0)."""
    rows = dated(sales).where(F.col("Branch").isNotNull())
    return group_folded(rows, [("Branch", "branch")],
                        [sum_or_zero("Net_Sales").alias("day_net_sales")],
                        exact=["Transaction_date"], keep_keys=True)


def daily_sales_anomalies(sales: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Branch days whose net sales lie more than ``threshold`` sample standard
    deviations from the branch's mean daily net sales."""
    days = branch_days(sales)
    stats = (days.groupBy("_key_branch")
             .agg(F.avg(F.col("day_net_sales").cast("double")).alias("mean"),
                  F.stddev_samp(F.col("day_net_sales").cast("double")).alias("sd")))
    joined = days.join(stats, "_key_branch")
    dev = F.col("day_net_sales").cast("double") - F.col("mean")
    return (joined.where((F.col("sd") > 0) & (F.abs(dev) > F.lit(threshold) * F.col("sd")))
            .select("branch", F.col("Transaction_date").alias("day"), "day_net_sales", "mean", "sd",
                    (dev / F.col("sd")).alias("z")))


def weekly_sales_by_distributor(sales: DataFrame) -> DataFrame:
    """Lines, units and net sales per distributor and week (Monday start)."""
    return (dated(sales).groupBy("Distributor", week_start(F.col("Transaction_date")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("Sales_unit").alias("sales_units"),
                 F.sum("Net_Sales").alias("net_sales"))
            .withColumnRenamed("Distributor", "distributor"))


def returns_by_branch(sales: DataFrame) -> DataFrame:
    """Returned units and value per branch and month against units sold."""
    rows = dated(sales).withColumn("month", month_start(F.col("Transaction_date")))
    ret = F.col("Sales_unit") < 0
    per = group_folded(rows, [("Branch", "branch")], [
        F.count_if(ret).alias("return_lines"),
        (-F.coalesce(F.sum(F.when(ret, F.col("Sales_unit"))), F.lit(0))).cast("long").alias("returned_units"),
        F.coalesce(F.sum(F.when(ret, F.col("Net_Sales"))), F.lit(0)).cast("long").alias("returned_net_sales"),
        F.coalesce(F.sum(F.when(F.col("Sales_unit") > 0, F.col("Sales_unit"))), F.lit(0)).cast("long").alias("sold_units"),
    ], exact=["month"])
    return per.withColumn("return_rate", ratio(F.col("returned_units"), F.col("sold_units")))


def monthly_sales_by_branch(sales: DataFrame) -> DataFrame:
    """Lines, units, net sales, gross and net profit per month, distributor
    and branch."""
    rows = sales.withColumn("month", month_start(F.col("Transaction_date")))
    per = group_folded(rows, [("Branch", "branch")], [
        F.count(F.lit(1)).alias("lines"), F.sum("Sales_unit").alias("sales_units"),
        F.sum("Net_Sales").alias("net_sales"), F.sum("Gross_Profit").alias("gross_profit"),
        F.sum("Net_Profit").alias("net_profit"),
    ], exact=["month", "Distributor"])
    return per.select("month", F.col("Distributor").alias("distributor"), "branch", "lines",
                      "sales_units", "net_sales", "gross_profit", "net_profit")


def cycle_time_by_branch_month(sales: DataFrame) -> DataFrame:
    """The dashboard's cycle time per month, distributor and branch: lines
    with a lead time, their exact mean lead time and how many are negative
    (manufactured after the sale, a sign of bad feed times).

    Rows without a transaction date or a lead time are left out.
    """
    rows = (dated(sales).where(F.col("Lead_time").isNotNull())
            .withColumn("month", month_start(F.col("Transaction_date"))))
    per = group_folded(rows, [("Branch", "branch")], [
        F.count(F.lit(1)).alias("lines"), lead_time_mean().alias("avg_cycle_time"),
        F.count_if(F.col("Lead_time") < 0).cast("long").alias("negative_lines"),
    ], exact=["month", "Distributor"])
    return per.select("month", F.col("Distributor").alias("distributor"), "branch", "lines",
                      "avg_cycle_time", "negative_lines")


def net_sales_rollup(sales: DataFrame) -> DataFrame:
    """Net sales and lines at four levels: total, distributor, branch within
    distributor and product within branch.

    The finest level is aggregated from the mart once; the coarser levels
    roll up that small result.
    """
    finest = (sales.groupBy("Distributor", fold(F.col("Branch")).alias("_b"),
                            fold(F.col("Product")).alias("_p"))
              .agg(F.min("Branch").alias("_bl"), F.min("Product").alias("_pl"),
                   F.count(F.lit(1)).alias("_lines"), F.sum("Net_Sales").alias("_ns")))
    finest = one_label_per_group(finest, {"_bl": "_b", "_pl": "_p"})
    rolled = (finest.rollup("Distributor", "_b", "_p")
              .agg(F.min("_bl").alias("branch"), F.min("_pl").alias("product"),
                   F.sum("_lines").alias("lines"), F.sum("_ns").alias("net_sales"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0)).cast("int")
    return rolled.select(
        level.alias("level"),
        F.when(F.col("_gid") < 7, F.col("Distributor")).alias("distributor"),
        F.when(F.col("_gid") < 3, F.col("branch")).alias("branch"),
        F.when(F.col("_gid") == 0, F.col("product")).alias("product"),
        F.col("lines").cast("long").alias("lines"), "net_sales")


def top_sub_products_by_month(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling sub-products by units in each month."""
    rows = (dated(sales).where(F.col("Sub_Product").isNotNull())
            .withColumn("month", month_start(F.col("Transaction_date"))))
    per = group_folded(rows, [("Sub_Product", "sub_product")],
                       [F.sum("Sales_unit").alias("units"), F.sum("Net_Sales").alias("net_sales")],
                       exact=["month"])
    ranked = top_k_per_group(per, ["month"], [F.col("units").desc_nulls_last(),
                                             F.col("sub_product").asc()], k)
    return ranked.select("month", "rank", "sub_product", "units", "net_sales")


def seller_rank_by_month(sales: DataFrame) -> DataFrame:
    """Each seller's net-sales rank within each month and the previous month's."""
    rows = (dated(sales).where(F.col("Sales_person").isNotNull())
            .withColumn("month", month_start(F.col("Transaction_date"))))
    per = group_folded(rows, [("Sales_person", "sales_person")],
                       [sum_or_zero("Net_Sales").alias("net_sales")], exact=["month"], keep_keys=True)
    ranked = per.withColumn("rank", F.rank().over(
        Window.partitionBy("month").orderBy(F.col("net_sales").desc())).cast("int"))
    prev = ranked.select(F.add_months(F.col("month"), 1).alias("month"), "_key_sales_person",
                         F.col("rank").alias("prev_rank"))
    return (ranked.join(prev, ["month", "_key_sales_person"], "left")
            .select("month", "sales_person", "net_sales", "rank", "prev_rank"))


def seller_scorecard_by_month(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Units, net sales, profits, margins and rank by net sales of every seller
    and month, with the seller's name from the roster."""
    rows = sales.where(F.col("Sales_person").isNotNull()).withColumn("month", month_start(F.col("Transaction_date")))
    per = group_folded(rows, [("Sales_person", "sales_person")], [
        sum_or_zero("Sales_unit").alias("sales_units"), sum_or_zero("Net_Sales").alias("net_sales"),
        sum_or_zero("Gross_Profit").alias("gross_profit"), sum_or_zero("Net_Profit").alias("net_profit"),
    ], exact=["month"], keep_keys=True).where(F.col("month").isNotNull())
    names = first_match_table(employees, "EMPLOYEE_CODE", "EMPLOYEE_NAME", "_code", "_name")
    named = update_from_lookup(per, F.col("_key_sales_person"), names, "_code", "_name", "employee_name")
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.desc("net_sales")))
    return named.select("month", "sales_person", "employee_name", "sales_units", "net_sales", "gross_profit", "net_profit",
                        percent_of(F.col("gross_profit"), F.col("net_sales")).alias("gross_margin_pct"),
                        percent_of(F.col("net_profit"), F.col("net_sales")).alias("net_margin_pct"), rank.cast("int").alias("rank"))


def running_net_sales_by_branch(sales: DataFrame) -> DataFrame:
    """Year-to-date cumulative net sales per branch for every day with sales."""
    rows = dated(sales)
    per = group_folded(rows, [("Branch", "branch")], [sum_or_zero("Net_Sales").alias("day_net_sales")],
                       exact=["Transaction_date"], keep_keys=True)
    ytd = (Window.partitionBy("_key_branch", F.year("Transaction_date"))
           .orderBy("Transaction_date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.select("branch", F.col("Transaction_date").alias("day"), "day_net_sales",
                      F.sum("day_net_sales").over(ytd).alias("ytd_net_sales"))


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Net sales per distributor and month, with growth against the previous
    month and the same month a year before; empty months count as 0."""
    monthly = (dated(sales).groupBy("Distributor", month_start(F.col("Transaction_date")).alias("month"))
               .agg(sum_or_zero("Net_Sales").alias("net_sales")))
    spans = monthly.groupBy("Distributor").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    calendar = spans.select("Distributor", "_first", F.explode(
        F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = (calendar.join(monthly, ["Distributor", "month"], "left")
            .withColumn("net_sales", F.coalesce(F.col("net_sales"), F.lit(0)).cast("long")))
    prior = full.select("Distributor", F.add_months("month", 1).alias("month"),
                        F.col("net_sales").alias("_prev"))
    year = full.select("Distributor", F.add_months("month", 12).alias("month"),
                       F.col("net_sales").alias("_year"))
    out = full.join(prior, ["Distributor", "month"], "left").join(year, ["Distributor", "month"], "left")
    growth = lambda base: F.when(F.col(base) != 0, (F.col("net_sales") - F.col(base)).cast("double")
                                 * F.lit(100.0) / F.col(base).cast("double"))
    return out.select(F.col("Distributor").alias("distributor"), "month", "net_sales",
                      growth("_prev").alias("mom_pct"), growth("_year").alias("yoy_pct"))


def margin_by_product(sales: DataFrame) -> DataFrame:
    """Net sales, gross and net profit and both margins per product, over the
    rows where all three measures are present."""
    complete = (F.col("Net_Sales").isNotNull() & F.col("Gross_Profit").isNotNull()
                & F.col("Net_Profit").isNotNull())
    pick = lambda c: F.sum(F.when(complete, F.col(c)))
    per = group_folded(sales, [("Product", "product")], [
        pick("Net_Sales").alias("net_sales"), pick("Gross_Profit").alias("gross_profit"),
        pick("Net_Profit").alias("net_profit")])
    return per.withColumns({
        "gross_margin_pct": percent_of(F.col("gross_profit"), F.col("net_sales")),
        "net_margin_pct": percent_of(F.col("net_profit"), F.col("net_sales")),
    })


def lead_time_percentiles_by_branch(sales: DataFrame) -> DataFrame:
    """Exact median and 90th percentile, share of negative values and mean of
    lead time per distributor and branch.

    The lines are counted once per branch spelling and lead time, and all figures
    come from these counts.
    """
    hist = value_histogram(sales, ["Distributor", "Branch"], "Lead_time").withColumn("_branch", fold(F.col("Branch")))
    lines, lead = F.col("_count"), F.col("Lead_time")
    hundredths = F.sum(F.round(lead * 100).cast("long") * lines).cast("double")
    return percentiles_of_histogram(hist, ["Distributor", "_branch"], "Lead_time", {"p50": 0.5, "p90": 0.9}, [
        F.min("Branch").alias("branch"),
        (F.sum(F.when(lead < 0, lines).otherwise(0)).cast("double") / F.sum(lines)).alias("negative_share"),
        (hundredths / F.sum(lines) / F.lit(100.0)).alias("mean"),
    ]).select(F.col("Distributor").alias("distributor"), "branch", "n", "p50", "p90", "negative_share", "mean")


def approx_lead_time_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of lead time per distributor from
    Spark's streaming quantile sketch; rank error at most 1/``accuracy`` of n,
    and every returned value is one of the group's values."""
    rows = sales.where(F.col("Lead_time").isNotNull())
    q = F.percentile_approx("Lead_time", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("Distributor").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(F.col("Distributor").alias("distributor"), "n",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def forecast_accuracy_by_sub_product(sales: DataFrame) -> DataFrame:
    """Weighted error, bias and line-level mean absolute percentage error of
    the feeds' own forecasts per sub-product."""
    rows = sales.where(F.col("Sales_unit").isNotNull() & F.col("Forecasted_Sales_unit").isNotNull())
    diff = F.col("Forecasted_Sales_unit") - F.col("Sales_unit")
    line_ape = F.when(F.col("Sales_unit") != 0,
                      F.abs(diff).cast("double") / F.abs(F.col("Sales_unit")).cast("double") * F.lit(100.0))
    per = group_folded(rows, [("Sub_Product", "sub_product")], [
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.abs(diff)).alias("_abs"), F.sum(diff).alias("_bias"),
        F.sum("Sales_unit").alias("_actual"), F.avg(line_ape).alias("line_mape")])
    return per.select(
        "sub_product", "lines",
        F.when(F.col("_actual") != 0, F.col("_abs").cast("double") * F.lit(100.0)
               / F.col("_actual").cast("double")).alias("wape"),
        F.when(F.col("_actual") != 0, F.col("_bias").cast("double") * F.lit(100.0)
               / F.col("_actual").cast("double")).alias("bias_pct"),
        "line_mape")
