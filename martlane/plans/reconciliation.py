"""Checks of both marts against each other and against what was left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.functions.text import fold
from martlane.functions.timeparts import month_start
from martlane.operators.grouping import one_label_per_group
from martlane.plans.sales_mart import SALES_QUARANTINE_TABLE, SALES_TABLE
from martlane.plans.stock_mart import STOCK_QUARANTINE_TABLE, STOCK_TABLE
from martlane.sources.feeds import SALES_FEEDS, SalesFeed, StockFeed


def stock_sales_reconciliation(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Units sold against the drop in stock since the month before, per branch,
    sub-product and month.

    A branch's month counts if the branch has stock rows in it and in the
    calendar month before. Each month's stock is the closing stock of that month
    and the opening stock of the next, so sales and both stocks are stacked as
    rows of one shape and summed once. Receipts make unexplained units negative.
    """
    def monthly(mart, date, measure):
        return (mart.groupBy("Branch", "Sub_Product", month_start(F.col(date)).alias("month"))
                .agg(F.coalesce(F.sum(measure), F.lit(0)).cast("long").alias("units")))

    held = monthly(stock, "Date_Updated", "Available_stock_qty")
    kinds = {"closing": held, "opening": held.withColumn("month", F.add_months("month", 1)),
             "sold": monthly(sales, "Transaction_date", "Sales_unit")}
    rows = None
    for kind, part in kinds.items():
        part = part.withColumn("kind", F.lit(kind))
        rows = part if rows is None else rows.unionByName(part)
    units = {kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("units"))), F.lit(0)).alias(name)
             for kind, name in (("opening", "opening_units"), ("closing", "closing_units"), ("sold", "units_sold"))}
    per = one_label_per_group(
        rows.groupBy(fold(F.col("Branch")).alias("_key_branch"), fold(F.col("Sub_Product")).alias("_key_sub_product"), "month")
        .agg(F.min("Branch").alias("branch"), F.min("Sub_Product").alias("sub_product"), *units.values(),
             F.max(F.col("kind") == "opening").alias("has_opening"), F.max(F.col("kind") == "closing").alias("has_closing")),
        {"branch": "_key_branch", "sub_product": "_key_sub_product"}).where("branch is not null and sub_product is not null and month is not null")
    stocked = per.groupBy("_key_branch", "month").agg(F.max("has_opening").alias("before"), F.max("has_closing").alias("now"))
    drop = F.col("opening_units") - F.col("closing_units")
    return (per.join(stocked.where("before and now").select("_key_branch", "month"), ["_key_branch", "month"])
            .select("branch", "sub_product", "month", "opening_units", "closing_units", drop.alias("stock_drop"), "units_sold",
                    (drop - F.col("units_sold")).alias("unexplained_units")))


def quarantine_summary(sales_flagged: DataFrame, stock_flagged: DataFrame) -> DataFrame:
    """Rows that the mart builds leave out for overlong text, per mart, feed and
    column. A row with several overlong columns counts under each."""
    feed = F.element_at(F.create_map(*(F.lit(x) for f in SALES_FEEDS for x in (f.rank, f.distributor))), F.col("_rank"))
    failed = None
    for mart, flagged in (("sales", sales_flagged), ("stock", stock_flagged)):
        part = flagged.where("failed_column <> ''").select(
            F.lit(mart).alias("mart"), feed.alias("distributor"), F.explode(F.split("failed_column", ",")).alias("failing_column"))
        failed = part if failed is None else failed.union(part)
    return failed.groupBy("mart", "distributor", "failing_column").agg(F.count(F.lit(1)).alias("quarantined_rows"))


def _sales_measures(feed: SalesFeed) -> dict[str, str | None]:
    return {"Forecasted_Sales_unit": feed.forecast, "Sales_unit": feed.units, "Sales_value": feed.sales_value,
            "Net_Sales": feed.net_sales, "Net_Profit": "NET_PROFIT", "Gross_Profit": "GROSS_PROFIT"}


def _stock_measures(feed: StockFeed) -> dict[str, str | None]:
    return {"Available_stock_qty": feed.qty, "Available_stock_value": feed.value, "Value_obsoleted": "Value_obsoleted"}


def _control_totals(rows: DataFrame, branch: str, measures: dict[str, str | None], total: str) -> DataFrame:
    """Row count and sums per branch, one row per measure, as column ``total``."""
    sums = {"rows": F.count(F.lit(1))} | {name: F.coalesce(F.sum(column), F.lit(0)) if column else F.lit(0).cast("long")
                                          for name, column in measures.items()}
    per = rows.groupBy(F.col(branch).alias("branch")).agg(*(value.alias(name) for name, value in sums.items()))
    listed = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).cast("long").alias(total)) for name in sums))
    return per.select("branch", F.inline(listed))


def reconcile_marts_with_feeds(spark: SparkSession, sales_feeds: dict[SalesFeed, DataFrame],
                               stock_feeds: dict[StockFeed, DataFrame]) -> DataFrame:
    """Control totals of the published marts and their quarantine tables against
    the raw feeds, per mart, branch and measure. ``difference`` is 0 unless a
    mart lost, doubled or changed something."""
    parts = []
    for mart, feeds, measures_of, branch_of, published, left_out in (
            ("sales", sales_feeds, _sales_measures, lambda feed: "BRANCH", SALES_TABLE, SALES_QUARANTINE_TABLE),
            ("stock", stock_feeds, _stock_measures, lambda feed: feed.branch, STOCK_TABLE, STOCK_QUARANTINE_TABLE)):
        own = {name: name for name in measures_of(next(iter(feeds)))}
        found = [_control_totals(raw, branch_of(feed), measures_of(feed), "feed_total") for feed, raw in feeds.items()]
        found += [_control_totals(spark.table(table), "Branch", own, total)
                  for table, total in ((left_out, "quarantined_total"), (published, "mart_total"))]
        parts += [part.withColumn("mart", F.lit(mart)) for part in found]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    totals = ("feed_total", "quarantined_total", "mart_total")
    per = rows.groupBy("mart", fold(F.col("branch")).alias("_branch"), "measure").agg(
        F.min("branch").alias("branch"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals))
    return per.select("mart", "branch", "measure", *totals,
                      (F.col("feed_total") - F.col("quarantined_total") - F.col("mart_total")).alias("difference"))
