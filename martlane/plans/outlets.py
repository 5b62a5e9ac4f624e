"""Sales lines linked to the outlets of the customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.text import fold
from martlane.operators.grouping import group_folded, sum_or_zero
from martlane.operators.lookups import first_match_table
from martlane.plans.metrics import repeat_customer_rate
from martlane.sources.tables import publish_table

OUTLET_TABLE = "sales_mart_outlets"
REPEAT_OUTLET_TABLE = "repeat_outlet_rate"


def with_outlet_ids(sales: DataFrame, customer_master: DataFrame) -> DataFrame:
    """``sales`` with ``Outlet_ID``, the smallest id of the line's customer name.

    The master grows with the sales, so it is never broadcast by force. A
    customer with a large share of all lines is split by Spark's skew handling,
    which copies the one master row that they join.
    """
    ids = first_match_table(customer_master.where("OUTLET_ID is not null"), "OUTLET_NAME", "OUTLET_ID", "_name", "Outlet_ID")
    return sales.join(ids, fold(F.col("Customer_Name")) == F.col("_name"), "left").drop("_name")


def link_sales_to_outlets(sales: DataFrame, customer_master: DataFrame, target_dir: str | None = None) -> DataFrame:
    """Publish the sales mart with outlet ids and the repeat-customer rate by
    outlet, and list every customer name with its outlet.

    Names without an outlet count as customers of their own.
    """
    rows = publish_table(with_outlet_ids(sales, customer_master), OUTLET_TABLE, target_dir)
    # The sign in front keeps ids apart from customers that are named by a number.
    customer = F.coalesce(F.concat(F.lit("#"), F.col("Outlet_ID").cast("string")), F.concat(F.lit("="), F.col("Customer_Name")))
    publish_table(repeat_customer_rate(rows.withColumn("Customer_Name", customer)), REPEAT_OUTLET_TABLE, target_dir)

    # Numbers are summed per spelling first: with a smallest text among them, Spark would sort all lines.
    spellings = rows.groupBy("Customer_Name").agg(
        F.min("Outlet_ID").alias("_id"), F.count(F.lit(1)).alias("_lines"), sum_or_zero("Net_Sales").alias("_net_sales"))
    names = group_folded(spellings, [("Customer_Name", "customer_name")], [
        F.min("_id").alias("outlet_id"), F.sum("_lines").alias("lines"), F.sum("_net_sales").alias("net_sales")],
        keep_keys=True)
    # Names without an id stay apart, or they would all meet in one task.
    outlet = Window.partitionBy("outlet_id", F.when(F.col("outlet_id").isNull(), F.col("_key_customer_name")))
    return names.select("customer_name", "outlet_id", "lines", "net_sales", F.count(F.lit(1)).over(outlet).alias("outlet_names"),
                        F.sum("lines").over(outlet).alias("outlet_lines"))
