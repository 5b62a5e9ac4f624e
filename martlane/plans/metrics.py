"""The dashboard's headline metrics over the sales and stock marts.

Each function takes the unkeyed mart rows (see ``sales_mart_rows`` and
``stock_mart_rows``) and returns a small DataFrame. Names that differ only in
case or trailing spaces form one group labelled by its smallest spelling.
Whole-mart figures such as "the latest date" or "the total" are scalar
subqueries, evaluated once and handed to the main plan, never collected.

Averages of whole numbers are computed as an exact integer sum divided by
the count, so the result does not depend on how rows are partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.functions.arithmetic import absolute_percent_error, percent_of, ratio, truncated_mean
from martlane.functions.text import fold
from martlane.functions.timeparts import month_start
from martlane.operators.grouping import group_folded, key_name
from martlane.operators.lookups import checked_broadcast


def _date(value) -> Column:
    return F.lit(dt.date.fromisoformat(str(value)))


def exact_mean(column: str) -> Column:
    """Mean of a whole-number column: exact integer sum over count, as double."""
    c = F.col(f"`{column}`")
    return F.when(F.count(c) > 0, F.sum(c).cast("double") / F.count(c))


def lead_time_mean(column: str = "Lead_time") -> Column:
    """Mean of lead times held to 2 decimals, summed exactly as hundredths."""
    c = F.col(f"`{column}`")
    hundredths = F.round(c * 100).cast("long")
    return F.when(F.count(c) > 0,
                  F.sum(hundredths).cast("double") / F.count(c) / F.lit(100.0))


def per_spelling(rows: DataFrame, column: str, measure: str) -> DataFrame:
    """Sum and count (``_count``) of ``measure`` per exact spelling of ``column``.

    Folding names then works on a few rows per name. Keeping a smallest spelling
    makes Spark sort what it aggregates, so this must not be done over all lines.
    """
    return rows.groupBy(column).agg(F.sum(measure).alias(measure), F.count(measure).alias("_count"))


def on_latest_date(sales: DataFrame, date: str = "Transaction_date") -> DataFrame:
    """Rows on the greatest non-null date of the whole table (all of them)."""
    latest = sales.select(F.max(date)).scalar()
    return sales.where(F.col(date) == latest)


def in_period(sales: DataFrame, start, end, date: str = "Transaction_date") -> DataFrame:
    """Rows whose date lies between ``start`` and ``end``, both included."""
    return sales.where(F.col(date).between(_date(start), _date(end)))


def in_month(sales: DataFrame, year: int, month: int, date: str = "Transaction_date") -> DataFrame:
    """Rows of one calendar month, as a range the Parquet scan can use."""
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return sales.where((F.col(date) >= F.lit(first)) & (F.col(date) < F.lit(nxt)))


# -- cycle time and profit ---------------------------------------------------

def cycle_time_month(sales: DataFrame, year: int = 2022, month: int = 4) -> DataFrame:
    """Mean lead time of the lines posted in one month; one row, null if none."""
    return in_month(sales, year, month).agg(lead_time_mean().alias("avg_cycle_time"))


def cycle_time_latest(sales: DataFrame) -> DataFrame:
    """Mean lead time of the lines on the mart's latest transaction date."""
    return on_latest_date(sales).agg(lead_time_mean().alias("avg_cycle_time"))


def net_profit_period(sales: DataFrame, start="2022-01-01", end="2022-03-31") -> DataFrame:
    return in_period(sales, start, end).agg(F.sum("Net_Profit").alias("net_profit"))


def net_profit_latest(sales: DataFrame) -> DataFrame:
    return on_latest_date(sales).agg(F.sum("Net_Profit").alias("net_profit"))


def gross_profit_period(sales: DataFrame, start="2022-01-01", end="2022-01-31") -> DataFrame:
    return in_period(sales, start, end).agg(F.sum("Gross_Profit").alias("gross_profit"))


def gross_profit_latest(sales: DataFrame) -> DataFrame:
    return on_latest_date(sales).agg(F.sum("Gross_Profit").alias("gross_profit"))


# -- contribution shares -----------------------------------------------------

def _share(sales: DataFrame, column: str, label: str) -> DataFrame:
    groups = group_folded(per_spelling(sales, column, "Net_Sales"), [(column, label)], [F.sum("Net_Sales").alias("net_sales")])
    total = sales.select(F.sum("Net_Sales")).scalar()
    return (groups.withColumn("percentage", percent_of(F.col("net_sales"), total))
            .orderBy(F.col("net_sales").desc_nulls_last(), F.col(label).asc_nulls_first()))


def sales_share_by_branch(sales: DataFrame) -> DataFrame:
    """All-time net sales per branch and its percentage of all net sales."""
    return _share(sales, "Branch", "branch")


def sales_share_by_sub_product(sales: DataFrame) -> DataFrame:
    """All-time net sales per sub-product and its percentage of all net sales."""
    return _share(sales, "Sub_Product", "sub_product")


# -- stock totals ------------------------------------------------------------

def _stock_by(stock: DataFrame, column: str, label: str, measure: str, out: str,
              ordered: bool = True) -> DataFrame:
    groups = group_folded(per_spelling(stock, column, measure), [(column, label)], [F.sum(measure).alias(out)])
    if ordered:
        groups = groups.orderBy(F.col(out).desc_nulls_last(), F.col(label).asc_nulls_first())
    return groups


def stock_units_by_branch(stock: DataFrame) -> DataFrame:
    return _stock_by(stock, "Branch", "branch", "Available_stock_qty", "stock_units")


def stock_value_by_branch(stock: DataFrame) -> DataFrame:
    return _stock_by(stock, "Branch", "branch", "Available_stock_value", "stock_value")


def stock_units_by_distributor(stock: DataFrame) -> DataFrame:
    """Units per distributor found in the branch name; no distributor is a group."""
    return _stock_by(stock, "Distributor", "distributor", "Available_stock_qty",
                     "stock_units", ordered=False)


# -- repeat customers --------------------------------------------------------

def customer_lines(sales: DataFrame) -> DataFrame:
    """Per folded customer name: qualifying line count and net sales.

    The null-name group counts 0 lines (``COUNT`` of the name), so it is
    never a repeat customer but still counts as a customer.
    """
    return (sales.groupBy(fold(F.col("Customer_Name")).alias("_customer"))
            .agg(F.count("Customer_Name").alias("lines"),
                 F.sum("Net_Sales").alias("net_sales")))


def repeat_customer_rate(sales: DataFrame, start="2022-01-01", end="2022-12-31") -> DataFrame:
    """Customers with more than one line in the period, over all its customers."""
    per = customer_lines(in_period(sales, start, end))
    return per.agg(F.count_if(F.col("lines") > 1).alias("repeat_customers"),
                   F.count(F.lit(1)).alias("total_customers")) \
        .withColumn("percentage", percent_of(F.col("repeat_customers"), F.col("total_customers")))


def repeat_customer_sales_share(sales: DataFrame, start="2022-01-01", end="2022-12-31") -> DataFrame:
    """Share of the period's net sales that comes from repeat customers."""
    per = customer_lines(in_period(sales, start, end))
    out = per.agg(F.sum(F.when(F.col("lines") > 1, F.col("net_sales"))).alias("repeat_net_sales"),
                  F.sum("net_sales").alias("total_net_sales"))
    return out.withColumn("percentage",
                          ratio(F.col("repeat_net_sales"), F.col("total_net_sales")) * F.lit(100.0))


# -- employees ---------------------------------------------------------------

def by_employee(sales: DataFrame, employees: DataFrame, measure: str, out: str) -> DataFrame:
    """Sum of ``measure`` per seller code and roster name, largest first.

    Every roster row whose code matches a seller (ignoring case and trailing
    spaces) joins all of that seller's lines, so a code listed twice counts
    twice; sellers missing from the roster keep a null name. Sales are
    aggregated per seller before the join, so only one row per seller meets
    the roster.
    """
    per_seller = (per_spelling(sales, "Sales_person", measure)
                  .groupBy(fold(F.col("Sales_person")).alias("_seller"))
                  .agg(F.min("Sales_person").alias("sales_person"),
                       F.sum(measure).alias("_total")))
    roster = (employees.where(F.col("EMPLOYEE_CODE").isNotNull())
              .groupBy(fold(F.col("EMPLOYEE_CODE")).alias("_code"),
                       fold(F.col("EMPLOYEE_NAME")).alias("_name"))
              .agg(F.min("EMPLOYEE_NAME").alias("employee_name"),
                   F.count(F.lit(1)).alias("_copies")))
    joined = per_seller.join(checked_broadcast(roster),
                             F.col("_seller") == F.col("_code"), "left")
    total = F.col("_total") * F.coalesce(F.col("_copies"), F.lit(1))
    return (joined.select("sales_person", "employee_name", total.alias(out))
            .orderBy(F.col(out).desc_nulls_last(), F.col("sales_person").asc_nulls_first(),
                     F.col("employee_name").asc_nulls_first()))


def sales_value_by_employee(sales: DataFrame, employees: DataFrame) -> DataFrame:
    return by_employee(sales, employees, "Net_Sales", "net_sales")


def net_profit_by_employee(sales: DataFrame, employees: DataFrame) -> DataFrame:
    return by_employee(sales, employees, "Net_Profit", "net_profit")


def sales_volume_by_employee(sales: DataFrame, employees: DataFrame) -> DataFrame:
    return by_employee(sales, employees, "Sales_unit", "sales_units")


# -- inventory ---------------------------------------------------------------

def _branch_ratio(sales: DataFrame, stock: DataFrame, sales_measure: str, stock_measure: str,
                  names: tuple[str, str, str], scale: float) -> DataFrame:
    sold, held, result = names
    lines = F.sum("_count")
    per_sales = group_folded(per_spelling(sales, "Branch", sales_measure), [("Branch", "branch")],
                             [F.when(lines > 0, F.sum(sales_measure).cast("double") / lines).alias(sold)], keep_keys=True)
    per_stock = (stock.where(F.col("Branch").isNotNull())
                 .groupBy(fold(F.col("Branch")).alias("_stock_key"))
                 .agg(exact_mean(stock_measure).alias(held)))
    joined = per_sales.join(per_stock, F.col(key_name("branch")) == F.col("_stock_key"), "left")
    return (joined.select("branch", sold, held,
                          ratio(F.col(sold), F.col(held), scale).alias(result))
            .orderBy(F.col(result).desc_nulls_last(), F.col("branch").asc_nulls_first()))


def inventory_turnover(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Per sales branch: mean net sales per line over mean stock value per row."""
    return _branch_ratio(sales, stock, "Net_Sales", "Available_stock_value",
                         ("avg_net_sales", "avg_inventory", "inventory_turnover"), 1.0)


def days_of_inventory(sales: DataFrame, stock: DataFrame, days: int = 30) -> DataFrame:
    """Per sales branch: mean units sold per line over mean units in stock, times
    ``days``. This is sold over stock, as the dashboard defines it, not the
    more common stock over daily sales (see ``stock_cover_days`` for that)."""
    return _branch_ratio(sales, stock, "Sales_unit", "Available_stock_qty",
                         ("avg_units_sold", "avg_units_available", "days_of_inventory"),
                         float(days))


def obsolete_inventory_rate(stock: DataFrame) -> DataFrame:
    """Per snapshot month: obsolete value over the truncated mean stock value.

    A plain fraction, not a percentage; it can exceed 1.
    """
    return (stock.groupBy(month_start(F.col("Date_Updated")).alias("month"))
            .agg(F.sum("Value_obsoleted").alias("obsolete_value"),
                 truncated_mean("Available_stock_value").alias("avg_stock_value"))
            .withColumn("rate", ratio(F.col("obsolete_value"), F.col("avg_stock_value")))
            .orderBy(F.col("month").asc_nulls_first()))


def forecast_error_by_month(sales: DataFrame) -> DataFrame:
    """Per month: total units, total forecast and the error of the two totals
    as a percentage of actual units (line errors cancel within a month)."""
    return (sales.groupBy(month_start(F.col("Transaction_date")).alias("month"))
            .agg(F.sum("Sales_unit").cast("double").alias("sales_units"),
                 F.sum("Forecasted_Sales_unit").cast("double").alias("forecast_units"))
            .withColumn("mape", absolute_percent_error(F.col("sales_units"), F.col("forecast_units")))
            .orderBy(F.col("month").asc_nulls_first()))


# -- one-row summary ---------------------------------------------------------

def kpi_snapshot(spark: SparkSession, sales: DataFrame, stock: DataFrame) -> DataFrame:
    """The headline figures in one row, each from its own metric query."""
    parts = {
        "cycle_time_month": cycle_time_month(sales),
        "cycle_time_latest": cycle_time_latest(sales),
        "net_profit_period": net_profit_period(sales),
        "net_profit_latest": net_profit_latest(sales),
        "gross_profit_period": gross_profit_period(sales),
        "gross_profit_latest": gross_profit_latest(sales),
        "repeat_customer_pct": repeat_customer_rate(sales).select("percentage"),
        "repeat_sales_pct": repeat_customer_sales_share(sales).select("percentage"),
        "total_net_sales": sales.agg(F.sum("Net_Sales")),
        "total_stock_value": stock.agg(F.sum("Available_stock_value")),
    }
    return spark.range(1).select(*[df.scalar().alias(name) for name, df in parts.items()])
