"""Operational jobs around the published marts.

* :func:`rebuild_marts` rebuilds both marts from the untouched raw feeds and
  replaces each published mart as a whole. Any number of stopped runs before
  it leave at most unreferenced version folders behind, so a rerun yields
  exactly the marts of one clean run.
* :func:`refresh_dashboard_tables` rebuilds the marts and writes every
  dashboard metric as its own table.
* :func:`append_sales_batch` adds a new batch of feed rows to the published
  sales mart, continuing its numbering; a batch already loaded is skipped.
* :func:`replace_sales_period` replaces one distributor's month that was sent
  again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.operators.keys import fixed_splits, require_numbered_key
from martlane.plans import metrics
from martlane.plans import sales_mart as sm
from martlane.plans import stock_mart as st
from martlane.sources.feeds import SalesFeed
from martlane.sources.tables import Scratch, default_target, drop_table_if_exists, publish_table, stage
from martlane.sources.versions import (current_version, highest_number, month_part, publish_parts, read_version,
                                       root_of, version_parts, was_loaded, write_parts)

REPEAT_CUSTOMER_TABLE = "repeat_customer"


def rebuild_marts(apl_sales: DataFrame, kftd_sales: DataFrame, apl_stock: DataFrame,
                  kftd_stock: DataFrame, distributors: DataFrame, sub_products: DataFrame,
                  target_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Drop the derived repeat-customer table if present, then build and
    publish the stock mart and the sales mart. Returns (sales, stock)."""
    spark = apl_sales.sparkSession
    drop_table_if_exists(spark, REPEAT_CUSTOMER_TABLE)
    stock = st.build_stock_mart(apl_stock, kftd_stock, distributors, sub_products, target_dir)
    sales = build_sales_mart(apl_sales, kftd_sales, target_dir)
    return sales, stock


def _keyed_parts(flagged: DataFrame, root: str, scratch: Scratch, start: int) -> tuple[DataFrame, set, int]:
    """Number the rows that fit the mart from ``start`` and write them to
    new month folders, with their keys checked. Returns the rows, their parts
    and the highest number given out."""
    with fixed_splits(flagged.sparkSession):
        keyed = sm.add_sales_keys(flagged.where(F.col("failed_column") == ""), scratch, start=start)
        stored, parts = write_parts(keyed, root, "Transaction_date")
    rows = require_numbered_key(stored, "Sales_number", "ID_Sales", sm.sales_key(), sm.SALES_TABLE, start)
    return stored, parts, start + rows - 1


def _quarantine(flagged: DataFrame, table: str, target_dir: str | None) -> None:
    publish_table(flagged.where(F.col("failed_column") != "").drop("_rank"), table, target_dir)


def build_sales_mart(apl_raw: DataFrame, kftd_raw: DataFrame,
                     target_dir: str | None = None, batch_id: str = "initial") -> DataFrame:
    """Publish the keyed sales mart of both feeds, with ``batch_id`` recorded as
    its first load."""
    return publish_sales_rows(sm.sales_rows_flagged(apl_raw, kftd_raw), target_dir, batch_id)


def publish_sales_rows(rows: DataFrame, target_dir: str | None = None, batch_id: str = "initial") -> DataFrame:
    """Number the flagged ``rows`` and publish them as the whole sales mart, laid
    out by month; those with overlong text go to the quarantine table.

    ``rows`` is read several times, so it should be a plain view of the feeds or
    staged, and must not change meanwhile.
    """
    scratch = Scratch(rows.sparkSession, "sales")
    try:
        _quarantine(rows, sm.SALES_QUARANTINE_TABLE, target_dir)
        root = f"{target_dir or default_target(rows.sparkSession)}/{sm.SALES_TABLE}"
        mart, parts, highest = _keyed_parts(rows, root, scratch, start=1)
        return publish_parts(mart, sm.SALES_TABLE, root, parts, highest, batch_id)
    finally:
        scratch.cleanup()


def append_sales_batch(apl_batch: DataFrame, kftd_batch: DataFrame, batch_id: str,
                       target_dir: str | None = None) -> DataFrame:
    """Append feed rows of one batch to the published sales mart.

    Batch rows are prepared, mapped and quarantined like a full build and
    numbered from the mart's highest number plus one, APL rows first. They are
    written to folders of their own, so the work depends on the batch alone, and
    existing rows keep their numbers and files. A batch that was appended before
    is skipped.
    """
    spark = apl_batch.sparkSession
    name = sm.SALES_TABLE
    before = current_version(spark, name)
    if was_loaded(spark, name, batch_id):
        return read_version(spark, name, before)
    scratch = Scratch(spark, "append")
    try:
        flagged = sm.sales_rows_flagged(apl_batch, kftd_batch)
        _quarantine(flagged, f"{sm.SALES_QUARANTINE_TABLE}_{_safe(batch_id)}", target_dir)
        root = root_of(spark, name)
        batch, parts, highest = _keyed_parts(flagged, root, scratch, start=highest_number(spark, name) + 1)
        return publish_parts(batch, name, root, version_parts(spark, name, before) | parts, highest, batch_id)
    finally:
        scratch.cleanup()


def replace_sales_period(resent: DataFrame, feed: SalesFeed, year: int, month: int,
                         target_dir: str | None = None) -> DataFrame:
    """Replace a distributor's month in the published sales mart by the rows of
    ``resent``, that month as the distributor's ``feed`` has it now.

    Only the month's folder is written anew: the other distributor's rows are
    copied as they are, and the resent rows get new numbers above all that were
    ever used. Readers see the old month or the new one. Rows of another month,
    or without a date, are refused, as they would be counted twice.
    """
    spark = resent.sparkSession
    name, part = sm.SALES_TABLE, f"{year:04d}-{month:02d}"
    outside = resent.where(month_part(feed.date) != part).limit(1).collect()
    if outside:
        raise ValueError(f"rows outside {part} in a file for that month, such as {outside[0].asDict()}")
    before = current_version(spark, name)
    listed = version_parts(spark, name, before)
    old = {p for p in listed if p[1] == part}
    scratch = Scratch(spark, "replace")
    try:
        flagged = stage(sm.feed_rows_flagged(resent, feed), scratch, "flagged")
        _quarantine(flagged, f"{sm.SALES_QUARANTINE_TABLE}_{feed.distributor}_{_safe(part)}", target_dir)
        root = root_of(spark, name)
        new, parts, highest = _keyed_parts(flagged, root, scratch, start=highest_number(spark, name) + 1)
        others = read_version(spark, name, before, months=(part, part)).where(F.col("Distributor") != feed.distributor)
        _, kept = write_parts(others, root, "Transaction_date")
        return publish_parts(new, name, root, (listed - old) | parts | kept, highest, f"{feed.distributor} {part} {uuid.uuid4().hex}")
    finally:
        scratch.cleanup()


def _safe(text: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in text)


METRIC_TABLES = (
    ("cycle_time_month", lambda s, k, e: metrics.cycle_time_month(s)),
    ("cycle_time_latest", lambda s, k, e: metrics.cycle_time_latest(s)),
    ("net_profit_period", lambda s, k, e: metrics.net_profit_period(s)),
    ("net_profit_latest", lambda s, k, e: metrics.net_profit_latest(s)),
    ("gross_profit_period", lambda s, k, e: metrics.gross_profit_period(s)),
    ("gross_profit_latest", lambda s, k, e: metrics.gross_profit_latest(s)),
    ("sales_share_by_branch", lambda s, k, e: metrics.sales_share_by_branch(s)),
    ("sales_share_by_sub_product", lambda s, k, e: metrics.sales_share_by_sub_product(s)),
    ("stock_units_by_branch", lambda s, k, e: metrics.stock_units_by_branch(k)),
    ("stock_value_by_branch", lambda s, k, e: metrics.stock_value_by_branch(k)),
    ("stock_units_by_distributor", lambda s, k, e: metrics.stock_units_by_distributor(k)),
    ("repeat_customer_rate", lambda s, k, e: metrics.repeat_customer_rate(s)),
    ("repeat_customer_sales_share", lambda s, k, e: metrics.repeat_customer_sales_share(s)),
    ("sales_value_by_employee", lambda s, k, e: metrics.sales_value_by_employee(s, e)),
    ("net_profit_by_employee", lambda s, k, e: metrics.net_profit_by_employee(s, e)),
    ("sales_volume_by_employee", lambda s, k, e: metrics.sales_volume_by_employee(s, e)),
    ("inventory_turnover", lambda s, k, e: metrics.inventory_turnover(s, k)),
    ("days_of_inventory", lambda s, k, e: metrics.days_of_inventory(s, k)),
    ("obsolete_inventory_rate", lambda s, k, e: metrics.obsolete_inventory_rate(k)),
    ("forecast_error_by_month", lambda s, k, e: metrics.forecast_error_by_month(s)),
)


def refresh_dashboard_tables(apl_sales: DataFrame, kftd_sales: DataFrame, apl_stock: DataFrame,
                             kftd_stock: DataFrame, employees: DataFrame, distributors: DataFrame,
                             sub_products: DataFrame, target_dir: str | None = None) -> DataFrame:
    """Rebuild both marts (stock first), write each metric as its own table
    and report the row count of every table written.

    Metric results are small aggregates; each is written as a single file so
    a reader sees its rows in the metric's sort order.
    """
    spark = apl_sales.sparkSession
    sales_pub, stock_pub = rebuild_marts(apl_sales, kftd_sales, apl_stock, kftd_stock,
                                         distributors, sub_products, target_dir)
    counts = [("stock_mart", stock_pub.count()), ("sales_mart", sales_pub.count())]
    sales = sales_pub.drop("ID_Sales", "Sales_number")
    stock = stock_pub.drop("ID_Stock", "Stock_number")
    for name, make in METRIC_TABLES:
        written = publish_table(make(sales, stock, employees).coalesce(1), name, target_dir)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
