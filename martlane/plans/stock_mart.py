"""The stock mart: two distributor stock feeds pruned, stacked and enriched.

Unlike the sales mart, the distributor of a stock row comes from its branch
name (the distributor name it contains) and the product from the sub-product
lookup table. Neither lookup adds or removes rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.functions.text import fold, formatted_key, strip_suffix
from martlane.operators.keys import content_order, number_rows, require_unique_key
from martlane.operators.lookups import checked_broadcast, first_match_table, names_contained, update_from_lookup
from martlane.plans.sales_mart import failed_text_column
from martlane.sources.feeds import APL_STOCK, KFTD_STOCK, StockFeed, check_columns
from martlane.sources.tables import Scratch, publish_table, stage

STOCK_ROW_COLUMNS = ["Product", "Sub_Product", "Branch", "Distributor",
                     "Available_stock_qty", "Available_stock_value", "Exp_date",
                     "Date_Updated", "Value_obsoleted"]
STOCK_TEXT_LIMITS = (("Product", 50), ("Sub_Product", 50), ("Branch", 50),
                     ("Distributor", 50))
STOCK_TABLE = "stock_mart"
STOCK_QUARANTINE_TABLE = "stock_mart_quarantine"
KEY_PREFIX = "StockEtn_"
KEY_WIDTH = 5
FEED_KEY_WIDTH = 4


def prune_stock(raw: DataFrame, feed: StockFeed) -> DataFrame:
    """Drop the descriptive columns the mart does not keep.

    For a feed whose item text carries a pack suffix, the stripped name is
    added as the feed's sub-product column before the text itself is dropped.
    """
    check_columns(raw, feed.schema, feed.table)
    out = raw
    if feed.suffix_length:
        out = out.withColumn(feed.sub_product, strip_suffix(F.col(feed.item), feed.suffix_length))
    return out.drop(*feed.dropped)


def prepare_stock(raw: DataFrame, feed: StockFeed, scratch: Scratch) -> DataFrame:
    """Pruned feed with a gap-free feed number and its formatted key.

    The numbering order depends only on row contents, never on how the data
    is split.
    """
    pruned = prune_stock(raw, feed)
    numbered = number_rows(pruned, content_order(pruned), feed.number_column, scratch)
    return numbered.withColumn(
        feed.id_column, formatted_key(feed.key_prefix, F.col(feed.number_column), FEED_KEY_WIDTH))


def map_stock(pruned: DataFrame, feed: StockFeed) -> DataFrame:
    """Rename a pruned feed's columns to the stock mart's."""
    return pruned.select(
        F.col(feed.sub_product).alias("Sub_Product"),
        F.col(feed.branch).alias("Branch"),
        F.col(feed.qty).alias("Available_stock_qty"),
        F.col(feed.value).alias("Available_stock_value"),
        F.col(feed.expiry).alias("Exp_date"),
        F.col("Date_Updated"), F.col("Value_obsoleted"),
        F.lit(feed.rank).alias("_rank"))


def distributor_by_branch(stacked: DataFrame, distributors: DataFrame) -> DataFrame:
    """Branch value -> distributor whose name the branch contains (smallest)."""
    found = names_contained(stacked.select("Branch"), "Branch", distributors, "Distributor")
    return found.select(F.col("Branch").alias("_branch"), F.col("match").alias("_distributor"))


def stock_rows_flagged(apl_raw: DataFrame, kftd_raw: DataFrame, distributors: DataFrame,
                       sub_products: DataFrame) -> DataFrame:
    parts = [map_stock(prune_stock(raw, feed), feed)
             for raw, feed in ((apl_raw, APL_STOCK), (kftd_raw, KFTD_STOCK))]
    stacked = parts[0].unionByName(parts[1])
    by_branch = distributor_by_branch(stacked, distributors)
    with_dist = (stacked.join(checked_broadcast(by_branch), F.col("Branch") == F.col("_branch"), "left")
                 .withColumn("Distributor", F.col("_distributor"))
                 .drop("_branch", "_distributor"))
    products = first_match_table(sub_products, "Sub_Product", "Product", "_sp_key", "_product")
    with_product = update_from_lookup(with_dist, fold(F.col("Sub_Product")), products,
                                      "_sp_key", "_product", "Product")
    return (with_product.select(*STOCK_ROW_COLUMNS, "_rank")
            .withColumn("failed_column", failed_text_column(STOCK_TEXT_LIMITS)))


def stock_mart_rows(apl_raw: DataFrame, kftd_raw: DataFrame, distributors: DataFrame,
                    sub_products: DataFrame) -> DataFrame:
    """The stock mart's rows without keys, quarantined rows left out."""
    flagged = stock_rows_flagged(apl_raw, kftd_raw, distributors, sub_products)
    return flagged.where(F.col("failed_column") == "").select(*STOCK_ROW_COLUMNS)


def add_stock_keys(rows: DataFrame, scratch: Scratch, start: int | Column = 1) -> DataFrame:
    payload = rows.select("_rank", *STOCK_ROW_COLUMNS)
    order = content_order(payload.drop("_rank"), leading=[F.col("_rank")])
    numbered = number_rows(payload, order, "Stock_number", scratch, start=start)
    return numbered.select(
        formatted_key(KEY_PREFIX, F.col("Stock_number"), KEY_WIDTH).alias("ID_Stock"),
        "Stock_number", *STOCK_ROW_COLUMNS)


def keyed_stock_mart(apl_raw: DataFrame, kftd_raw: DataFrame, distributors: DataFrame,
                     sub_products: DataFrame, scratch: Scratch) -> DataFrame:
    """Stock mart rows with ``Stock_number`` (APL rows first) and ``ID_Stock``."""
    flagged = stock_rows_flagged(apl_raw, kftd_raw, distributors, sub_products)
    return add_stock_keys(flagged.where(F.col("failed_column") == ""), scratch)


def build_stock_mart(apl_raw: DataFrame, kftd_raw: DataFrame, distributors: DataFrame,
                     sub_products: DataFrame, target_dir: str | None = None) -> DataFrame:
    """Build, check and publish the keyed stock mart; returns the published table."""
    spark = apl_raw.sparkSession
    scratch = Scratch(spark, "stock")
    try:
        flagged = stage(stock_rows_flagged(apl_raw, kftd_raw, distributors, sub_products),
                        scratch, "flagged")
        publish_table(flagged.where(F.col("failed_column") != "").drop("_rank"),
                      STOCK_QUARANTINE_TABLE, target_dir)
        mart = add_stock_keys(flagged.where(F.col("failed_column") == ""), scratch)
        published = publish_table(mart, STOCK_TABLE, target_dir,
                                  check=lambda t: require_unique_key(t, ["ID_Stock"], STOCK_TABLE))
    finally:
        scratch.cleanup()
    return published


def branch_distributors(apl_raw: DataFrame, kftd_raw: DataFrame,
                        distributors: DataFrame) -> DataFrame:
    """Every distinct branch text of both stock feeds with the distributor it
    names and how many distinct distributor names it contains."""
    branches = (apl_raw.select(F.col(APL_STOCK.branch).alias("branch"))
                .unionByName(kftd_raw.select(F.col(KFTD_STOCK.branch).alias("branch"))))
    found = names_contained(branches, "branch", distributors, "Distributor")
    return found.select("branch", F.col("match").alias("distributor"), "matches")
