"""Data-quality profiles of the raw feeds and lookups.

Each profile is one aggregation pass over a feed: every check is a boolean
column and the pass counts the rows failing each, then unpivots to one row
per distributor and check, so all checks are always reported (0 when none
fail).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.text import fold, longer_than, strip_suffix
from martlane.functions.timeparts import time_is_valid
from martlane.operators.keys import row_fingerprint
from martlane.operators.lookups import checked_broadcast, first_match_table, names_contained
from martlane.plans.sales_mart import TEXT_LIMITS, derive_product
from martlane.plans.stock_mart import STOCK_TEXT_LIMITS
from martlane.sources.feeds import APL_SALES, APL_STOCK, KFTD_SALES, KFTD_STOCK, check_columns


def _repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row value with ``_extra``: its copies beyond the
    first (a value occurring k times has k - 1)."""
    return df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_extra"))


def _unpivot(counts: DataFrame, distributor: str, checks: list[str]) -> DataFrame:
    stack = ", ".join(f"'{c}', `{c}`" for c in checks)
    return counts.select(F.lit(distributor).alias("distributor"),
                         F.expr(f"stack({len(checks)}, {stack}) AS (`check`, `rows`)"))


SALES_CHECKS = ["no_transaction_date", "bad_transaction_time", "bad_manuf_time", "no_seller",
                "overlong_text", "negative_units", "repeated_row"]


def _sales_feed_profile(raw: DataFrame, feed) -> DataFrame:
    check_columns(raw, feed.schema, feed.table)
    item = strip_suffix(F.col("ITEM_NAME"), feed.suffix_length) if feed.suffix_length else F.col("ITEM_NAME")
    mart_text = {"Customer_Name": F.col("CUSTOMER_NAME"), "Sales_person": F.col("SALES_PERSON"),
                 "Product": derive_product(item), "Sub_Product": item, "Branch": F.col("BRANCH"),
                 "Distributor": F.lit(feed.distributor)}
    overlong = None
    for col, limit in TEXT_LIMITS:
        cond = longer_than(mart_text[col], limit)
        overlong = cond if overlong is None else (overlong | cond)
    flags = {
        "no_transaction_date": F.col(feed.date).isNull(),
        "bad_transaction_time": ~time_is_valid(F.col(feed.time)),
        "bad_manuf_time": F.col(feed.manuf_date).isNull() | ~time_is_valid(F.col(feed.manuf_time)),
        "no_seller": F.col("SALES_PERSON").isNull(),
        "overlong_text": overlong,
        "negative_units": F.coalesce(F.col(feed.units) < 0, F.lit(False)),
    }
    failed = sum((F.when(cond, 1 << i).otherwise(0) for i, cond in enumerate(flags.values())), F.lit(0))
    grouped = _repeats(raw.select(failed.alias("_failed"), *row_fingerprint([c for c, _ in feed.schema])))
    w = F.col("_extra") + 1
    aggs = [F.sum(F.when(F.col("_failed").bitwiseAND(F.lit(1 << i)) != 0, w).otherwise(0)).cast("long").alias(name)
            for i, name in enumerate(flags)]
    aggs.append(F.sum("_extra").cast("long").alias("repeated_row"))
    counts = grouped.agg(*aggs).na.fill(0)
    return _unpivot(counts, feed.distributor, SALES_CHECKS)


def validate_sales_feeds(apl_raw: DataFrame, kftd_raw: DataFrame) -> DataFrame:
    """Failing rows per distributor and check over both raw sales feeds.

    Identical rows are grouped first, so the repeated-row check and all
    other checks share one aggregation and a heavily repeated row costs one
    grouped row. A row is grouped by its 128-bit fingerprint and failed checks,
    so tasks hold a few numbers per row instead of its texts.
    """
    return _sales_feed_profile(apl_raw, APL_SALES).unionByName(_sales_feed_profile(kftd_raw, KFTD_SALES))


STOCK_CHECKS = ["no_date_updated", "negative_qty", "overlong_text", "no_distributor", "no_product",
                "repeated_row"]


def validate_stock_feeds(apl_raw: DataFrame, kftd_raw: DataFrame, distributors: DataFrame,
                         sub_products: DataFrame) -> DataFrame:
    """Failing rows per feed and check over both raw stock feeds."""
    products = first_match_table(sub_products, "Sub_Product", "Product", "_sp_key", "_product")
    out = None
    for raw, feed in ((apl_raw, APL_STOCK), (kftd_raw, KFTD_STOCK)):
        check_columns(raw, feed.schema, feed.table)
        cols = [c for c, _ in feed.schema]
        grouped = _repeats(raw.select(*cols))
        mapped = grouped.withColumn("_sub", strip_suffix(F.col(feed.item), feed.suffix_length)
                                    if feed.suffix_length else F.col(feed.item))
        found = names_contained(raw.select(F.col(feed.branch).alias("_br")), "_br", distributors,
                                "Distributor")
        mapped = (mapped.join(checked_broadcast(found.select("_br", F.col("match").alias("_dist"))),
                              F.col(feed.branch) == F.col("_br"), "left")
                  .join(checked_broadcast(products), fold(F.col("_sub")) == F.col("_sp_key"), "left"))
        overlong = None
        text = {"Product": F.col("_product"), "Sub_Product": F.col("_sub"),
                "Branch": F.col(feed.branch), "Distributor": F.col("_dist")}
        for col, limit in STOCK_TEXT_LIMITS:
            cond = longer_than(text[col], limit)
            overlong = cond if overlong is None else (overlong | cond)
        w = F.col("_extra") + 1
        flags = {
            "no_date_updated": F.col("Date_Updated").isNull(),
            "negative_qty": F.coalesce(F.col(feed.qty) < 0, F.lit(False)),
            "overlong_text": overlong,
            "no_distributor": F.col("_dist").isNull(),
            "no_product": F.col("_product").isNull(),
        }
        aggs = [F.sum(F.when(c, w).otherwise(0)).cast("long").alias(n) for n, c in flags.items()]
        aggs.append(F.sum("_extra").cast("long").alias("repeated_row"))
        part = _unpivot(mapped.agg(*aggs).na.fill(0), feed.distributor, STOCK_CHECKS)
        out = part if out is None else out.unionByName(part)
    return out


def product_lookup_gaps(sales_rows: DataFrame, stock_rows: DataFrame,
                        sub_products: DataFrame) -> DataFrame:
    """Sub-products of either mart (before quarantine) that the lookup cannot
    resolve, with the rows each affects."""
    known = (sub_products.where(F.col("Sub_Product").isNotNull())
             .select(fold(F.col("Sub_Product")).alias("_k")).distinct())
    s = (sales_rows.where(F.col("Sub_Product").isNotNull())
         .groupBy(fold(F.col("Sub_Product")).alias("_k"))
         .agg(F.min("Sub_Product").alias("_ls"), F.count(F.lit(1)).alias("sales_rows")))
    t = (stock_rows.where(F.col("Sub_Product").isNotNull())
         .groupBy(fold(F.col("Sub_Product")).alias("_k"))
         .agg(F.min("Sub_Product").alias("_lt"), F.count(F.lit(1)).alias("stock_rows")))
    both = s.join(t, "_k", "full").join(checked_broadcast(known), "_k", "left_anti")
    zero = F.lit(0).cast("long")
    return both.select(F.least("_ls", "_lt").alias("sub_product"),
                       F.coalesce("sales_rows", zero).alias("sales_rows"),
                       F.coalesce("stock_rows", zero).alias("stock_rows"))


def roster_gaps(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Seller codes of the sales mart that match no roster employee."""
    codes = (employees.where(F.col("EMPLOYEE_CODE").isNotNull())
             .select(fold(F.col("EMPLOYEE_CODE")).alias("_k")).distinct())
    per = (sales.groupBy(fold(F.col("Sales_person")).alias("_k"))
           .agg(F.min("Sales_person").alias("sales_person"), F.count(F.lit(1)).alias("rows"),
                F.sum("Net_Sales").alias("net_sales")))
    return per.join(checked_broadcast(codes), "_k", "left_anti").drop("_k")


def lookup_key_violations(employees: DataFrame, distributors: DataFrame,
                          sub_products: DataFrame) -> DataFrame:
    """Null or repeated keys of the three lookup tables."""
    out = None
    for name, df, key in (("employee_roster", employees, "EMPLOYEE_CODE"),
                          ("distributor_list", distributors, "Distributor"),
                          ("sub_product_list", sub_products, "Sub_Product")):
        per = (df.groupBy(fold(F.col(key)).alias("_k"))
               .agg(F.min(key).alias("key_value"), F.count(F.lit(1)).alias("rows"),
                    F.count_distinct(key).alias("spellings")))
        bad = per.where(F.col("_k").isNull() | (F.col("rows") > 1))
        part = bad.select(F.lit(name).alias("lookup"), "key_value", "rows", "spellings")
        out = part if out is None else out.unionByName(part)
    return out


def branch_coverage(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Branches with sales only, stock only, or both."""
    s = (sales.where(F.col("Branch").isNotNull()).groupBy(fold(F.col("Branch")).alias("_k"))
         .agg(F.min("Branch").alias("_ls"), F.count(F.lit(1)).alias("sales_rows")))
    t = (stock.where(F.col("Branch").isNotNull()).groupBy(fold(F.col("Branch")).alias("_k"))
         .agg(F.min("Branch").alias("_lt"), F.count(F.lit(1)).alias("stock_rows")))
    zero = F.lit(0).cast("long")
    both = s.join(t, "_k", "full")
    status = (F.when(F.col("_ls").isNotNull() & F.col("_lt").isNotNull(), "both")
              .when(F.col("_ls").isNotNull(), "sales_only").otherwise("stock_only"))
    return both.select(F.least("_ls", "_lt").alias("branch"),
                       F.coalesce("sales_rows", zero).alias("sales_rows"),
                       F.coalesce("stock_rows", zero).alias("stock_rows"), status.alias("status"))
