"""Both marts as facts around shared dimensions.

A dimension lists its members once for both marts, so a filter on a branch, a
sub-product or a date selects sales and stock together. Names that differ only
in case or trailing spaces are one member, and null is a member of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.text import fold
from martlane.operators.keys import KeyViolation, number_rows
from martlane.operators.lookups import checked_broadcast
from martlane.sources.tables import Scratch, publish_table, stage

# Columns of the sales and of the stock mart that each dimension stands for.
SALES_DIMENSIONS = {"branch": "Branch", "sub_product": "Sub_Product", "customer": "Customer_Name",
                    "seller": "Sales_person", "date": "Transaction_date"}
STOCK_DIMENSIONS = {"branch": "Branch", "sub_product": "Sub_Product", "date": "Date_Updated"}


def _spellings(mart: DataFrame, dimensions: dict[str, str], count: str) -> DataFrame:
    """Rows per dimension and spelling, from one pass over the mart."""
    values = F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("spelling"))
                       for name, column in dimensions.items()))
    return mart.select(F.inline(values)).groupBy("dimension", "spelling").agg(F.count(F.lit(1)).alias(count))


def dimension_members(sales: DataFrame, stock: DataFrame, scratch: Scratch) -> DataFrame:
    """Every member with its smallest spelling, a key that is unique over all
    dimensions, and its rows in both marts; ``_folded`` is what its spellings
    have in common."""
    both = _spellings(sales, SALES_DIMENSIONS, "sales_rows").unionByName(
        _spellings(stock, STOCK_DIMENSIONS, "stock_rows"), allowMissingColumns=True)
    members = both.groupBy("dimension", fold(F.col("spelling")).alias("_folded")).agg(
        F.min("spelling").alias("member"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sales_rows", "stock_rows")))
    order = [F.col("dimension"), F.xxhash64("_folded"), "_folded"]
    return number_rows(stage(members, scratch, "members"), order, "member_key", scratch)


def fact_rows(mart: DataFrame, members: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """The mart with a member key in place of each dimension's column."""
    facts = mart
    for name, column in dimensions.items():
        keys = members.where(F.col("dimension") == name).select(
            F.col("_folded").alias(f"_{name}"), F.col("member_key").alias(f"{name}_key"))
        facts = facts.join(checked_broadcast(keys), fold(F.col(column).cast("string")).eqNullSafe(F.col(f"_{name}")), "left")
    return facts.drop(*dimensions.values(), *(f"_{name}" for name in dimensions))


def _require_members(dimensions: dict[str, str], rows: int):
    def check(facts: DataFrame) -> None:
        found = facts.agg(F.count(F.lit(1)), *(F.count(f"{name}_key") for name in dimensions)).first()
        if set(found) != {rows}:
            raise KeyViolation(f"{rows} mart rows give {found[0]} facts, with members for {found[1:]}")
    return check


def build_star_schema(sales: DataFrame, stock: DataFrame, target_dir: str | None = None) -> DataFrame:
    """Publish ``dim_<name>`` tables and the ``sales_facts`` and ``stock_facts``
    that refer to them, and return all members.

    A fact table is published only if each row of its mart is in it once and
    finds exactly one member in every dimension.
    """
    scratch = Scratch(sales.sparkSession, "star")
    try:
        members = stage(dimension_members(sales, stock, scratch), scratch, "keyed")
        for name in SALES_DIMENSIONS:
            publish_table(members.where(F.col("dimension") == name).select("member_key", "member"), f"dim_{name}", target_dir)
        for mart, dimensions, table in ((sales, SALES_DIMENSIONS, "sales_facts"), (stock, STOCK_DIMENSIONS, "stock_facts")):
            publish_table(fact_rows(mart, members, dimensions), table, target_dir, check=_require_members(dimensions, mart.count()))
        return publish_table(members.select("dimension", "member", "member_key", "sales_rows", "stock_rows"), "dim_members", target_dir)
    finally:
        scratch.cleanup()
