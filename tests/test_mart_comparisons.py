"""Expiry projection, star schema, version changes and the figures table
against plain Python."""

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from martlane import entrypoints as ep
from martlane.plans.dashboard import figures
from martlane.plans.expiry import expiry_loss_projection
from martlane.plans.star_schema import SALES_DIMENSIONS

DAY = dt.date(2023, 6, 30)


def _left_day_by_day(lots, units_90d):
    """Units of each (days left, units) lot still there when it expires."""
    left = [Fraction(units) for _, units in lots]
    for day in range(max(days for days, _ in lots)):
        sold = Fraction(max(0, units_90d), 90)
        for i, (days, _) in enumerate(lots):
            if days > day:
                part = min(sold, left[i])
                left[i], sold = left[i] - part, sold - part
    return left


def test_expiry_equals_a_day_by_day_simulation(spark):
    stock, sales, expected = [], [], {}
    for n in range(60):
        product, rate = f"P{n}", (n * 37) % 300 - 40
        lots = sorted({(n * 13 + i * i * 17) % 160 - 20: 1 + (n * 7 + i * 31) % 90 for i in range(n % 6 + 1)}.items())
        stock += [("APL Kota", product, units, units * 10, DAY + dt.timedelta(days), DAY) for days, units in lots]
        sales.append(("apl kota ", product.lower(), rate, DAY))
        lots = [(max(0, days), units) for days, units in lots]
        expected[product] = [round(float(x), 2) for x in _left_day_by_day(lots, rate)]
    stock += [("APL Kota", "P0", None, 5, DAY, DAY), ("APL Kota", None, 9, 9, DAY, DAY), ("APL KOTA", "P1", 9, 9, DAY, dt.date(2022, 1, 31))]
    found = expiry_loss_projection(
        spark.createDataFrame(sales, "Branch string, Sub_Product string, Sales_unit long, Transaction_date date"),
        spark.createDataFrame(stock, "Branch string, Sub_Product string, Available_stock_qty long, Available_stock_value long, "
                                     "Exp_date date, Date_Updated date")).orderBy("exp_date").collect()
    got = {}
    for r in found:
        got.setdefault(r.sub_product, []).append(r.unsold_units)
        assert r.branch == "APL KOTA" and r.unsold_value == pytest.approx(10 * r.unsold_units)
    assert set(got) == set(expected)
    for product, units in expected.items():
        assert got[product] == pytest.approx(units, abs=0.011)


def test_star_schema_and_figures(spark, sf0001, target):
    members = ep.build_star_schema(spark, sf0001, target)
    sales, stock = spark.table("sales_mart"), spark.table("stock_mart")
    totals = members.groupBy("dimension").agg(F.sum("sales_rows"), F.sum("stock_rows"), F.count("*"), F.count_distinct("member_key"))
    for name, sold, held, rows, keys in totals.collect():
        assert sold == sales.count() and held == (0 if name in ("customer", "seller") else stock.count()) and rows == keys
    facts = spark.table("sales_facts")
    for name in SALES_DIMENSIONS:
        facts = facts.join(spark.table(f"dim_{name}").toDF(f"{name}_key", name), f"{name}_key")
    named = ["branch", "sub_product", "customer", "seller"]
    original = sales.select("ID_Sales", *(F.lower(F.rtrim(SALES_DIMENSIONS[c])) for c in named), F.col("Transaction_date").cast("string"))
    rebuilt = facts.select("ID_Sales", *(F.lower(F.rtrim(c)) for c in named), "date")
    assert sorted(map(repr, map(tuple, rebuilt.collect()))) == sorted(map(repr, map(tuple, original.collect())))

    found = ep.metrics_from_published_marts(spark, sf0001, target).collect()
    assert len({r.metric for r in found}) == 20
    for name in ("cycle_time_month", "sales_value_by_employee", "obsolete_inventory_rate", "days_of_inventory"):
        own = figures(name, getattr(ep, name)(spark, sf0001)).collect()
        assert sorted(map(str, own)) == sorted(str(r) for r in found if r.metric == name)
