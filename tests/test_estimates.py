"""Sketch-based queries stay within their stated error bounds against exact
counts, and the KPI row equals the separate metric queries."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlane import entrypoints as ep


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


def test_lead_time_quantiles_within_rank_error(spark, folder):
    rows = ep.sales_rows(spark, folder).where(F.col("Lead_time").isNotNull())
    values = {}
    for r in rows.select("Distributor", "Lead_time").collect():
        values.setdefault(r.Distributor, []).append(r.Lead_time)
    got = ep.approx_lead_time_quantiles(spark, folder).collect()
    assert {r.distributor for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.distributor])
        n = len(vals)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            target = math.ceil(p * n)
            not_above = sum(1 for x in vals if x <= v)
            below = sum(1 for x in vals if x < v)
            slack = 0.01 * n
            assert below <= target + slack and not_above >= target - slack


def test_heavy_hitters_within_bounds(spark, folder):
    rows = ep.sales_rows(spark, folder)
    total = rows.count()
    exact = Counter()
    labels = {}
    for r in rows.select("Customer_Name").collect():
        key = None if r.Customer_Name is None else r.Customer_Name.rstrip(" ").lower()
        exact[key] += 1
        if r.Customer_Name is not None and (key not in labels or r.Customer_Name < labels[key]):
            labels[key] = r.Customer_Name
    got = {r.customer: r.est_lines for r in ep.approx_top_customers(spark, folder).collect()}
    by_label = {labels.get(k): c for k, c in exact.items()}
    for key, count in exact.items():
        if count > 0.011 * total:
            assert labels.get(key) in got
    for label, est in got.items():
        assert by_label[label] >= 0.009 * total
        assert abs(est - by_label[label]) <= 0.001 * total


def test_distinct_customer_estimates_within_bounds(spark, folder):
    rows = (ep.sales_rows(spark, folder)
            .where(F.col("Customer_Name").isNotNull() & F.col("Transaction_date").isNotNull()))
    exact = (rows.groupBy(F.lower(F.rtrim("Branch")).alias("_b"),
                          F.trunc("Transaction_date", "month").alias("month"))
             .agg(F.min("Branch").alias("branch"),
                  F.count_distinct(F.lower(F.rtrim("Customer_Name"))).alias("exact"),
                  F.count(F.lit(1)).alias("lines")))
    truth = {(r._b, r.month): (r.exact, r.lines) for r in exact.collect()}
    got = ep.approx_distinct_customers(spark, folder).collect()
    assert len(got) == len(truth)
    for r in got:
        key = (None if r.branch is None else r.branch.rstrip(" ").lower(), r.month)
        customers, lines = truth[key]
        assert r.lines == lines
        assert abs(r.customers - customers) <= (2 if customers < 40 else 0.05 * customers)


def test_kpi_snapshot_equals_the_metric_queries(spark, folder):
    row = ep.kpi_snapshot(spark, folder).collect()
    assert len(row) == 1
    row = row[0]
    one = lambda name, col: getattr(ep, name)(spark, folder).first()[col]
    assert row.cycle_time_month == one("cycle_time_month", "avg_cycle_time")
    assert row.cycle_time_latest == one("cycle_time_latest", "avg_cycle_time")
    for name in ("net_profit_period", "net_profit_latest"):
        assert getattr(row, name) == one(name, "net_profit")
    for name in ("gross_profit_period", "gross_profit_latest"):
        assert getattr(row, name) == one(name, "gross_profit")
    assert row.repeat_customer_pct == one("repeat_customer_rate", "percentage")
    assert row.repeat_sales_pct == one("repeat_customer_sales_share", "percentage")
    assert row.total_net_sales == ep.sales_rows(spark, folder).agg(F.sum("Net_Sales")).first()[0]
    assert row.total_stock_value == ep.stock_rows(spark, folder).agg(
        F.sum("Available_stock_value")).first()[0]
