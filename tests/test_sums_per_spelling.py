"""Figures by name are summed per exact spelling before names are folded."""

import pytest

from martlane.plans import metrics

SALES = [("Jakarta", "s1", 10), ("JAKARTA ", "S1", 5), ("Jakarta", None, None), (None, "s2", 7), ("Bogor", "s2", None)]


def _sorts_lines(df):
    """Whether the lines themselves, and not only their sums, are sorted to be aggregated."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    lowest = [line for line in plan.splitlines() if "Aggregate(" in line][-1]
    return "SortAggregate" in lowest


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(SALES, "Branch string, Sales_person string, Net_Sales long")


def test_shares_and_turnover_by_branch(spark, sales):
    stock = spark.createDataFrame([("jakarta", 3), ("Jakarta", 2)], "Branch string, Available_stock_value long")
    turnover = metrics.inventory_turnover(sales, stock)
    assert [tuple(r) for r in turnover.collect()] == [("JAKARTA ", 7.5, 2.5, 3.0), (None, 7.0, None, None), ("Bogor", None, None, None)]
    shares = metrics.sales_share_by_branch(sales)
    assert [(r.branch, r.net_sales) for r in shares.collect()] == [("JAKARTA ", 15), (None, 7), ("Bogor", None)]
    assert not _sorts_lines(shares)


def test_sales_by_employee(spark, sales):
    roster = spark.createDataFrame([("S1", "Ana"), ("s1 ", "Ana")], "EMPLOYEE_CODE string, EMPLOYEE_NAME string")
    found = metrics.sales_value_by_employee(sales, roster)
    assert [tuple(r) for r in found.collect()] == [("S1", "Ana", 30), ("s2", None, 7), (None, None, None)]
    per_seller = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [Sales_person#" in per_seller
