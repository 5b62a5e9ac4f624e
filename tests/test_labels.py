"""Names that differ in case or trailing spaces show one label in a result."""

import datetime as dt
from martlane.plans.sales_trends import net_sales_rollup
from martlane.plans.stock_views import current_stock_by_branch


def test_stock_rows_of_a_branch_share_its_label(spark):
    day = dt.date(2023, 1, 31)
    stock = spark.createDataFrame(
        [("KFTD Solo", "A 1", day, 2, 20), ("KFTD SOLO ", "B 1", day, 3, 30)],
        "Branch string, Sub_Product string, Date_Updated date, Available_stock_qty long, Available_stock_value long")
    got = sorted(map(tuple, current_stock_by_branch(stock).collect()))
    assert got == [("KFTD SOLO ", "A 1", day, 2, 20), ("KFTD SOLO ", "B 1", day, 3, 30)]
