"""Sub-products get a class also where there is nothing to share out."""

from martlane.plans.sales_trends import abc_classification


def test_zero_total_gives_class_c(spark):
    sales = spark.createDataFrame([("A", 5), ("B", -5)], "Sub_Product string, Net_Sales long")
    assert [(r.sub_product, r.cum_share, r["class"]) for r in abc_classification(sales).collect()] == [
        ("A", None, "C"), ("B", None, "C")]
