"""Published marts: keys, quarantine, rebuild after a stopped run, append."""

import datetime as dt

from martlane import entrypoints as ep


def _rows(df, cols):
    return sorted(map(repr, df.select(*cols).collect()))


def test_outlet_figures_are_summed_per_spelling_before_names_are_folded(spark, sf0001, target):
    plan = ep.link_sales_to_outlets(spark, sf0001, target)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [Customer_Name#" in plan


def _all_dense(table):
    files = table.inputFiles()
    return bool(files) and all(f.endswith(".zstd.parquet") for f in files)


def test_facts_and_dimensions_are_stored_densely(spark, sf0001, target):
    ep.build_star_schema(spark, sf0001, target)
    assert all(_all_dense(spark.table(name)) for name in ("sales_facts", "stock_facts", "dim_members", "stock_mart"))


def test_months_of_the_sales_mart_are_stored_densely(spark, sf0001, target):
    assert _all_dense(ep.build_sales_mart(spark, sf0001, target))
