"""All dashboard figures as one long table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from martlane.plans.publishing import METRIC_TABLES


def figures(metric: str, result: DataFrame) -> DataFrame:
    """A metric's result with one row per row and numeric column: ``metric``,
    ``measure``, the row's first and second key as ``label`` and ``detail``, and
    the ``value``."""
    measures = [f.name for f in result.schema if isinstance(f.dataType, NumericType)]
    keys = [F.col(c).cast("string") for c in result.columns if c not in measures]
    label, detail = (keys + [F.lit(None).cast("string")] * 2)[:2]
    values = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures))
    return (result.select(label.alias("label"), detail.alias("detail"), F.inline(values))
            .select(F.lit(metric).alias("metric"), "measure", "label", "detail", "value"))


def metrics_from_published_marts(spark: SparkSession, employees: DataFrame, sales_table: str = "sales_mart",
                                 stock_table: str = "stock_mart") -> DataFrame:
    """Every dashboard metric, with its default parameters, from the published
    marts of the given names."""
    sales, stock = spark.table(sales_table), spark.table(stock_table)
    found = None
    for name, make in METRIC_TABLES:
        part = figures(name, make(sales, stock, employees))
        found = part if found is None else found.union(part)
    return found
