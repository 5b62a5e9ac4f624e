"""Demand forecasts and an obsolescence risk score.

All models are fitted with Spark: per-series statistics are grouped
aggregates, and the risk classifier is Spark ML's distributed logistic
regression. No series or training set is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.functions.text import fold
from martlane.functions.timeparts import month_start


def monthly_units(sales: DataFrame) -> DataFrame:
    """Monthly Sales_unit sums per folded Sub_Product (null product or date
    left out), with the group's smallest spelling as label."""
    rows = sales.where(F.col("Sub_Product").isNotNull() & F.col("Transaction_date").isNotNull())
    return (rows.groupBy(fold(F.col("Sub_Product")).alias("_key"),
                         month_start(F.col("Transaction_date")).alias("month"))
            .agg(F.min("Sub_Product").alias("_label"),
                 F.coalesce(F.sum("Sales_unit"), F.lit(0)).alias("units")))


def _months_between(later, earlier):
    return (F.months_between(later, earlier)).cast("int")


def _half_years(history: DataFrame, origin: dt.date) -> DataFrame:
    """Units of every series in the four half-years before ``origin``, the
    latest first, as ``half0`` to ``half3``."""
    age = F.floor((_months_between(F.lit(origin), F.col("month")) - 1) / 6)
    return history.groupBy("_key").agg(*(
        F.sum(F.when(age == i, F.col("units")).otherwise(0)).cast("double").alias(f"half{i}") for i in range(4)))


def learned_damping(halves: DataFrame) -> Column:
    """How much of a series' growth over a year has lasted, between 0 and 1.

    The growth from one half-year to the same half of the next year predicts the
    growth of the following half; this is the slope of that prediction over all
    series, weighted by their units. Chance growth of short or small series does
    not last, which draws the slope to 0.
    """
    expected = F.col("half2") * (F.col("half1") / F.col("half3") - 1)
    known = halves.where("half3 > 0").select(expected.alias("x"), (F.col("half0") - F.col("half2")).alias("y"))
    slope = F.sum(F.col("x") * F.col("y")) / F.sum(F.col("x") * F.col("x"))
    return known.select(F.when(F.sum(F.col("x") * F.col("x")) > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), slope)))
                        .otherwise(0.0)).scalar()


def demand_forecast_model(sales: DataFrame, origin: str = "2023-01-01", horizon: int = 6) -> DataFrame:
    """Forecast monthly units per sub-product for ``horizon`` months from
    ``origin`` with damped growth, learned from the two years before.

    For each series the model learns its level (mean monthly units of the last
    12 months, empty months counting 0) and its growth (that level over the mean
    of the 12 months before), and over all series how much growth lasts
    (:func:`learned_damping`). The forecast is the level times
    ``1 + damping * (growth - 1)``, never below 0. Only rows dated before the
    origin are used for fitting; ``actual_units`` is the exact sum of each
    forecast month, for evaluation.
    """
    start = dt.date.fromisoformat(origin)
    monthly = monthly_units(sales)
    labels = monthly.groupBy("_key").agg(F.min("_label").alias("sub_product"))
    halves = _half_years(monthly.where(F.col("month") < F.lit(start)), start)
    level, previous = (F.col("half0") + F.col("half1")) / 12, (F.col("half2") + F.col("half3")) / 12
    growth = F.when(previous > 0, level / previous).otherwise(F.lit(1.0))
    model = halves.join(labels, "_key").withColumn("forecast", F.greatest(
        level * (1 + learned_damping(halves) * (growth - 1)), F.lit(0.0)))
    months = F.explode(F.sequence(F.lit(start), F.add_months(F.lit(start), horizon - 1),
                                  F.expr("INTERVAL 1 MONTH")))
    grid = model.select("_key", "sub_product", "forecast", months.alias("month"))
    actual = monthly.where(F.col("month") >= F.lit(start)).select("_key", "month", "units")
    return (grid.join(actual, ["_key", "month"], "left")
            .select("sub_product", "month", F.col("forecast").alias("predicted_units"),
                    F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("actual_units")))


def smoothed_demand_forecast(sales: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Next month's units per sub-product by simple exponential smoothing.

    The series runs from the group's first month with rows to the mart's last
    month, empty months 0. The level starts at the first month's units and
    each later month sets level = alpha * units + (1 - alpha) * level. The
    final level is a weighted sum of the months with rows (empty months add
    0), so it is computed in one grouped aggregation instead of a loop:
    month i of T weighs alpha * (1 - alpha)**(T - i), the first month
    (1 - alpha)**(T - 1).
    """
    monthly = monthly_units(sales)
    last = sales.select(F.max(month_start(F.col("Transaction_date")))).scalar()
    first = monthly.groupBy("_key").agg(F.min("month").alias("_first"))
    rows = monthly.join(first, "_key").withColumns({
        "_t": _months_between(last, F.col("_first")) + 1,
        "_i": _months_between(F.col("month"), F.col("_first")) + 1,
    })
    keep = F.lit(1.0 - alpha)
    weight = F.when(F.col("_i") == 1, F.pow(keep, F.col("_t") - 1)) \
        .otherwise(F.lit(alpha) * F.pow(keep, F.col("_t") - F.col("_i")))
    return (rows.groupBy("_key")
            .agg(F.min("_label").alias("sub_product"), F.first("_t").alias("months"),
                 F.sum(weight * F.col("units").cast("double")).alias("forecast"))
            .select("sub_product", F.col("months").cast("int"), "forecast",
                    F.add_months(F.lit(last), 1).alias("forecast_month")))


def risk_features(stock: DataFrame) -> DataFrame:
    """Model inputs of a stock row: shelf life left, expiry state, size of the
    position and distributor; never the written-off value itself."""
    left = F.datediff("Exp_date", "Date_Updated")
    return stock.withColumns({
        "_days_left": F.coalesce(left, F.lit(3650)).cast("double"),
        "_expired": F.coalesce((left < 0).cast("double"), F.lit(0.0)),
        "_near": F.coalesce(((left >= 0) & (left < 90)).cast("double"), F.lit(0.0)),
        "_no_expiry": left.isNull().cast("double"),
        "_log_value": F.log1p(F.greatest(F.coalesce("Available_stock_value", F.lit(0)), F.lit(0))
                              .cast("double")),
        "_log_qty": F.log1p(F.greatest(F.coalesce("Available_stock_qty", F.lit(0)), F.lit(0))
                            .cast("double")),
        "_kftd": F.coalesce((F.col("Distributor") == "KFTD").cast("double"), F.lit(0.0)),
        "_no_dist": F.col("Distributor").isNull().cast("double"),
    })


FEATURES = ["_days_left", "_expired", "_near", "_no_expiry", "_log_value", "_log_qty",
            "_kftd", "_no_dist"]


def obsolescence_risk_model(keyed_stock: DataFrame, cutoff: str = "2023-01-01") -> DataFrame:
    """Learn from snapshots before ``cutoff`` which stock rows get written off
    and score every later row with a risk from 0 to 1.

    Spark ML logistic regression over standardised features; the label is a
    positive written-off value.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = (keyed_stock.where(F.col("Date_Updated").isNotNull() & F.col("Value_obsoleted").isNotNull())
            .withColumn("label", (F.col("Value_obsoleted") > 0)))
    data = risk_features(rows).withColumn("_y", F.col("label").cast("double"))
    day = F.lit(dt.date.fromisoformat(cutoff))
    train = data.where(F.col("Date_Updated") < day)
    score = data.where(F.col("Date_Updated") >= day)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="_y", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(train)
    return (model.transform(score)
            .select("ID_Stock", "label", vector_to_array("probability")[1].alias("risk")))
