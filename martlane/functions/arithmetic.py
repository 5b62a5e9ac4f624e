"""Ratios and averages with the null and zero rules the dashboard metrics use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column) -> Column:
    return c.cast("double")


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``numerator / denominator * scale`` in doubles; null if either is null or
    the divisor is 0 (no division error)."""
    d = as_double(denominator)
    q = F.when(d != 0, as_double(numerator) / d)
    return q if scale == 1.0 else q * F.lit(float(scale))


def percent_of(part: Column, total: Column) -> Column:
    """``part * 100 / total`` unrounded; null if either is null or total is 0."""
    t = as_double(total)
    return F.when(t != 0, as_double(part) * F.lit(100.0) / t)


def absolute_percent_error(actual: Column, forecast: Column) -> Column:
    """``|actual - forecast| / actual * 100``; the divisor keeps its sign."""
    a = as_double(actual)
    return F.when(a != 0, F.abs(a - as_double(forecast)) / a * F.lit(100.0))


def truncated_mean(column: str) -> Column:
    """Aggregate over the named column: sum of non-null values divided by their
    count, truncated toward zero to a whole number, as an integer ``AVG`` does;
    null when there are none. Integer ``div`` keeps it exact for any total."""
    c = f"`{column}`"
    return F.expr(f"CASE WHEN count({c}) > 0 THEN sum({c}) div count({c}) END")
