"""Forecasts and risk scores: the smoothing forecast equals its recurrence
run month by month, the demand model beats its quality bound on held-out
months, and the risk model ranks held-out write-offs well."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from martlane import entrypoints as ep


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _monthly(spark, folder):
    rows = (ep.sales_rows(spark, folder)
            .where(F.col("Sub_Product").isNotNull() & F.col("Transaction_date").isNotNull()))
    per = (rows.groupBy(F.lower(F.rtrim("Sub_Product")).alias("k"),
                        F.trunc("Transaction_date", "month").alias("month"))
           .agg(F.min("Sub_Product").alias("label"), F.coalesce(F.sum("Sales_unit"), F.lit(0)).alias("u")))
    series, labels = {}, {}
    for r in per.collect():
        series.setdefault(r.k, {})[r.month] = r.u
        labels[r.k] = min(labels.get(r.k, r.label), r.label)
    return series, labels


def _next_month(d):
    return dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)


def test_smoothing_equals_the_recurrence(spark, folder):
    series, labels = _monthly(spark, folder)
    last = max(m for s in series.values() for m in s)
    got = {r.sub_product: r for r in ep.smoothed_demand_forecast(spark, folder).collect()}
    assert set(got) == set(labels.values())
    for k, months in series.items():
        m = min(months)
        level, n = float(months[m]), 1
        while m < last:
            m = _next_month(m)
            level = 0.3 * months.get(m, 0) + 0.7 * level
            n += 1
        row = got[labels[k]]
        assert row.months == n
        assert math.isclose(row.forecast, level, rel_tol=1e-9, abs_tol=1e-6)
        assert row.forecast_month == _next_month(last)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_demand_model_beats_the_quality_bound(spark, data_root, size):
    folder = os.path.join(data_root, size)
    series, labels = _monthly(spark, folder)
    trained = {k for k, s in series.items() if any(m < dt.date(2023, 1, 1) for m in s)}
    got = ep.demand_forecast_model(spark, folder).collect()
    horizon = [dt.date(2023, i, 1) for i in range(1, 7)]
    assert len(got) == len(trained) * 6
    by_label = {labels[k]: k for k in trained}
    err = base = 0.0
    for r in got:
        k = by_label[r.sub_product]
        assert r.month in horizon
        assert r.predicted_units >= 0
        assert r.actual_units == series[k].get(r.month, 0)
        mean_2022 = sum(series[k].get(dt.date(2022, i, 1), 0) for i in range(1, 13)) / 12.0
        err += abs(r.predicted_units - r.actual_units)
        base += abs(mean_2022 - r.actual_units)
    assert err <= 1.2 * base


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    ranks, i = [0.0] * len(pairs), 0
    while i < len(pairs):
        j = i
        while j + 1 < len(pairs) and pairs[j + 1][0] == pairs[i][0]:
            j += 1
        for t in range(i, j + 1):
            ranks[t] = (i + j) / 2.0 + 1
        i = j + 1
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum = sum(r for r, (_, y) in zip(ranks, pairs) if y)
    return (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg)


def test_risk_model_ranks_held_out_write_offs(spark, folder):
    got = ep.obsolescence_risk_model(spark, folder).collect()
    stock = ep.stock_rows(spark, folder)
    expected = stock.where(F.col("Date_Updated").isNotNull() & F.col("Value_obsoleted").isNotNull()
                           & (F.col("Date_Updated") >= F.lit(dt.date(2023, 1, 1)))).count()
    assert len(got) == expected
    assert len({r.ID_Stock for r in got}) == len(got)
    assert all(0.0 <= r.risk <= 1.0 for r in got)
    assert _auc([r.risk for r in got], [r.label for r in got]) >= 0.75
