"""Each query that has a reference SQL statement returns the same rows as
that statement run in DuckDB over the same Parquet tables."""

import glob
import math
import os

import duckdb
import pytest

from martlane import entrypoints as ep
from martlane.plans.reference_sql import available, reference_sql

# Queries whose result order is part of the result.
ORDERED = {"sales_share_by_branch", "sales_share_by_sub_product", "stock_units_by_branch",
           "stock_value_by_branch", "sales_value_by_employee", "net_profit_by_employee",
           "sales_volume_by_employee", "inventory_turnover", "days_of_inventory",
           "obsolete_inventory_rate", "forecast_error_by_month"}


def _duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _coarse(row):
    """Sort key: floats cut to 6 significant digits, so rows that differ only
    by floating-point noise sort to the same place."""
    return repr(tuple(("nan" if math.isnan(v) else float(f"{v:.6g}")) if isinstance(v, float) else v
                      for v in row))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def _rows_match(got, want):
    if len(got) != len(want):
        return False
    return all(len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w))
               for g, w in zip(got, want))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, folder, name):
    got = [tuple(r) for r in getattr(ep, name)(spark, folder).collect()]
    want = [tuple(r) for r in _duck(folder).execute(reference_sql(name)).fetchall()]
    assert _rows_match(sorted(got, key=_coarse), sorted(want, key=_coarse)), name
    if name in ORDERED:
        assert _rows_match(got, want), name
