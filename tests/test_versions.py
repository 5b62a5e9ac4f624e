"""A mart in parts: appends and replaced months write only what is new."""

import pytest

from martlane.plans import publishing
from martlane.sources.feeds import Inputs
from martlane.sources.tables import stage

APRIL = "date_format(Transaction_date, 'yyyy-MM') <=> '2022-04'"
REPLACED = f"{APRIL} and Distributor = 'APL'"


def _rows(df, columns=None):
    return sorted(map(repr, df.select(*columns or df.columns).collect()))


def _files(df):
    return set(df.inputFiles())


def test_append_stages_no_lines(spark, sf0001, target, monkeypatch):
    raw = Inputs(spark, sf0001)
    before = publishing.build_sales_mart(raw.apl_sales.where(f"not ({APRIL})"), raw.kftd_sales.limit(0), target).count()
    staged = []
    monkeypatch.setattr(publishing, "stage", lambda rows, *a: staged.append(a) or stage(rows, *a))
    after = publishing.append_sales_batch(raw.apl_sales.where(APRIL), raw.kftd_sales.limit(0), "april", target)
    assert after.count() > before and not staged
