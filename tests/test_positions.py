"""Stock position merge: order independence, idempotence, deletion."""

import datetime as dt

from martlane import entrypoints as ep
from martlane.plans.positions import live_positions, merge_positions, with_keys

COLS = "distributor string, branch string, sub_product string, batch string, qty long, " \
       "value long, exp_date date, date_updated date"


def _rows(spark, data):
    return with_keys(spark.createDataFrame(data, COLS))


def test_latest_snapshot_wins_in_any_order_and_reruns_change_nothing(spark):
    d = dt.date
    data = [("APL", "APL Kota", "ALPHA 1MG", "B1", 10, 100, d(2024, 1, 1), d(2022, 1, 31)),
            ("APL", "apl kota ", "ALPHA 1MG", "B1", 7, 70, d(2024, 1, 1), d(2022, 2, 28)),
            ("APL", "APL Kota", "ALPHA 1MG", "B1", 9, 90, d(2024, 1, 1), d(2022, 2, 28)),
            ("APL", "APL Kota", "BETA 2MG", "B2", 5, 50, None, d(2022, 1, 31)),
            ("APL", "APL Kota", "BETA 2MG", "B2", 0, 0, None, d(2022, 3, 31)),
            ("KFTD", "KFTD KOTA", "ALPHA 1MG", "B1", 3, 30, None, d(2022, 1, 31))]
    whole = live_positions(merge_positions(None, _rows(spark, data))).collect()
    late_first = merge_positions(None, _rows(spark, data[3:]))
    in_two = merge_positions(late_first, _rows(spark, data[:3]))
    again = merge_positions(in_two, _rows(spark, data[:3]))
    assert sorted(map(tuple, live_positions(again).collect())) == sorted(map(tuple, whole))
    got = {(r.distributor, r.sub_product): (r.qty, r.branch) for r in whole}
    assert got == {("APL", "ALPHA 1MG"): (9, "APL Kota"), ("KFTD", "ALPHA 1MG"): (3, "KFTD KOTA")}


def test_each_source_has_positions_of_its_own(spark, sf001, sf0001, target):
    alone = sorted(map(str, ep.upsert_stock_positions(spark, sf0001, target).collect()))
    ep.upsert_stock_positions(spark, sf001, target)
    assert sorted(map(str, ep.upsert_stock_positions(spark, sf0001, target).collect())) == alone
