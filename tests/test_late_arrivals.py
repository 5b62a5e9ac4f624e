"""The late-arrival report does not depend on how files share batches."""

import datetime as dt
import os

import pyarrow.parquet as pq

from martlane.sources.feeds import APL_SALES, KFTD_SALES
from martlane.streaming.feeds import late_arrival_stream


def _land(spark, folder, name, feed, day, stamp):
    """One landed file with one made-up line of the given date."""
    fields = ", ".join(f"`{c}` {t}" for c, t in feed.schema)
    row = tuple(day if c == feed.date else None for c, _ in feed.schema)
    spark.createDataFrame([row], fields).coalesce(1).write.parquet(f"{folder}/{name}")
    for part in os.listdir(f"{folder}/{name}"):
        os.utime(f"{folder}/{name}/{part}", (stamp, stamp))


def test_files_together_or_one_by_one(spark, tmp_path):
    late = {}
    for way in ("together", "apart"):
        folder = str(tmp_path / way)
        report = lambda: late_arrival_stream(spark, f"{folder}/apl*", f"{folder}/kftd*", 30, f"{folder}/out")
        _land(spark, folder, "kftd1", KFTD_SALES, dt.date(2023, 1, 1), 1_000_000)
        _land(spark, folder, "apl1", APL_SALES, dt.date(2023, 5, 1), 1_000_000)
        if way == "apart":
            report()
        _land(spark, folder, "apl2", APL_SALES, dt.date(2023, 1, 1), 1_000_100)
        late[way] = [(r.transaction_date, r.newest_seen, r.days_late) for r in report().collect()]
    assert late["together"] == late["apart"] == [(dt.date(2023, 1, 1), dt.date(2023, 5, 1), 120)]


def test_lines_of_one_file_in_ranges(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr("martlane.streaming.feeds.RANGE_LINES", 100)
    late = late_arrival_stream(spark, f"{sf0001}/apl_sales_feed*.parquet", f"{sf0001}/kftd_sales_feed*.parquet", 30, str(tmp_path / "out"))
    found = sorted((r.distributor, r.line_in_file, r.newest_seen, r.days_late) for r in late.collect())
    expected = []
    for feed in (APL_SALES, KFTD_SALES):
        newest = None
        for i, (day,) in enumerate(pq.read_table(f"{sf0001}/{feed.table}.parquet", columns=[feed.date]).to_pandas().itertuples(index=False)):
            if day and newest and (newest - day).days > 30:
                expected.append((feed.distributor, i, newest, (newest - day).days))
            newest = max(filter(None, (newest, day)), default=None)
    assert found == sorted(expected) and found
