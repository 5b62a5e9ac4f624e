"""Streaming loads: files arriving in pieces, with a restart in between,
end with the same rows as the batch jobs."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from martlane import entrypoints as ep
from martlane.sources.feeds import Inputs
from martlane.streaming import feeds as streams


def _land(df, folder, parts):
    """Write a feed as ``parts`` files into a landing folder, one at a time."""
    pieces = df.randomSplit([1.0] * parts, seed=11)
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part{i}")
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive_all(src, dst):
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(dst, os.path.basename(src) + f))


def test_daily_branch_totals_survive_a_rerun_without_new_files(spark, sf0001, tmp_path):
    raw = Inputs(spark, sf0001)
    landing = tmp_path / "landing"
    apl_parts = _land(raw.apl_sales, str(landing / "apl_all"), 2)
    kftd_parts = _land(raw.kftd_sales, str(landing / "kftd_all"), 2)
    apl_in, kftd_in = landing / "apl", landing / "kftd"
    apl_in.mkdir(), kftd_in.mkdir()
    out = str(tmp_path / "out")
    args = (f"{apl_in}/*.parquet", f"{kftd_in}/*.parquet", out)
    _arrive_all(apl_parts[0], apl_in)
    _arrive_all(kftd_parts[0], kftd_in)
    streams.daily_branch_sales_stream(spark, *args)
    _arrive_all(apl_parts[1], apl_in)
    _arrive_all(kftd_parts[1], kftd_in)
    rows = streams.daily_branch_sales_stream(spark, *args).collect()
    final = sorted(map(repr, rows))
    names = {r.branch for r in rows if r.branch}
    assert len(names) == len({name.rstrip().lower() for name in names})
    rerun = sorted(map(repr, streams.daily_branch_sales_stream(spark, *args).collect()))

    rows = ep.sales_rows(spark, sf0001)
    want = (rows.groupBy("Distributor", F.lower(F.rtrim("Branch")).alias("_b"), "Transaction_date")
            .agg(F.min("Branch").alias("branch"), F.count(F.lit(1)).alias("lines"),
                 F.sum("Sales_unit").alias("sales_units"), F.sum("Net_Sales").alias("net_sales"))
            .withColumn("branch", F.min("branch").over(Window.partitionBy("_b")))
            .select(F.col("Distributor").alias("distributor"), "branch",
                    F.col("Transaction_date").alias("day"), "lines", "sales_units", "net_sales"))
    assert final
    assert final == sorted(map(repr, want.collect()))
    assert rerun == final


def test_stock_position_stream_rerun_equals_batch_merge(spark, sf0001, tmp_path):
    raw = Inputs(spark, sf0001)
    landing = tmp_path / "landing"
    apl_parts = _land(raw.apl_stock, str(landing / "apl_all"), 2)
    kftd_parts = _land(raw.kftd_stock, str(landing / "kftd_all"), 2)
    apl_in, kftd_in = landing / "apl", landing / "kftd"
    apl_in.mkdir(), kftd_in.mkdir()
    out = str(tmp_path / "out")
    args = (f"{apl_in}/*.parquet", f"{kftd_in}/*.parquet", out)
    # Later files first, so older snapshots arrive after newer ones.
    _arrive_all(apl_parts[1], apl_in)
    _arrive_all(kftd_parts[1], kftd_in)
    streams.stock_positions_stream(spark, *args)
    _arrive_all(apl_parts[0], apl_in)
    _arrive_all(kftd_parts[0], kftd_in)
    final = sorted(map(repr, streams.stock_positions_stream(spark, *args).collect()))
    rerun = sorted(map(repr, streams.stock_positions_stream(spark, *args).collect()))

    from martlane.plans import positions as pos
    want = pos.live_positions(pos.merge_positions(None, pos.both_feeds(raw.apl_stock,
                                                                       raw.kftd_stock)))
    assert final
    assert final == sorted(map(repr, want.collect()))
    assert rerun == final


def test_streamed_mart_is_stored_densely(spark, sf0001, tmp_path):
    files = [f"{sf0001}/{feed}_sales_feed*.parquet" for feed in ("apl", "kftd")]
    stored = streams.sales_mart_stream(spark, *files, str(tmp_path / "out")).inputFiles()
    assert stored and all(f.endswith(".zstd.parquet") for f in stored)
