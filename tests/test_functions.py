"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from martlane.functions import (combine_date_time, first_token, formatted_key, hours_rounded,
                                lead_time_hours, strip_suffix, time_is_valid, truncated_mean)


def test_time_validity(spark):
    times = ["08:01:02", "8:01:02", " 10:00:00", "16:45:00.750", "11:59:59.1234567", "24:00:00",
             "12:60:00", "-", "08.30.00", "", None, "7:5:00", "23:59:59"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r.ok for r in df.select(time_is_valid(F.col("t")).alias("ok")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, False, False, True]


def test_combine_date_time_keeps_microseconds_and_nulls(spark):
    rows = [(dt.date(2022, 4, 9), "08:01:02"), (dt.date(2022, 4, 9), None),
            (dt.date(2022, 4, 9), "24:00:00"), (None, "08:01:02"),
            (dt.date(2022, 3, 13), "2:30:00.1234567")]
    df = spark.createDataFrame(rows, "d date, t string")
    got = [r.x for r in df.select(combine_date_time(F.col("d"), F.col("t")).alias("x")).collect()]
    assert got == [dt.datetime(2022, 4, 9, 8, 1, 2), None, None, None,
                   dt.datetime(2022, 3, 13, 2, 30, 0, 123456)]


def test_combine_date_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.date(2022, 3, 13), "02:30:00")], "d date, t string")
        got = df.select(combine_date_time(F.col("d"), F.col("t")).alias("x")).first().x
        assert got == dt.datetime(2022, 3, 13, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_lead_time_rounding_and_boundaries(spark):
    d = dt.date(2022, 1, 1)
    rows = [(d, "00:00:00", d, "01:30:00"),          # 5400 s
            (d, "00:00:00", d, "00:00:18"),          # 18 s, a tie
            (d, "00:00:18", d, "00:00:00"),          # -18 s
            (d, "00:00:00", d, "00:00:17"),          # 17 s
            (d, "00:00:00.9", d, "00:00:01.1"),      # one second boundary
            (d, "10:00:00", dt.date(2021, 12, 31), "10:00:00"),  # a day before
            (d, "10:00:00", d, "junk")]
    df = spark.createDataFrame(rows, "d1 date, t1 string, d2 date, t2 string")
    lead = lead_time_hours(F.col("d1"), F.col("t1"), F.col("d2"), F.col("t2"))
    got = [r.x for r in df.select(lead.alias("x")).collect()]
    assert got == [1.5, 0.01, -0.01, 0.0, 0.0, -24.0, None]


def test_hours_rounded_matches_integer_rule(spark):
    secs = list(range(-400, 401)) + [10 ** 9 + 18, -(10 ** 9) - 18]
    df = spark.createDataFrame([(s,) for s in secs], "s long")
    got = [r.x for r in df.select(hours_rounded(F.col("s")).alias("x")).collect()]
    expected = [(1 if s >= 0 else -1) * ((abs(s) + 18) // 36) / 100.0 for s in secs]
    assert got == expected


def test_strip_suffix_and_first_token(spark):
    rows = ["ALPHA 10MG [K12A]", "ALPHA 10MG [K12A]   ", "1234567", "ABC", None, "RÉDUX 5MG [X1Y2]"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r.x for r in df.select(strip_suffix(F.col("s")).alias("x")).collect()]
    assert got == ["ALPHA 10MG", "ALPHA 10MG", "", None, None, "RÉDUX 5MG"]
    toks = spark.createDataFrame([("ALPHA 10MG",), (" ALPHA",), ("ALPHA",), (None,)], "s string")
    got = [r.x for r in toks.select(first_token(F.col("s")).alias("x")).collect()]
    assert got == ["ALPHA", "", "ALPHA", None]


def test_formatted_key_never_cuts(spark):
    df = spark.createDataFrame([(1,), (9999,), (10000,), (None,)], "n long")
    got = [r.k for r in df.select(formatted_key("APL_", F.col("n"), 4).alias("k")).collect()]
    assert got == ["APL_0001", "APL_9999", "APL_10000", None]


def test_truncated_mean(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", None), ("b", -1), ("b", -2), ("c", None)],
                               "g string, v long")
    got = {r.g: r.m for r in df.groupBy("g").agg(truncated_mean("v").alias("m")).collect()}
    assert got == {"a": 1, "b": -1, "c": None}
