"""Numbering, key checks, top-k and percentiles against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from martlane import entrypoints as ep
from martlane.functions import formatted_key
from martlane.operators import keys
from martlane.operators.keys import content_order, fixed_splits, key_violations, number_by_content, number_in_place, number_rows, row_fingerprint
from martlane.operators.ranking import nearest_rank_percentiles, top_k_per_group
from martlane.sources.tables import Scratch, stage


def _numbered(spark, rows, parts):
    df = spark.createDataFrame(rows, "rank int, a string, b long").repartition(parts)
    scratch = Scratch(spark, "test")
    out = number_rows(df, content_order(df.drop("rank"), leading=[F.col("rank")]), "n", scratch,
                      start=6, partitions=parts)
    got = sorted(((r.rank, r.a, r.b, r.n) for r in out.collect()), key=repr)
    scratch.cleanup()
    return got


def test_numbering_is_gap_free_ordered_by_feed_and_split_independent(spark):
    random.seed(3)
    rows = [(random.randint(0, 1), random.choice(["x", "y", None, "Z "]), random.randint(0, 5))
            for _ in range(400)]
    rows += [(0, "copy", 1)] * 150   # one row repeated many times
    first = _numbered(spark, rows, 3)
    second = _numbered(spark, rows, 7)
    assert first == second
    numbers = sorted(n for *_, n in first)
    assert numbers == list(range(6, 6 + len(rows)))
    top_rank0 = max(n for r, *_, n in first if r == 0)
    low_rank1 = min(n for r, *_, n in first if r == 1)
    assert top_rank0 < low_rank1


@pytest.mark.parametrize("most", [500_000, 20])
def test_numbering_by_content_moves_rows_once_and_agrees(spark, monkeypatch, most):
    random.seed(4)
    rows = [(random.randint(0, 1), random.choice(["x y", "y", None, "Z "]), random.randint(0, 90)) for _ in range(400)]
    rows += [(0, "copy", 1)] * 50
    df = spark.createDataFrame(rows, "rank int, a string, b long").withColumn("first", F.substring_index("a", " ", 1))
    columns, leading, scratch, staged = ["a", "b", "first"], [F.col("rank")], Scratch(spark, "test"), []
    want = number_rows(df, content_order(df.select(*columns), leading), "n", scratch, start=6).collect()
    monkeypatch.setattr(keys, "TASK_ROWS", most)
    monkeypatch.setattr(keys, "stage", lambda part, *a: staged.append(part.columns) or stage(part, *a))
    got = number_by_content(df, columns, leading, "n", scratch, 6, {"first": F.substring_index("a", " ", 1)})
    assert sorted(map(str, got.select("n", *df.columns).collect())) == sorted(str(r) for r in spark.createDataFrame(want).select("n", *df.columns).collect())
    # Only where copies of one row are too many for a task are the rows themselves staged.
    assert staged[0] == ["_lead0", "_bits", "_rows"] and len(staged) == (1 if most > 50 else 2)
    scratch.cleanup()


def test_numbering_in_place_is_gap_free_and_moves_no_rows(spark, tmp_path):
    for name, begin in (("a", 0), ("b", 500)):
        spark.range(begin, begin + 500, 1, 5).write.parquet(str(tmp_path / name))
    scratch = Scratch(spark, "test")
    parts = [spark.read.parquet(str(tmp_path / name)).where("id % 7 <> 0") for name in ("a", "b")]
    with fixed_splits(spark):
        numbered = number_in_place(parts, "n", scratch, start=6)
        got = sorted((r.n, r.id) for r in numbered.collect())
    kept = [i for i in range(1000) if i % 7]
    assert [n for n, _ in got] == list(range(6, 6 + len(kept))) and sorted(i for _, i in got) == kept
    assert max(n for n, i in got if i < 500) < min(n for n, i in got if i >= 500)
    scratch.cleanup()


def test_fingerprints_tell_apart_where_nulls_stand(spark):
    rows = [(5, None, "a"), (None, 5, "a"), (5, None, "a"), (None, None, "a"), (5, 5, None)]
    prints = spark.createDataFrame(rows, "a long, b long, c string").select(*row_fingerprint(["a", "b", "c"])).collect()
    assert prints[0] == prints[2]
    for column in range(2):
        assert len({row[column] for row in prints}) == 4


def test_feed_checks_group_rows_without_their_texts(spark, sf0001):
    plan = ep.validate_sales_feeds(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("CUSTOMER_NAME" in line for line in grouped)


def test_numbered_keys_have_every_number_from_the_start_once(spark):
    key = formatted_key("K_", F.col("n"), 3)
    rows = spark.range(98, 40_000).select(F.col("id").alias("n")).withColumn("k", key)
    assert keys.require_numbered_key(rows, "n", "k", key, "t", start=98) == 39_902
    assert keys.require_numbered_key(rows.limit(0), "n", "k", key, "t", start=98) == 0
    for wrong in (rows.where("n <> 39999").union(rows.where("n = 98")), rows.where("n > 98"), rows.where("n <> 500"),
                  rows.withColumn("k", F.when(F.col("n") != 99, F.col("k"))), rows.withColumn("n", F.when(F.col("n") != 99, F.col("n")))):
        with pytest.raises(keys.KeyViolation):
            keys.require_numbered_key(wrong, "n", "k", key, "t", start=98)


def test_key_violations(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    got = sorted((r.k or "", r.rows) for r in key_violations(df, ["k"]).collect())
    assert got == [("", 1), ("a", 2)]


def test_top_k_matches_full_sort(spark):
    random.seed(5)
    rows = [(random.choice("ABC"), f"c{i}", random.randint(0, 50)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, c string, v long")
    order = [F.col("v").desc(), F.col("c").asc()]
    got = sorted((r.g, r.rank, r.c) for r in
                 top_k_per_group(df, ["g"], order, 4, bucket_by="c", buckets=5).collect())
    want = []
    for g in "ABC":
        members = sorted((-v, c) for gg, c, v in rows if gg == g)[:4]
        want += [(g, i + 1, c) for i, (_, c) in enumerate(members)]
    assert got == sorted(want)


def test_nearest_rank_percentiles_match_brute_force(spark):
    random.seed(9)
    rows = [(random.choice("AB"), round(random.uniform(-5, 20), 2)) for _ in range(501)]
    rows += [("C", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90) for r in
           nearest_rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in "ABC":
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        assert got[g] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.9 * n) - 1])


def test_lead_time_percentiles_read_each_feed_once(spark, sf0001):
    found = ep.lead_time_percentiles_by_branch(spark, sf0001)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
