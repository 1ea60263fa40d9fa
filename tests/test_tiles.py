"""Distributed exact tiles against the single-partition window they replace."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sellerlens.functions.tiles import add_positions, add_tile, keys_at


def _rows(n, groups, seed):
    rnd = random.Random(seed)
    return [(f"id{i:05d}", rnd.choice(groups), rnd.randint(0, 6)) for i in range(n)]


@pytest.mark.parametrize("limit", [2, 1000])
@pytest.mark.parametrize("n,parts", [(1, 3), (4, 2), (5, 7), (23, 4), (301, 6)])
def test_global_tiles_equal_ntile(spark, n, parts, limit):
    df = spark.createDataFrame(_rows(n, ["a"], n), "id string, g string, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = add_tile(df, [("v", True), ("id", False)], "t", 5, buckets=parts, sample_per_bucket=3, sorted_keys=limit)
    want = df.withColumn("t", F.ntile(5).over(Window.orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("limit", [100, 1000])
def test_grouped_tiles_equal_ntile_with_null_group(spark, limit):
    df = spark.createDataFrame(_rows(400, ["a", "b", None, "c", "a", "a"], 7), "id string, g string, v int")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = add_tile(df, [("v", False), ("id", False)], "t", 5, group_by=["g"], buckets=5, sample_per_bucket=4, sorted_keys=limit)
    want = df.withColumn("t", F.ntile(5).over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_tile_sizes_differ_by_at_most_one(spark):
    df = spark.createDataFrame(_rows(103, ["a"], 3), "id string, g string, v int")
    sizes = [r["count"] for r in add_tile(df, [("id", False)], "t", 5, buckets=4)
             .groupBy("t").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 103


def test_tiles_start_where_nulls_and_repeated_keys_stand(spark):
    df = spark.createDataFrame([(None, i) for i in range(30)] + [(i % 3, i) for i in range(30, 70)], "v int, id int").checkpoint()
    for descending in (False, True):
        order = [F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_first(), F.col("id")]
        want = df.withColumn("t", F.ntile(7).over(Window.orderBy(*order))).collect()
        for limit in (5, 100):
            got = add_tile(df, [("v", descending), ("id", False)], "t", 7, buckets=8, sorted_keys=limit)
            assert sorted(got.collect(), key=str) == sorted(want, key=str)
    same = keys_at(spark.createDataFrame([(1,)] * 50, "v int"), ["v"], [False], [0, 10, 49, 50], sorted_keys=5)
    assert {p: k["v"] for p, k in same.items()} == {0: 1, 10: 1, 49: 1}


def test_cut_keys_are_within_tolerance(spark):
    keys = keys_at(spark.range(20_000), ["id"], [False], [4000, 16_000], tolerance=400, sorted_keys=50)
    assert all(0 <= place - key["id"] <= 400 for place, key in keys.items())


def test_status_history_splits_a_hot_order(spark):
    # Invented feed: one order holds most events, several share a change time.
    import datetime as dt

    from sellerlens.operators.changes import order_status_history
    base = dt.datetime(2018, 1, 1)
    rows = [(i, "hot", "shipped", base + dt.timedelta(minutes=i // 3), base + dt.timedelta(minutes=i))
            for i in range(300)]
    rows += [(1000 + i, f"o{i % 7}", "created", base + dt.timedelta(hours=i), base + dt.timedelta(hours=i))
             for i in range(40)]
    rows += rows[:5]  # redelivered copies
    changes = spark.createDataFrame(
        rows, "change_id long, order_id string, order_status string, changed_at timestamp_ntz, "
              "received_at timestamp_ntz")
    got = sorted(order_status_history(changes, buckets=6).collect())
    w = Window.partitionBy("order_id").orderBy("changed_at", "received_at", "change_id")
    want = sorted(changes.distinct().select(
        "order_id", "change_id", "order_status", F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(w).alias("valid_to"),
        F.lead("change_id").over(w).isNull().alias("is_current")).collect())
    assert got == want


def test_bucket_search_matches_bisect(spark):
    import bisect

    from sellerlens.functions.tiles import _bucket_of
    cuts = [{"v": v} for v in range(5, 200, 7)]
    rows = [(v,) for v in range(-3, 210)] + [(None,)]
    df = spark.createDataFrame(rows, "v int")
    got = {r["v"]: r["b"] for r in df.select("v", _bucket_of(["v"], [False], cuts).alias("b")).collect()}
    keys = [c["v"] for c in cuts]
    assert got.pop(None) == 0
    assert got == {v: bisect.bisect_right(keys, v) for (v,) in rows if v is not None}


def test_positions_equal_row_numbers_in_each_group(spark):
    rows = spark.range(3000).select(
        "id", F.when(F.col("id") % 3 == 0, None).otherwise(F.when(F.col("id") < 2900, "big").otherwise("small")).alias("g"),
        (F.col("id") * 7 % 11).alias("v")).checkpoint()
    number = F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "id"))
    placed = add_positions(rows, "g", [("v", True), ("id", False)], "place")
    assert sorted(r["id"] for r in placed.withColumn("n", number).filter("n = place").collect()) == list(range(3000))
