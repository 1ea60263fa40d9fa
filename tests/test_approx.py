"""Approximate queries stay within their stated bounds of the exact answers."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from sellerlens.operators import approx, rfm
from sellerlens.operators.bases import TS, delivered_lines, known_seller_lines
from sellerlens.functions.exprs import month_start
from sellerlens.plans import reports
from sellerlens.sources.tables import load_marketplace, read_table


def test_monthly_distinct_within_five_percent(spark, sf001):
    got = {r["year_month"]: r for r in reports.monthly_distinct_approx(spark, sf001).collect()}
    m = load_marketplace(spark, sf001)
    exact = known_seller_lines(m, delivered_lines(m)).groupBy(month_start(TS).alias("year_month")).agg(
        F.count("*").alias("items"), F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("seller_id").alias("sellers"), F.count_distinct("product_id").alias("products"))
    for e in exact.collect():
        g = got[e["year_month"]]
        assert g["items"] == e["items"]
        for c in ("customers", "sellers", "products"):
            assert abs(g[c] - e[c]) <= 0.05 * e[c]
    assert len(got) == exact.count()


def test_price_quantiles_rank_within_one_percent(spark, sf001):
    got = reports.price_quantiles_by_state(spark, sf001).collect()
    m = load_marketplace(spark, sf001)
    lines = delivered_lines(m, item_cols=("seller_id", "price"), order_cols=()).join(
        m.unique_sellers("seller_state"), "seller_id").filter(F.col("price").isNotNull())
    prices = {}
    for r in lines.select("seller_state", F.col("price").cast("double").alias("p")).collect():
        prices.setdefault(r["seller_state"], []).append(r["p"])
    for r in got:
        values = sorted(prices[r["seller_state"]])
        n = len(values)
        assert r["items"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_hot_sellers_match_exact_shares(spark, sf001):
    items = read_table(spark, sf001, "order_items")
    n = items.count()
    exact = {r["seller_id"]: r["count"] for r in items.groupBy("seller_id").count().collect()}
    got = {r["seller_id"]: r for r in approx.hot_sellers_approx(items).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.009 * n and abs(r["line_count"] - exact[s]) <= 0.001 * n for s, r in got.items())


def test_approximate_scores_exact_when_sample_covers_all(spark, sf001):
    metrics = rfm.rfm_metrics(load_marketplace(spark, sf001))
    exact = {r["seller_id"]: (r["recency_score"], r["frequency_score"], r["monetary_score"])
             for r in rfm.rfm_scores(metrics).collect()}
    got = {r["seller_id"]: (r["recency_score"], r["frequency_score"], r["monetary_score"])
           for r in approx.rfm_scores_approx(metrics).collect()}
    assert got == exact


def test_sampled_cut_points_keep_positions_close(spark):
    # Invented metrics: many ties in frequency, so cut points fall inside tie groups.
    rows = [(f"s{i:06d}", i % 97, i % 13, i % 1000) for i in range(20000)]
    metrics = spark.createDataFrame(rows, "seller_id string, recency_days long, frequency long, monetary long")
    got = {r["seller_id"]: r for r in approx.rfm_scores_approx(metrics).collect()}
    n = len(got)
    orders = {"recency_score": [F.col("recency_days").desc(), F.col("seller_id")],
              "frequency_score": [F.col("frequency"), F.col("seller_id")],
              "monetary_score": [F.col("monetary"), F.col("seller_id")]}
    for score, order in orders.items():
        pos = metrics.withColumn("_i", F.row_number().over(Window.orderBy(*order)) - 1).collect()
        q, r = divmod(n, 5)
        tile = [i // (q + 1) + 1 if i < r * (q + 1) else r + (i - r * (q + 1)) // q + 1 for i in range(n)]
        slack = max(1, int(0.005 * n))
        for row in pos:
            g = got[row["seller_id"]][score]
            if (score != "monetary_score" and row["frequency"] == 0) or (
                    score == "monetary_score" and row["monetary"] == 0):
                assert g == 1
                continue
            near = tile[max(0, row["_i"] - slack):row["_i"] + slack + 1]
            assert g in near


def test_approximate_scores_split_ties_among_ids_that_begin_alike(spark, monkeypatch):
    monkeypatch.setattr("sellerlens.functions.tiles.SORTED_KEYS", 500)
    rows = [(f"same-long-beginning-{i:05d}", 3, 1, 5) for i in range(9999)] + [("other", 3, 1, 5)]
    metrics = spark.createDataFrame(rows, "seller_id string, recency_days long, frequency long, monetary long")
    place = {r[0]: i for i, r in enumerate(sorted(rows))}
    for r in approx.rfm_scores_approx(metrics).collect():
        near = {min(max(place[r["seller_id"]] + d, 0), 9999) // 2000 + 1 for d in (-50, 50)}
        assert {r["recency_score"], r["frequency_score"], r["monetary_score"]} <= near
