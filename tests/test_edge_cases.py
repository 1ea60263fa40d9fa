"""Hand-checked results on a tiny invented shop (all rows made up for the test).

Covers idle sellers, cancelled orders counted in activity, an item whose
order is missing, purchases at odd times of day, a mean price of 1.005 and
tied recency values.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from sellerlens.plans import reports
from sellerlens.sources.tables import ITEMS_SCHEMA, ORDERS_SCHEMA, SELLERS_SCHEMA

SELLERS = [("s1", None, None, "SP"), ("s2", None, None, "SP"), ("s5", None, None, "SP"),
           ("s3", None, None, "RJ"), ("s6", None, None, "RJ"), ("s4", None, None, "PR")]
ORDERS = [("o1", "c1", "delivered", "2017-01-15 10:00:00"), ("o2", "c2", "delivered", "2017-03-10 09:00:00"),
          ("o3", "c1", "delivered", "2018-01-20 08:00:00"), ("o4", "c3", "delivered", "2018-02-05 12:00:00"),
          ("o5", "c4", "delivered", "2018-03-01 00:00:00"), ("o6", "c5", "canceled", "2018-04-01 00:00:00"),
          ("o7", "c6", "delivered", "2018-09-29 15:00:00"), ("o8", "c7", "delivered", "2016-12-31 23:00:00")]
ITEMS = [("o1", "s1", "100.00"), ("o1", "s1", "50.00"), ("o2", "s1", "300.00"), ("o3", "s1", "150.00"),
         ("o3", "s2", "100.00"), ("o4", "s2", "0.00"), ("o5", "s2", "50.00"), ("o6", "s5", "999.00"),
         ("o6", "s1", "10.00"), ("o7", "s3", "1.00"), ("o7", "s3", "1.01"), ("o8", "s6", "20.00"),
         ("o9", "s6", "5.00")]


@pytest.fixture(scope="module")
def shop(spark):
    folder = tempfile.mkdtemp(prefix="shop-")
    ts = {o: dt.datetime.fromisoformat(t) for o, _, _, t in ORDERS}
    orders = [(o, c, st, ts[o], None, None, None, ts[o]) for o, c, st, _ in ORDERS]
    numbered, items = {}, []
    for o, s, p in ITEMS:
        numbered[o] = numbered.get(o, 0) + 1
        items.append((o, numbered[o], f"p{len(items)}", s, None, Decimal(p), None))
    spark.createDataFrame(SELLERS, SELLERS_SCHEMA).write.parquet(f"{folder}/sellers.parquet")
    spark.createDataFrame(orders, ORDERS_SCHEMA).write.parquet(f"{folder}/order_headers.parquet")
    spark.createDataFrame(items, ITEMS_SCHEMA).write.parquet(f"{folder}/order_items.parquet")
    return folder


def test_rfm_tiers(spark, shop):
    got = {r["seller_id"]: (r["recency_days"], r["frequency"], r["monetary"], r["avg_order_value"],
                            r["customer_count"], r["recency_score"], r["frequency_score"], r["monetary_score"],
                            r["seller_tier"], r["operation_suggestion"])
           for r in reports.rfm_tiers(spark, shop).collect()}
    d = Decimal
    assert got == {
        "s1": (253, 4, d("610.00"), d("122.000000"), 2, 3, 5, 4, "top", "healthy"),
        "s2": (214, 3, d("150.00"), d("50.000000"), 3, 4, 4, 3, "growing", "churn_risk"),
        "s3": (1, 1, d("2.01"), d("1.005000"), 1, 5, 1, 1, "active", "healthy"),
        "s4": (365, 0, d("0.00"), d("0.000000"), 0, 1, 1, 1, "inactive", "activate"),
        "s5": (365, 1, d("999.00"), d("999.000000"), 0, 2, 2, 5, "growing", "raise_frequency"),
        "s6": (638, 2, d("25.00"), d("12.500000"), 1, 1, 3, 2, "active", "healthy"),
    }


def test_half_cent_mean_rounds_up_in_top_sellers(spark, shop):
    top = {r["seller_id"]: r["avg_order_value"] for r in reports.rfm_top_sellers(spark, shop).collect()}
    assert top["s3"] == Decimal("1.01") and "s4" not in top


def test_monthly_trend(spark, shop):
    rows = [(r["year_month"], r["gmv"], r["gmv_growth"], r["growth_status"])
            for r in reports.monthly_trend(spark, shop).collect()]
    assert rows == [("2018-03", Decimal("50.00"), None, "first_month"),
                    ("2018-02", Decimal("0.00"), "-100.00%", "slowing"),
                    ("2018-01", Decimal("250.00"), "-16.67%", "slowing"),
                    ("2017-03", Decimal("300.00"), "100.00%", "fast_growth"),
                    ("2017-01", Decimal("150.00"), None, "first_month")]


def test_regional_markets_keep_only_busy_states(spark, shop):
    rows = reports.regional_markets(spark, shop).collect()
    assert [(r["seller_state"], r["seller_count"], r["order_count"], r["total_revenue"], r["avg_order_value"],
             r["customer_count"], r["seller_market_share"], r["revenue_market_share"]) for r in rows] == [
        ("SP", 3, 6, Decimal("1759.00"), Decimal("195.44"), 4, Decimal("100.00"), Decimal("100.00"))]


def test_lifetime_segments(spark, shop):
    got = {r["seller_id"]: (r["lifetime_revenue"], r["active_days"], r["avg_order_interval_days"],
                            r["health_status"]) for r in reports.ltv_segments(spark, shop).collect()}
    assert got["s1"] == (Decimal("600.00"), 369, Decimal("123.00"), "low_activity")
    assert got["s2"][1:] == (39, Decimal("13.00"), "developing")
    assert got["s3"][3] == got["s6"][3] == "new"


def test_high_growth_keeps_sellers_with_two_earning_months(spark, shop):
    rows = reports.high_growth_sellers(spark, shop).collect()
    assert [(r["seller_id"], r["active_months"], r["total_revenue"], r["avg_monthly_growth_rate"],
             round(r["revenue_volatility"], 2), r["growth_type"]) for r in rows] == [
        ("s2", 2, Decimal("150.00"), None, 0.47, "steady")]


def test_opportunity_ranking(spark, shop):
    rows = reports.opportunity_ranking(spark, shop).collect()
    assert [(r["seller_id"], r["opportunity_score"], r["regional_performance_ratio"]) for r in rows] == [
        ("s3", 6, Decimal("0.18")), ("s1", 3, Decimal("1.60")), ("s6", 3, Decimal("1.82")),
        ("s2", 1, Decimal("0.40"))]
    s3 = rows[0]
    assert (s3["growth_acceleration"], s3["opportunity_type"], s3["priority_level"]) == (
        Decimal("4.00"), "rising", "P1")
    assert all(r["growth_acceleration"] is None for r in rows[1:])


def test_lifecycle_retention_wraps_the_year(spark, shop):
    rows = {r["months_since_start"]: r for r in reports.lifecycle_retention(spark, shop).collect()}
    assert [rows[k]["retention_rate"] for k in (0, 1, 2)] == [Decimal("100.00"), Decimal("25.00"),
                                                              Decimal("50.00")]
    assert [rows[k]["avg_growth_rate"] for k in (0, 1, 2)] == [Decimal("-50.00"), Decimal("-100.00"),
                                                               Decimal("100.00")]
    elapsed = {r["months_since_start"]: r for r in reports.lifecycle_retention_elapsed(spark, shop).collect()}
    assert elapsed[0]["avg_growth_rate"] is None and elapsed[12]["retention_rate"] == Decimal("25.00")
