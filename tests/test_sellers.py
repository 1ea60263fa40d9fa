import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from sellerlens.operators import sellers, sellers_sql
from sellerlens.plans import jobs, reports
from sellerlens.sources.tables import ITEMS_SCHEMA, ORDERS_SCHEMA, SELLERS_SCHEMA, Marketplace

CASES = [
    (jobs.clean_seller_table, sellers_sql.CLEAN_SELLER_TABLE),
    (reports.monthly_sales_rollup, sellers_sql.MONTHLY_SALES_ROLLUP),
    (reports.seller_delivery_performance, sellers_sql.SELLER_DELIVERY_PERFORMANCE),
    (reports.seller_repeat_customers, sellers_sql.SELLER_REPEAT_CUSTOMERS),
    (reports.seller_onboarding_funnel, sellers_sql.SELLER_ONBOARDING_FUNNEL),
    (reports.range_extension_suggestions, sellers_sql.RANGE_EXTENSION_SUGGESTIONS),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, query, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_one_place_has_one_spelling(spark):
    # spellings made up for the test
    stored = spark.createDataFrame([
        ("a", " 123", "VILA  LÉRÃ / qp", "qp"), ("b", "12345", "vila lera", "Q P"), ("c", "12a", "x" * 51, None),
        ("d", None, " , qp", "QPX"), ("e", "000123", "Pau D´Arco - QP", " qp\t"), ("e", "000123", "Pau D´Arco - QP", " qp\t")],
        SELLERS_SCHEMA)
    clean = sellers.clean_sellers(stored)
    assert sorted(map(tuple, clean.collect())) == [
        ("a", "00123", "vila lera", "QP"), ("b", "12345", "vila lera", None), ("c", None, None, None),
        ("d", None, None, None), ("e", None, "pau d'arco", "QP")]
    assert sorted(sellers.clean_sellers(clean).collect()) == sorted(clean.collect())
    lost = sorted(tuple(r)[:2] for r in sellers.uncleaned_values(stored, clean).collect())
    assert lost == [("b", "seller_state"), ("c", "seller_city"), ("c", "seller_zip_code_prefix"),
                    ("d", "seller_city"), ("d", "seller_state"), ("e", "seller_zip_code_prefix")]


@pytest.fixture(scope="module")
def small_shop(spark):
    """Orders made up for the test: (seller, customer, purchase time, days late)."""
    start = dt.datetime(2018, 1, 1, 12)
    sold = [("s1", "near", start, -1), ("s1", "near", start + dt.timedelta(90), 0),
            ("s1", "far", start, 2), ("s1", "far", start + dt.timedelta(90, 0, 1), None), ("s2", "near", start, 5)]
    orders, items = [], []
    for i, (seller, customer, at, late) in enumerate(sold):
        due = at.replace(hour=0) + dt.timedelta(20)
        arrived = None if late is None else due + dt.timedelta(late, 3600 * 23)
        orders.append((f"o{i}", customer, "delivered", at, None, None, arrived, due))
        items += [(f"o{i}", n, "p", seller, None, Decimal(5), None) for n in (1, 2)]
    return Marketplace(spark.createDataFrame([(s, None, None, "QP") for s in ("s1", "s2", "idle")], SELLERS_SCHEMA),
                       spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(items, ITEMS_SCHEMA))


def test_rollup_does_not_repeat_lines_for_each_level(small_shop):
    plan = sellers.monthly_sales_rollup(small_shop)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Expand") < plan.index("Window"), "levels are formed from sums, not from lines"


def test_exactly_ninety_days_is_a_repeat(small_shop):
    rows = {r["seller_id"]: tuple(r)[2:] for r in sellers.repeat_customers(small_shop).collect()}
    assert rows == {"s1": (2, 1, Decimal("50.00")), "s2": (1, 0, Decimal("0.00"))}


def test_delivery_on_the_estimated_day_is_on_time(small_shop):
    rows = {r["seller_id"]: tuple(r)[2:] for r in sellers.delivery_performance(small_shop).collect()}
    d = Decimal
    assert rows == {"s1": (4, 3, d("66.67"), d("0.33"), None, d("50.00"), d("1.50")),
                    "s2": (1, 1, d("0.00"), d("5.00"), None, d("50.00"), d("1.50"))}


def test_funnel_counts_idle_sellers_apart(small_shop):
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in sellers.onboarding_funnel(small_shop, (1, 3)).collect()}
    month, d = dt.date(2018, 1, 1), Decimal
    assert rows == {(month, 1): (2, 2, d("100.00"), 0.0), (month, 3): (2, 1, d("50.00"), 90.0),
                    (None, 1): (1, 0, d("0.00"), None), (None, 3): (1, 0, d("0.00"), None)}


def test_merge_applies_each_file_once(spark):
    # prices made up for the test
    merge = jobs.KeyedMerge(spark, tempfile.mkdtemp(prefix="merge-"), ["k"])
    base = spark.createDataFrame([(1, "old"), (2, "old")], "k int, v string")
    files = lambda *rows: spark.createDataFrame(rows, "file_name string, line_no int, k int, v string")
    first = files(("a", 2, 1, "a2"), ("a", 3, 3, "a3"))
    assert sorted(map(tuple, merge.merge(base, first).collect())) == [(1, "a2"), (2, "old"), (3, "a3")]
    both = first.union(files(("b", 2, 3, "b2")))
    assert sorted(map(tuple, merge.merge(base, both).collect())) == [(1, "a2"), (2, "old"), (3, "b2")]
    assert sorted(map(tuple, merge.merge(base, both).collect())) == [(1, "a2"), (2, "old"), (3, "b2")]
    assert merge._versions() == [1, 2]


def test_suggestions_skip_what_a_seller_has(spark):
    """A shop made up for the test: "a" sells the best products, and "b" lists one without a sale."""
    products = {"a": range(0, 8), "b": range(5, 15), "c": [20]}
    orders, items = [], []
    for seller, own in products.items():
        for p in own:
            for copy in range(30 - p):
                orders.append((f"{seller}{p}-{copy}", "x", "delivered", dt.datetime(2018, 1, 1), None, None, None, dt.datetime(2018, 2, 1)))
                items.append((f"{seller}{p}-{copy}", 1, f"p{p:02}", seller, None, Decimal(5), None))
    items.append(("missing", 1, "p00", "b", None, Decimal(5), None))
    shop = Marketplace(spark.createDataFrame([(s, None, None, None if s == "c" else "QP") for s in "abcd"], SELLERS_SCHEMA),
                       spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(items, ITEMS_SCHEMA))
    rows = sorted(tuple(r) for r in sellers.range_extension(shop).collect())
    assert rows == [("a", i + 1, f"p{8 + i:02}", 22 - i, 1) for i in range(5)] + [("b", i, f"p{i:02}", 30 - i, 1) for i in range(1, 5)]


def test_suggestions_read_items_twice_and_count_a_shared_order_once(spark):
    # made-up rows: s1 and s2 of one state sell p1 in the same order, s3 and s4 have no state, s4 has only an undelivered p3;
    # the first order, its items and s1 come twice
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(_):
        read.add(1)
        return True

    sold = [("o1", "s1", "p1"), ("o1", "s2", "p1"), ("o2", "s1", "p2"), ("o3", "s2", "p3"), ("o4", "s2", "p3"), ("o5", "s3", "p1"),
            ("o6", "s4", "p2"), ("o7", "s4", "p3"), ("o8", "s3", "p3"), ("gone", "s1", "p4"), ("o1", None, "p1")]
    items = [(o, n, p, s, None, None, None) for n, (o, s, p) in enumerate(sold)]
    orders = [(f"o{n}", "c", "shipped" if n == 7 else "delivered", None, None, None, None, None) for n in range(1, 9)]
    shop = Marketplace(
        spark.createDataFrame([(s, None, None, "QP" if s in ("s1", "s2") else None) for s in ("s1", "s1", "s2", "s3", "s4")], SELLERS_SCHEMA),
        spark.createDataFrame(orders + orders[:1], ORDERS_SCHEMA),
        spark.createDataFrame(items + items[:2], ITEMS_SCHEMA).filter(seen.asNondeterministic()("order_id")))
    rows = sorted(tuple(r) for r in sellers.range_extension(shop).collect())
    assert rows == [("s1", 1, "p3", 2, 1), ("s2", 1, "p2", 1, 1), ("s3", 1, "p2", 1, 1), ("s4", 1, "p1", 1, 1)]
    assert read.value == 2 * 13
