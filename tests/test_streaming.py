"""Streaming jobs fed in several files, stopped and resumed, end equal to the batch answer."""

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

from oracle import assert_same
from pyspark.sql import Window
from pyspark.sql import functions as F

from sellerlens.operators import growth_sql, quality_sql
from sellerlens.sources import upload
from sellerlens.sources.tables import ITEMS_SCHEMA, ORDERS_SCHEMA, SELLERS_SCHEMA, read_table
from sellerlens.streaming import alerts, alerts_sql, incremental, sales, status, uploads


def _split(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order (file k holds the k-th slice)."""
    ranked = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for k in range(1, parts + 1):
        path = os.path.join(folder, f"part-{k:03d}")
        ranked.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(paths, landing, upto):
    """Expose the first ``upto`` slices in the landing folder, as files arriving."""
    os.makedirs(landing, exist_ok=True)
    for k, path in enumerate(paths[:upto]):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                dst = os.path.join(landing, f"{k:03d}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(path, f), dst)


def test_current_status_survives_restart_and_redelivery(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    changes = read_table(spark, sf001, "order_changes")
    paths = _split(spark, changes, "received_at", 4, f"{work}/slices")
    landing, target = f"{work}/landing", f"{work}/out"
    _land(paths, landing, 2)
    status.current_order_status_stream(spark, sf001, source=landing, target=target, max_files_per_trigger=1)
    _land(paths, landing, 4)
    got = status.current_order_status_stream(spark, sf001, source=landing, target=target,
                                             max_files_per_trigger=1)
    assert_same(got, sf001, quality_sql.CURRENT_ORDER_STATUS)


def test_daily_changes_count_late_events_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    paths = _split(spark, read_table(spark, sf001, "order_changes"), "received_at", 3, f"{work}/slices")
    _land(paths, f"{work}/landing", 3)
    got = status.daily_status_changes_stream(spark, sf001, source=f"{work}/landing", target=f"{work}/out",
                                             max_files_per_trigger=1)
    assert_same(got, sf001, quality_sql.DAILY_STATUS_CHANGES)


def test_monthly_gmv_when_items_arrive_before_orders(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    items = _split(spark, read_table(spark, sf001, "order_items"), "order_id", 2, f"{work}/items")
    orders = _split(spark, read_table(spark, sf001, "order_headers"), "order_purchase_timestamp", 2,
                    f"{work}/orders")
    il, ol, out = f"{work}/il", f"{work}/ol", f"{work}/out"
    _land(items, il, 2)
    _land(orders, ol, 1)
    sales.monthly_gmv_stream(spark, sf001, items_source=il, orders_source=ol, target=out, max_files_per_trigger=1)
    _land(orders, ol, 2)
    got = sales.monthly_gmv_stream(spark, sf001, items_source=il, orders_source=ol, target=out,
                                   max_files_per_trigger=1)
    assert_same(got, sf001, quality_sql.MONTHLY_GMV)
    firsts = sales.new_sellers_stream(spark, sf001, items_source=il, orders_source=ol, target=f"{work}/new",
                                      max_files_per_trigger=1)
    assert_same(firsts, sf001, quality_sql.NEW_SELLERS)


def test_monthly_gmv_joins_each_batch_once(spark, monkeypatch):
    # made-up rows: a repeated item, one without price, one of an unknown seller, an order without purchase time
    work = tempfile.mkdtemp(prefix="stream-")
    day = datetime(2018, 1, 5)
    orders = [(o, "c", state, time, None, None, None, day) for o, state, time in (
        ("o1", "delivered", day), ("o2", "delivered", datetime(2018, 2, 1)), ("o3", "delivered", None), ("o4", "shipped", day))]
    items = [(o, n, "p", seller, day, price, None) for o, n, seller, price in (
        ("o1", 1, "s", Decimal("5.00")), ("o1", 1, "s", Decimal("5.00")), ("o1", 2, "s", None), ("o1", 3, "x", Decimal("1.00")),
        ("o2", 1, "s", Decimal("7.50")), ("o3", 1, "s", Decimal("9.00")), ("o4", 1, "s", Decimal("2.00")))]
    spark.createDataFrame([("s", None, None, None)], SELLERS_SCHEMA).write.parquet(f"{work}/sellers.parquet")
    spark.createDataFrame(items, ITEMS_SCHEMA).write.parquet(f"{work}/items")
    for part, rows in (("undated", orders[2:3]), ("dated", orders[:2] + orders[3:])):
        spark.createDataFrame(rows, ORDERS_SCHEMA).coalesce(1).write.parquet(f"{work}/{part}")
    joined, pairs = spark.sparkContext.accumulator(0), sales.delivered_pairs

    def counted(*args):
        @F.udf("boolean")
        def seen(_):
            joined.add(1)
            return True
        return pairs(*args).filter(seen.asNondeterministic()("order_id"))

    monkeypatch.setattr(sales, "delivered_pairs", counted)
    given = dict(items_source=f"{work}/items", orders_source=f"{work}/landing", target=f"{work}/out")
    _land([f"{work}/undated"], f"{work}/landing", 1)
    assert sales.monthly_gmv_stream(spark, work, **given).count() == 0
    _land([f"{work}/undated", f"{work}/dated"], f"{work}/landing", 2)
    got = {tuple(r) for r in sales.monthly_gmv_stream(spark, work, **given).collect()}
    assert got == {(date(2018, 1, 1), Decimal("5.00"), 2, 1), (date(2018, 2, 1), Decimal("7.50"), 1, 1)}
    assert joined.value == 5


def test_late_orders_withdraw_alerts(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    items, orders = read_table(spark, sf001, "order_items"), read_table(spark, sf001, "order_headers")
    _land(_split(spark, items, "order_id", 1, f"{work}/items"), f"{work}/il", 1)
    # every second order comes late, after the newest of the others
    slices = _split(spark, orders, F.xxhash64("order_id") % 2, 2, f"{work}/orders")
    _land(slices, f"{work}/ol", 1)
    given = dict(items_source=f"{work}/il", orders_source=f"{work}/ol", target=f"{work}/out", max_files_per_trigger=1)
    early = {(r["seller_id"], r["quiet_since"]) for r in alerts.silent_seller_alerts(spark, sf001, **given).collect()}
    _land(slices, f"{work}/ol", 2)
    final = alerts.silent_seller_alerts(spark, sf001, **given)
    assert_same(final, sf001, alerts_sql.SILENT_SELLERS)
    assert early - {(r["seller_id"], r["quiet_since"]) for r in final.collect()}


def test_silent_sellers_with_repeated_rows(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = alerts.silent_seller_alerts(spark, data_dir, target=tempfile.mkdtemp(prefix="stream-"))
    assert_same(got, data_dir, alerts_sql.SILENT_SELLERS)


def test_incremental_seller_months_equal_full_build(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    sources = {}
    for table, col in (("sellers", "seller_id"), ("order_headers", "order_purchase_timestamp"),
                       ("order_items", "order_id")):
        paths = _split(spark, read_table(spark, sf001, table), col, 3, f"{work}/{table}")
        _land(paths, f"{work}/land-{table}", 2)
        sources[table] = (paths, f"{work}/land-{table}")
    landing = {t: v[1] for t, v in sources.items()}
    incremental.seller_months_incremental(spark, sf001, sources=landing, target=f"{work}/out",
                                          max_files_per_trigger=1)
    for paths, land in sources.values():
        _land(paths, land, 3)
    got = incremental.seller_months_incremental(spark, sf001, sources=landing, target=f"{work}/out",
                                                max_files_per_trigger=1)
    assert_same(got, sf001, growth_sql.SELLER_MONTHS)


def test_upload_stream_matches_batch_report(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    work = tempfile.mkdtemp(prefix="stream-")
    lines = read_table(spark, data_dir, "upload_lines")
    paths = _split(spark, lines, "line", 3, f"{work}/slices")  # lines of a file arrive out of order
    _land(paths, f"{work}/landing", 1)
    uploads.upload_files_stream(spark, data_dir, source=f"{work}/landing", target=f"{work}/out")
    _land(paths, f"{work}/landing", 3)
    got = uploads.upload_files_stream(spark, data_dir, source=f"{work}/landing", target=f"{work}/out")
    want = upload.file_report(lines)
    assert sorted(got.collect()) == sorted(want.collect())
    ingest = uploads.UploadIngest(spark, f"{work}/out")
    for table in upload.TARGETS:
        assert sorted(ingest.table(table).collect()) == sorted(upload.loaded_rows(lines, table).collect())
