"""The kept seller performance table equals a rebuild after every batch."""
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sellerlens.operators.rfm import seller_performance
from sellerlens.plans import performance, storage
from sellerlens.sources.tables import Marketplace
from sellerlens.sources.versions import Versions


def test_batches_and_stops_give_the_rebuilt_table(spark, monkeypatch):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    target, refreshed = tempfile.mkdtemp(prefix="performance-"), tempfile.mkdtemp(prefix="refresh-")
    commit, calls = performance.BucketedTables.commit, []

    def stop(store):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        commit(store)
    monkeypatch.setattr(performance.BucketedTables, "commit", stop)
    with pytest.raises(RuntimeError):
        performance.seller_performance_updates(spark, data, target=target)
    log = sorted(performance.seller_performance_updates(spark, data, target=target).collect())
    assert log == sorted(performance.seller_performance_updates(spark, data, target=target).collect()) and len(calls) == 4
    storage.versioned_refresh_job(spark, data, target=refreshed)
    tables = Versions(spark, refreshed)
    rebuilt = {r["seller_id"]: r for r in seller_performance(Marketplace(*[tables.read(t) for t in storage.SHOP_TABLES])).collect()}
    assert {r["seller_id"]: r for r in performance.PerformanceTable(spark, target).current().collect()} == rebuilt
    start = {r["seller_id"]: r for r in spark.read.parquet(f"{target}/at_start").collect()}
    assert {r["seller_id"]: r["change"] for r in log} == {s: "changed" if s in start else "new" for s, r in rebuilt.items() if start.get(s) != r}
    assert all(r["total_orders"] == rebuilt[r["seller_id"]]["total_orders"] for r in log)
    # an order of one item that moves to another seller rewrites a few buckets only
    table = performance.PerformanceTable(spark, target)
    item = table.store.read("order_items").filter("price > 0").first()
    other = next(s for s in rebuilt if s != item["seller_id"])
    moved = spark.createDataFrame([item], table.store.schemas["order_items"]).withColumns({"seller_id": F.lit(other), "file_name": F.lit("~")})
    table.apply({"order_items": moved})
    assert sum(batch == table.store.batch - 1 for batch in table.store.places.values()) <= 3 + 2 * 3 < 6 * 4
    after = {r["seller_id"]: r for r in table.current().collect()}
    assert {s for s in rebuilt if after[s] != rebuilt[s]} <= {other, item["seller_id"]} and after[other] != rebuilt[other]


@pytest.mark.parametrize("small_batch", [0, 1000])
def test_a_batch_stores_only_its_own_rows(spark, monkeypatch, small_batch):
    monkeypatch.setattr(performance, "SMALL_BATCH", small_batch)
    table = performance.PerformanceTable(spark, tempfile.mkdtemp(prefix="performance-"))
    rows = lambda name, sql: spark.sql(sql).select(*[F.col(f.name).cast(f.dataType) for f in table.store.schemas[name]])
    orders = """select concat('o', id) order_id, concat('c', id % 30) customer_id, 'delivered' order_status,
                timestamp_ntz'2018-01-01 00:00:00' order_purchase_timestamp, '' file_name, 0 line_no from range(100)"""
    items = """select concat('o', id) order_id, 1 order_item_id, concat('s', id % 4) seller_id, 2 price, '' file_name, 0 line_no
               from range(100)"""
    sellers = "select concat('s', id) seller_id, 'XY' seller_state, 'x' seller_city, '' file_name, 0 line_no from range(4)"
    table.apply({"sellers": rows("sellers", sellers), "order_headers": rows("order_headers", f"{orders} union all {orders}"),
                 "order_items": rows("order_items", f"{items} union all {items}")})
    figures = lambda: {r["seller_id"]: (r["total_orders"], int(r["total_revenue"]), r["unique_customers"]) for r in table.current().collect()}
    assert figures() == {f"s{s}": (25, 50, 15) for s in range(4)}  # copies count once
    # an item moves from s0 to s1 in a later file, an earlier file says otherwise, and an order of s2 is cancelled
    table.apply({"order_items": rows("order_items", "select 'o0' order_id, 1 order_item_id, 's1' seller_id, 7 price, 'b' file_name, 2 line_no")})
    event = "timestamp_ntz'2018-02-01 00:00:00'"
    table.apply({"order_items": rows("order_items", "select 'o0' order_id, 1 order_item_id, 's0' seller_id, 9 price, 'a' file_name, 2 line_no"),
                 "order_changes": rows("order_changes", f"select 1 change_id, 'o2' order_id, 'canceled' order_status, {event} changed_at, {event} received_at")})
    customers = lambda s, without=(): len({i % 30 for i in range(s, 100, 4) if i not in without})
    assert figures() == {"s0": (24, 48, customers(0, (0,))), "s1": (26, 57, customers(1) + 1), "s2": (25, 50, customers(2, (2,))), "s3": (25, 50, 15)}
    assert [spark.read.parquet(f"{table.store.root}/order_items/batch={b}").count() for b in (1, 2)] == [1, 1]
