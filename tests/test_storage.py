"""Lookup layout, CSV backup and versioned tables."""
import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from sellerlens.plans import jobs, storage, storage_sql
from sellerlens.sources.tables import ITEMS_SCHEMA, ORDERS_SCHEMA, SELLERS_SCHEMA, TABLES, read_table
from sellerlens.sources.versions import Versions


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(storage.write_lookup_layout, storage_sql.SELLER_LOOKUP_PROFILE),
                                     (storage.csv_backup_restore_job, storage_sql.COLUMN_PROFILE)])
def test_matches_reference_sql(spark, data, job, sql):
    target = tempfile.mkdtemp(prefix="storage-")
    for _ in range(2 if data == "odd" else 1):  # a rerun replaces what was written
        assert_same(job(spark, folder(data), target=target), folder(data), sql)


def test_bucketed_tables_join_without_a_shuffle(spark, sf001):
    target = tempfile.mkdtemp(prefix="lookup-")
    storage.write_lookup_layout(spark, sf001, target=target, buckets=6)
    tables = {t.name.rsplit("_", 1)[0]: spark.table(t.name) for t in spark.catalog.listTables()
              if t.name.endswith(storage.data_tag(target))}
    items, orders = tables["order_items"], tables["order_headers"]
    for name, df in tables.items():
        stored = read_table(spark, sf001, name)
        assert df.count() == stored.count() and df.exceptAll(stored).isEmpty()
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan(items.hint("merge").join(orders, "order_id"))
    one = items.first()
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # the plan then names the buckets
    assert "SelectedBucketsCount: 1 out of 6" in plan(items.filter(F.col("order_id") == one["order_id"]))
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    mine = items.filter(F.col("seller_id") == one["seller_id"])
    assert "PushedFilters: [IsNotNull(seller_id), EqualTo(seller_id" in plan(mine)
    assert mine.count() == read_table(spark, sf001, "order_items").filter(F.col("seller_id") == one["seller_id"]).count()


@pytest.fixture
def awkward_shop(spark):
    """Texts made up to be hard to write as CSV."""
    root = tempfile.mkdtemp(prefix="shop-")
    texts = ["", None, " a ", '"', '""', 'a"b,c', "line\nbreak", "cr\rlf\r\n", "\\", '\\"', "\\N", "é é", "00123", "#x", ",", "null", "'", "\t"]
    sellers = [(f"s{i}", t, t, t) for i, t in enumerate(texts)] * 2
    time = dt.datetime(2018, 1, 2, 3, 4, 5, 678901)
    orders = [("o1", "c", "delivered", time, None, dt.datetime(1969, 12, 31, 23, 59, 59, 1), None, time)]
    items = [("o1", 1, "p", "s1", None, Decimal("-0.10"), None), ("o1", 2, "p", "s1", time, Decimal("99999999.99"), Decimal("0.00"))]
    for name, rows, schema in (("sellers", sellers, SELLERS_SCHEMA), ("order_headers", orders, ORDERS_SCHEMA), ("order_items", items, ITEMS_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_csv_backup_restores_every_value(spark, awkward_shop):
    target = tempfile.mkdtemp(prefix="backup-")
    storage.csv_backup_restore_job(spark, awkward_shop, target=target)
    restored = Versions(spark, f"{target}/restored")
    same = lambda: all(sorted(restored.read(t).collect(), key=str) == sorted(read_table(spark, awkward_shop, t).collect(), key=str)
                       for t in storage.SHOP_TABLES)
    assert same() and restored.read("order_items").schema.simpleString() == TABLES["order_items"][0].simpleString()
    # one price that isn't a number stops the restore, and the earlier tables stay
    spark.createDataFrame([("order_id,n,p,s,d,price,f",), ('o1,1,p,s1,,12x,',)], "value string").coalesce(1).write.mode("overwrite").text(f"{target}/csv/order_items")
    with pytest.raises(Exception, match="12x|MALFORMED|FAILED_READ"):
        storage.restore_backup(spark, f"{target}/csv", restored)
    assert len(restored.published()) == 1 and same()


def test_readers_see_whole_versions_only(spark):
    tables = Versions(spark, tempfile.mkdtemp(prefix="versions-"))
    with pytest.raises(FileNotFoundError):
        tables.read("a")
    both = lambda n: {"a": spark.range(n), "b": spark.range(n)}
    tables.write(both(1))
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.write({"a": spark.range(2), "b": broken})
    assert [tables.read(t).count() for t in "ab"] == [1, 1]
    for n in (2, 3):
        tables.write(both(n))
    assert [v for v, _ in tables.published()] == [2, 3] and tables.read("b", 2).count() == 2
    another_run = Versions(spark, tables.root)  # leaves alone what it hasn't written
    another_run.write(both(4), keep=1)
    assert [v for v, _ in another_run.published()] == [2, 3, 4]


def test_versioned_refresh_goes_on_after_a_stop(spark, monkeypatch):
    data = folder("odd")
    whole = sorted(storage.versioned_refresh_job(spark, data, target=tempfile.mkdtemp(prefix="refresh-")).collect())
    counts = {(r["version"], r["table_name"]): r for r in whole}
    assert len(whole) == 9 and all(counts[1, t]["added_rows"] == counts[1, t]["row_count"] > 0 for t in storage.SHOP_TABLES)
    assert counts[2, "order_items"]["changed_rows"] > 0 and counts[3, "order_headers"]["added_rows"] == 0

    target = tempfile.mkdtemp(prefix="refresh-")
    steps = list(storage.REFRESH)

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(storage, "REFRESH", [steps[0], stop, steps[2]])
    with pytest.raises(RuntimeError):
        storage.versioned_refresh_job(spark, data, target=target)
    assert Versions(spark, target).read("sellers").count() == counts[1, "sellers"]["row_count"]
    monkeypatch.setattr(storage, "REFRESH", steps)
    assert sorted(storage.versioned_refresh_job(spark, data, target=target).collect()) == whole
    tables = Versions(spark, target)
    merged = jobs.upsert_upload_items(spark, data, target=tempfile.mkdtemp(prefix="merge-"))
    assert tables.read("order_items").exceptAll(merged).isEmpty() and tables.read("order_items").count() == merged.count()


def test_merged_rows_leave_other_keys_in_place(spark):
    base = spark.createDataFrame([("k1", "old", "", 0), ("k2", "late", "c", 2), ("k3", "old", "", 0)], "id string, v string, file_name string, line_no int")
    rows = spark.createDataFrame([("k1", "a", "a", 2), ("k1", "b", "b", 2), ("k2", "b", "b", 3), ("k4", "b", "b", 4)], base.schema)
    merged = jobs.merge_rows(base, rows, ["id"])
    assert {r["id"]: r["v"] for r in merged.collect()} == {"k1": "b", "k2": "late", "k3": "old", "k4": "b"}
    kept = merged._jdf.queryExecution().executedPlan().toString().split("LeftAnti")[1].split("SortAggregate")[0]
    assert "BroadcastExchange" in kept and merged.count() == 4


def test_a_refresh_shuffles_only_what_uploads_change(spark):
    """A shop, an upload file and status events made up for the test."""
    data, at = tempfile.mkdtemp(prefix="shop-"), dt.datetime(2018, 1, 2, 3, 4, 5)
    rows = {
        "sellers": [("s1", "01234", "velho", "QP")] * 2,
        "order_headers": [(f"o{i}", "c", "shipped", at, None, None, None, at) for i in range(5)],
        "order_items": [(f"o{i}", 1, "p", "s1", None, Decimal(i), None) for i in range(5)],
        "order_changes": [(i, f"o{i}", "delivered", at, at) for i in (1, 2, 9)],
        "upload_lines": [("order_items_1.csv", n + 1, line) for n, line in enumerate(["header", "o1,1,p,s1,,7.50,", "o2,1,p,s1,,2.00,", "o3,2,p,s1,,1.00,"])],
    }
    for name, found in rows.items():
        spark.createDataFrame(found, TABLES[name][0]).write.parquet(f"{data}/{name}.parquet")
    tables = Versions(spark, tempfile.mkdtemp(prefix="refresh-"))
    for step in storage.REFRESH:
        refreshed = step(spark, data, tables)
        if step is storage.REFRESH[1]:
            plans = [r.rows._jdf.queryExecution().executedPlan().toString() for r in refreshed.values()]
            assert not any("Exchange hashpartitioning" in plan for plan in plans)
        former = tables.next_version() - 1
        version = tables.write({t: r.rows for t, r in refreshed.items()}, keep=3)
        for t, r in refreshed.items() if former else ():
            before, after, key = tables.read(t, former), tables.read(t, version), list(TABLES[t][1])
            found = storage.version_changes(before, after, key, r.keys, r.columns).first()
            assert found == storage.version_changes(before, after, key).first()
            assert tuple(found)[1:] == {(1, "order_items"): (1, 1), (2, "order_headers"): (0, 2)}.get((former, t), (0, 0))


def test_a_file_that_arrives_late_does_not_undo_a_later_one(spark):
    base = spark.createDataFrame([("k1", "old"), ("k2", "old")], "id string, v string")
    rows = lambda *r: spark.createDataFrame(r, "id string, v string, file_name string, line_no int")
    first, second = ("k1", "from a", "a", 2), ("k1", "from b", "b", 2)
    for order in ([first, second], [second, first]):
        merge = jobs.KeyedMerge(spark, tempfile.mkdtemp(prefix="merge-"), ["id"])
        for row in order:
            merge.merge(base, rows(row))
        assert dict(merge.current().collect()) == {"k1": "from b", "k2": "old"}
