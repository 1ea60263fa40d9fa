"""Write jobs: reruns replace, counts read back, merges equal a brute-force replay."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from sellerlens.operators.bases import item_lines
from sellerlens.operators.rfm import activity_of_lines
from sellerlens.plans import jobs, reports
from sellerlens.sources import upload
from sellerlens.sources.sinks import ProgressLog
from sellerlens.sources.tables import TABLES, Marketplace, load_marketplace, read_table


def test_report_jobs_rerun_and_export(spark, sf001):
    target = tempfile.mkdtemp(prefix="job-")
    first = sorted(jobs.all_reports_job(spark, sf001, target=target).collect())
    second = sorted(jobs.all_reports_job(spark, sf001, target=target).collect())
    assert first == second and len(first) == 8
    for name, rows, csv_rows in first:
        assert rows == csv_rows == getattr(reports, name)(spark, sf001).count()
    # The two tiering reports are built from one written tiers table.
    for name in ("rfm_top_sellers", "rfm_tier_summary"):
        written = spark.read.parquet(f"{target}/tables/{name}")
        assert sorted(written.collect()) == sorted(getattr(reports, name)(spark, sf001).collect())


def test_reports_need_no_join_once_lines_are_given(spark):
    """A shop made up for the test: orders of several sellers and lines over some months."""
    day = lambda i: dt.datetime(2017, 12, 1) + dt.timedelta(i * 3)
    orders = [(f"o{i}", f"c{i % 7}", "delivered" if i % 5 else "canceled", day(i), None, None, None, day(i)) for i in range(60)]
    items = [(f"o{i}", n, f"p{i % 9}", f"s{(i + n // 2) % 4}", None, Decimal(i * n), None) for i in range(62) for n in (1, 2, 3)]
    rows = {"sellers": [(f"s{i}", None, None, "QP" if i else None) for i in range(5)], "order_headers": orders + orders[:3], "order_items": items + items[:3]}
    m = Marketplace(*[spark.createDataFrame(found, TABLES[t][0]) for t, found in rows.items()])
    unread = lambda df: df.withColumn("order_id", F.raise_error(F.lit("read again")).cast("string"))
    shared = Marketplace(m.sellers, unread(m.orders), unread(m.items), item_lines(m).localCheckpoint())
    for name, report in jobs.OTHER_REPORTS.items():
        assert sorted(report(shared).collect(), key=str) == sorted(report(m).collect(), key=str), name
    counted = {r["seller_id"]: r["orders"] for r in activity_of_lines(shared.lines).collect()}
    assert counted == {s: len({o for o, _, _, seller, *_ in items if seller == s}) for s in ("s0", "s1", "s2", "s3")}


def test_tiering_job_writes_both_reports(spark, sf001):
    target = tempfile.mkdtemp(prefix="tiering-")
    counts = dict(jobs.seller_tiering_job(spark, sf001, target=target).collect())
    assert counts == {"rfm_top_sellers": reports.rfm_top_sellers(spark, sf001).count(),
                      "rfm_tier_summary": reports.rfm_tier_summary(spark, sf001).count()}


def test_progress_log_resumes_unfinished_run(spark):
    root = tempfile.mkdtemp(prefix="progress-")
    log = ProgressLog(spark, root).begin()
    log.mark("a")  # stopped here
    resumed = ProgressLog(spark, root).begin()
    assert resumed.is_done("a") and not resumed.is_done("b")
    resumed.mark("b")
    resumed.end()
    fresh = ProgressLog(spark, root).begin()
    assert not fresh.is_done("a") and fresh.run_id == resumed.run_id + 1


def test_order_layout_counts_every_row(spark, sf001):
    layout = jobs.write_order_layout(spark, sf001, target=tempfile.mkdtemp(prefix="layout-"))
    assert layout.agg(F.sum("row_count")).first()[0] == read_table(spark, sf001, "order_headers").count()


def test_dedup_keeps_one_copy_and_quarantines_repeats(spark, sf001):
    target = tempfile.mkdtemp(prefix="dedup-")
    clean = jobs.dedup_order_items(spark, sf001, target=target)
    stored = read_table(spark, sf001, "order_items")
    assert clean.count() == stored.distinct().count()
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert clean.count() + quarantine.agg(F.sum("repeat_count")).first()[0] == stored.count()


def test_order_upserts_equal_replay_in_file_order(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    target = tempfile.mkdtemp(prefix="upsert-")
    got = jobs.upsert_upload_items(spark, data_dir, target=target)
    again = jobs.upsert_upload_items(spark, data_dir, target=target)
    lines = read_table(spark, data_dir, "upload_lines")
    table = {(r["order_id"], r["order_item_id"]): tuple(r) for r in
             load_marketplace(spark, data_dir).unique_items().select(*upload.TARGETS["order_items"][0].fieldNames())
             .collect()}
    rows = upload.loaded_rows(lines, "order_items", with_source=True).orderBy("file_name", "line_no").collect()
    for r in rows:
        table[(r["order_id"], r["order_item_id"])] = tuple(r)[2:]
    assert sorted(got.collect()) == sorted(table.values()) == sorted(again.collect())


def test_register_views_publish_four_views(spark, sf001):
    counts = {r["view_name"]: r["row_count"] for r in jobs.register_views(spark, sf001).collect()}
    assert counts["order_items"] == read_table(spark, sf001, "order_items").count()
    assert spark.sql("SELECT count(*) FROM seller_performance").first()[0] == counts["seller_performance"]


def test_first_merge_reads_the_stored_rows_once(spark):
    """Rows made up for the test: k1 comes in two files, k3 is new, the table's k2 is repeated and k4 has no value."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(_):
        read.add(1)
        return True

    stored = spark.createDataFrame([("k1", "old"), ("k2", "old"), ("k2", "old"), ("k4", None)], "k string, v string")
    rows = spark.createDataFrame([("k1", "b", "b.csv", 2), ("k1", "a", "a.csv", 9), ("k3", None, "a.csv", 3)],
                                 "k string, v string, file_name string, line_no int")
    merge = jobs.KeyedMerge(spark, tempfile.mkdtemp(prefix="merge-"), ["k"])
    got = merge.merge(stored.filter(seen.asNondeterministic()("k")).distinct(), rows)
    assert sorted(map(tuple, got.collect())) == [("k1", "b"), ("k2", "old"), ("k3", None), ("k4", None)]
    assert read.value == 4


def test_nightly_refresh_applies_uploads_then_events(spark, monkeypatch):
    """A shop, upload files and status events made up for the test."""
    at, later = dt.datetime(2018, 1, 2, 3, 4, 5), dt.datetime(2018, 3, 1)
    root = tempfile.mkdtemp(prefix="shop-")
    files = {
        "sellers_001.csv": ["seller_id,seller_zip_code_prefix,seller_city,seller_state", "s2,01234,velho,QP"],
        "orders_001.csv": [",".join(TABLES["order_headers"][0].fieldNames()), f"o2,c2,canceled,{at},,,,{later}"],
        "order_items_001.csv": [",".join(TABLES["order_items"][0].fieldNames()), f"o2,1,p1,s2,{at},7.50,1.00"],
        "order_items_002.csv": [",".join(TABLES["order_items"][0].fieldNames()), f"o1,1,p1,s1,{at},oops,1.00"],
    }
    rows = {
        "sellers": [("s1", "01234", "velho", "QP")] * 2,
        "order_headers": [("o1", "c1", "delivered", at, None, None, None, later)],
        "order_items": [("o1", 1, "p1", "s1", at, Decimal(5), Decimal(1))],
        "order_changes": [{"change_id": i, "order_id": o, "order_status": "delivered", "changed_at": later, "received_at": later}
                          for i, o in enumerate(["o2", "unknown"])],
        "upload_lines": [{"file_name": f, "line_no": n + 1, "line": x} for f, lines in files.items() for n, x in enumerate(lines)],
    }

    def run(name, **tables):
        for table, found in tables.items():
            schema = TABLES[table][0]
            found = [tuple(r[c] if c in r else None for c in schema.fieldNames()) if isinstance(r, dict) else r for r in found]
            spark.createDataFrame(found, schema).write.parquet(f"{root}/{name}/{table}.parquet")
        return lambda: {r["seller_id"]: (r["total_orders"], r["total_revenue"]) for r in
                        jobs.nightly_refresh_job(spark, f"{root}/{name}", f"{root}/{name}-out").collect()}

    full = run("full", **rows)
    expected = {"s1": (1, Decimal("5.00")), "s2": (1, Decimal("7.50"))}
    parsed, check_lines = [], upload.check_lines
    monkeypatch.setattr(upload, "check_lines", lambda lines, table: parsed.append(table) or check_lines(lines, table))
    assert full() == expected
    assert sorted(parsed) == sorted(upload.TARGETS), "the lines of each table are parsed once"
    assert full() == expected, "a second run applies nothing twice"
    assert [r["order_id"] for r in spark.read.parquet(f"{root}/full-out/order_changes/quarantine").collect()] == ["unknown"]
    assert [r["column_name"] for r in spark.read.parquet(f"{root}/full-out/bad_lines").collect()] == ["price"]
    assert spark.read.parquet(f"{root}/full-out/reports/tables/monthly_trend").count() > 0
    quiet = run("quiet", **rows | {"order_changes": [], "upload_lines": []})
    assert quiet() == {r["seller_id"]: (r["total_orders"], r["total_revenue"]) for r in
                       reports.seller_performance(spark, f"{root}/quiet").collect()}
