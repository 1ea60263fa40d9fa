"""Results that hinge on the last cent, on late events and on odd upload lines, worked out by hand."""
import random
import uuid
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from sellerlens.functions.exprs import exact_ratio
from sellerlens.operators import approx, rfm
from sellerlens.session import work_path
from sellerlens.sources import upload
from sellerlens.sources.tables import CHANGES_SCHEMA
from sellerlens.streaming import status


def test_ratios_round_once(spark):
    draw = random.Random(1)
    pairs = [("4999999.00", "100000000000.00"), ("0.01", "2.00"), ("-0.01", "2.00"), ("1.00", "0.00"), ("49999.99", "1000000000.00")]
    pairs += [(str(Decimal(draw.randrange(-10 ** 12, 10 ** 12)) / 100), str(Decimal(draw.randrange(1, 10 ** draw.randrange(1, 12))) / 100))
              for _ in range(300)]
    df = spark.createDataFrame(pairs, "a string, b string").select(F.col("a").cast("decimal(20,2)"), F.col("b").cast("decimal(20,2)"))
    for r in df.withColumn("q", exact_ratio("a", "b")).collect():
        exact = (r["a"] / r["b"]).quantize(Decimal("0.01"), ROUND_HALF_UP) if r["b"] else None
        assert r["q"] == exact


def test_small_revenue_share_is_not_rounded_up(spark):
    tiers = spark.createDataFrame([("Champions", 1, Decimal("49999.99")), ("At Risk", 1, Decimal("999950000.01"))],
                                  "seller_tier string, frequency long, monetary decimal(20,2)")
    shares = {r["seller_tier"]: r["revenue_percentage"] for r in rfm.rfm_tier_summary(tiers).collect()}
    assert shares["Champions"] == Decimal("0.00")


def test_late_events_count_in_any_batch(spark):
    start = datetime(2018, 1, 1)
    files = [[(i, f"o{i}", "shipped", start + timedelta(days=d), start + timedelta(days=d)) for i in ids]
             for d, ids in ((100, range(0, 10)), (200, range(10, 20)), (300, [*range(20, 30), 5]), (1, range(30, 40)))]
    files[2][-1] = files[0][5]  # a redelivered event
    source, target = (work_path(spark, "late-events-test", uuid.uuid4().hex) for _ in range(2))

    def deliver(some):
        for rows in some:
            spark.createDataFrame(rows, CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            found = [{tuple(r) for r in job(spark, "", source=source, target=f"{target}/{job.__name__}", max_files_per_trigger=1).collect()}
                     for job in (status.daily_status_changes_stream, status.current_order_status_stream)]
        return found
    days, orders = deliver(files)
    assert {d[0] for d in days} == {(start + timedelta(days=d)).date() for d in (1, 100, 200, 300)} and {d[2] for d in days} == {10}
    assert len(orders) == 40 and {o[3] for o in orders} == {1}


def test_odd_upload_lines(spark):
    """The lines are made up: a very long field, an unclosed quote, one key written in two ways."""
    def lines(name, *data):
        return [(name, i + 1, x) for i, x in enumerate(["header", *data])]
    times = ",2018-01-01 00:00:00,1.00,1.00"
    frame = spark.createDataFrame(
        lines("sellers_1.csv", f's1,12345,"{"x" * 100_000}",qp') + lines("sellers_2.csv", 's2,12345,"abc,qp', )
        + lines("sellers_3.csv", 's3,12345,"abc', 's4,12345,"a ""b"", c",qp') + lines("sellers_4.csv", 's5,12345,"abc"x,qp')
        + lines("order_items_1.csv", f"o1,1,p,s{times}", f"o1,01,p,s{times}") + lines("order_items_2.csv", f"o1,1,p,s{times}", f"o1,2,p,s{times}"),
        "file_name string, line_no int, line string")
    bad = {(r["file_name"], r["line_no"]): (r["reason"], r["column_name"]) for r in upload.bad_lines(frame).collect()}
    assert bad == {("sellers_1.csv", 2): ("too_long", "seller_city"), ("sellers_2.csv", 2): ("bad_value", "seller_city"),
                   ("sellers_3.csv", 2): ("field_count", None), ("sellers_4.csv", 2): ("bad_value", "seller_city")}
    loaded = {r["file_name"] for r in upload.file_report(frame).filter("loaded").collect()}
    assert loaded == {"order_items_2.csv"}


def test_approximate_scores_stay_close(spark):
    n = 30_000
    metrics = spark.range(n).select(
        F.md5(F.col("id").cast("string")).alias("seller_id"), (F.xxhash64("id") % 300 + 300).alias("recency_days"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 1).alias("frequency"),
        (F.abs(F.xxhash64("id", F.lit(1))) % 1000 + 1).cast("decimal(20,2)").alias("monetary"))
    rows = approx.rfm_scores_approx(metrics).collect()
    for score, order in (("recency_score", lambda r: (-r["recency_days"], r["seller_id"])),
                         ("frequency_score", lambda r: (r["frequency"], r["seller_id"])),
                         ("monetary_score", lambda r: (r["monetary"], r["seller_id"]))):
        for i, r in enumerate(sorted(rows, key=order)):
            assert any(r[score] == min(max(j, 0), n - 1) * 5 // n + 1 for j in (i - n // 200, i, i + n // 200))
