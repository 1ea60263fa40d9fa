"""Visible text of odd pages, and verdicts on many small hosts."""
import time

import pytest
from pyspark.sql import functions as F

from sellerlens.llm import host_quality, warc


@pytest.mark.parametrize("page,text", [
    ("a<!-- x --><b>c</b>", "a c"), ("a<!-- x <script>y</script> --> b", "a b"), ("a<script>b<!-- c</script>d-->e", "a d-->e"),
    ("a<SCRIPT src=x>b</Script >c", "a c"), ("a<!-- never closed <p>b", "a"), ("a<style>never closed", "a"), ("a<b", "a<b"),
    ("<head><title>t</title><body>x", "x"), ("<head>x<p>y", "x\ny"), ("1 < 2 > 0", "1 < 2 > 0"), ("<header>a</header>b", "a\nb"), (None, ""),
])
def test_hidden_parts(page, text):
    assert warc.plain_text(page) == text


def test_broken_pages_take_linear_time():
    start = time.process_time()
    for part in ("<!-- ", "<script>", "<head>", "<a ", "<title>", "<title ", "</script ", "<!-- --> <p", "<div"):
        page = part * (2_000_000 // len(part))
        warc.plain_text(page)
        warc.page_title(page)
    assert time.process_time() - start < 30


def test_every_record_has_a_date(spark):
    pages = spark.createDataFrame([("<r1>", "http://a.test", None, None, "<title>A\n b</title>x")] * 2 + [("<r2>", None, "2019-01-01T00:00:00Z", None, "")],
                                  "record_id string, target_uri string, date string, headers map<string,string>, payload string")
    rows = warc.derived_records(pages, "2020-01-31T00:00:00Z").collect()
    assert sorted(r["headers"]["WARC-Date"][:4] for r in rows) == ["2019"] * 2 + ["2020"] * 4
    assert sum("title: A b" in r["block"] for r in rows) == 2
    assert all(r["headers"]["WARC-Date"] for r in warc.derived_records(pages).collect())
    assert warc.derived_records(pages.limit(0)).count() == 0


def test_small_hosts_are_not_judged_by_chance(spark):
    docs = spark.range(15_000).select(F.concat(F.lit("host"), F.floor(F.col("id") / 3)).alias("host"), (F.xxhash64("id") % 10 < -3).alias("failed"))
    bad = spark.range(300).select(F.lit("bad").alias("host"), (F.col("id") % 10 > 0).alias("failed"))
    verdicts = {r["host"]: r for r in host_quality.host_verdicts(docs.union(bad)).collect()}
    assert [h for h, r in verdicts.items() if r["host_rejected"]] == ["bad"]
    assert host_quality.host_verdicts(docs.limit(0)).count() == 0


def test_hosts_that_differ_are_judged_by_themselves(spark):
    rows = spark.range(4000).select((F.col("id") % 40).alias("host"), ((F.col("id") % 40 < 10) & (F.col("id") % 100 < 90)).alias("failed"))
    verdicts = host_quality.host_verdicts(rows).collect()
    assert {r["host"] for r in verdicts if r["host_rejected"]} == set(range(10))
