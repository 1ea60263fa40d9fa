"""Vector search, url templates, archive records and token totals on small made-up rows."""
import base64
import hashlib
import os
import random
import uuid

import numpy as np
from pyspark.sql import functions as F

from sellerlens.llm import token_rollup, url_templates, vector_search, warc
from sellerlens.session import work_path


def brute_force(rows, queries, k):
    usable = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    return {q: sorted((-float(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))[:k]
            for q in queries if q in usable}


def test_exact_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] * (1 + i % 3) + 0.2 * draw.normal(size=6)).tolist()) for i in range(900)]
    rows += [(900 + i, [1.0, 0.0, 0.0, 0.0, 0.0, 0.5]) for i in range(60)]  # ties
    rows += [(960, None), (961, []), (962, [0.0] * 6), (963, [1.0, None, 0, 0, 0, 0]), (964, [float("nan")] * 6),
             (965, [float("inf")] * 6), (966, [1.0, 2.0]), (970, [2.0, 1.0])]
    table = spark.createDataFrame([(i, v and [None if x is None else float(x) for x in v], 0) for i, v in rows],
                                  "vec_id long, embedding array<double>, rank int")
    queries = table.filter("vec_id % 10 = 0")
    expected = brute_force(rows, [i for i, _ in rows if i % 10 == 0], 20)
    found = {}
    for r in vector_search.nearest(table, queries).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(expected)
    for q, near in expected.items():
        assert [i for i, _ in found[q]] == [i for _, i in near]
        assert np.allclose([s for _, s in found[q]], [-s for s, _ in near], rtol=0, atol=1e-12)
    relaxed = vector_search.nearest(table, queries, factor=0.5).collect()
    hits = sum(r["vec_id"] in {i for _, i in expected[r["query_id"]]} for r in relaxed)
    assert hits >= 0.6 * sum(map(len, expected.values()))
    assert vector_search.nearest(table.limit(0), table.limit(0)).count() == 0


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_and_parts_of_urls(spark):
    cases = {  # url: host, path, rule
        "http://A.Example.COM/de/x?y#z": ("a.example.com", "/de/x", "example.com/de/"),
        "https://example.net/en/1": ("example.net", "/en/1", "example.net/en/"),
        "https://x.example.net/fr": ("x.example.net", "/fr", "net/"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None),
        "http://x.net?q=/a": ("x.net", "", None),
        "http://x.org/fr/://a#b": ("x.org", "/fr/://a", "org/fr/"),
        "a\nb://x.org/FR/\n": ("x.org", "/FR/\n", None),
        "x.net/a": ("", "", None), "": ("", "", None), "://": ("", "", None), None: ("", "", None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)] * 2, "page_id long, url string, host string")
    rows = url_templates.judge_urls(pages, RULES).collect()
    assert len(rows) == 2 * len(cases)
    for r in rows:
        assert (r["host"], r["path"], r["rule"]) == [*cases.values()][r["page_id"]]
        assert r["verdict"] == (RULES[r["rule"]] if r["rule"] else "allow")
    assert url_templates.judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_that_are_mostly_blocked_block(spark):
    urls = [f"http://shop.test/ads/{i}/banner" for i in range(200)] + [f"http://shop.test/items/{i}" for i in range(300)]
    rules = {f"shop.test/ads/{i}/": "block" for i in range(0, 120)} | {f"shop.test/items/{i}": "allow" for i in range(100, 110)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_templates.judge_urls(pages, rules).collect()
    assert {r["template"] for r in rows} == {"/ads/*/banner", "/items/*"}
    assert all(r["verdict"] == ("block" if "/ads/" in r["path"] else "allow") for r in rows)


def test_sections_without_examples_are_not_blocked_with_others(spark):
    urls = [f"http://shop.test/{section}/{i}" for section in ("de", "en", "fr", "es") for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_templates.judge_urls(pages, {"shop.test/de/": "block"}).collect()
    assert {r["template"] for r in rows} == {"/de/*", "/en/*", "/fr/*", "/es/*"}
    assert all(r["verdict"] == ("block" if r["path"].startswith("/de/") else "allow") for r in rows)


def test_ids_deep_in_a_path_are_generalised(spark):
    urls = [f"http://shop.test/a/b/c/d/e/f/g/{i}/x/{i}" for i in range(30)] + ["http://alone.test" + "/a" * 300]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_templates.judge_urls(pages, {}).collect()
    assert {r["template"] for r in rows} == {"/a/b/c/d/e/f/g/*/x/*", "/a" * 300}


def test_small_sections_with_evidence_keep_their_template(spark):
    urls = [f"http://shop.test/s{section}/{i}" for section in range(40) for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {f"shop.test/s7/{i}": "block" for i in range(10, 30)} | {f"shop.test/s{s}/1": "allow" for s in range(10, 40)}
    rows = url_templates.judge_urls(pages, rules).collect()
    assert {r["template"] for r in rows} == {"/s7/*", "/*/*"}
    assert all(r["verdict"] == ("block" if r["path"].startswith("/s7/") else "allow") for r in rows)


def test_archive_records(spark):
    page = "<html><head><title>A &amp; B</title></head><body><script>x</script><p>One&nbsp;<b>two</b></p><!-- no --><div>3 &lt; 4</div></body></html>"
    rows = [("<urn:uuid:1>", "http://a.test/", "2020-01-01T00:00:00Z", {"Server": "x"}, page), ("<urn:uuid:2>", None, None, None, None)]
    kinds = "record_id string, target_uri string, date string, headers map<string,string>, payload string"
    found = warc.derived_records(spark.createDataFrame(rows, kinds).withColumn("text", F.lit(1)))
    found = found.withColumn("bytes", warc.record_bytes(F.col("headers"), F.col("block"))).collect()
    assert len(found) == 4 and len({r["record_id"] for r in found}) == 4
    by = {(r["refers_to"], r["record_type"]): r for r in found}
    text, about = by["<urn:uuid:1>", "conversion"], by["<urn:uuid:1>", "metadata"]
    assert text["block"] == "One two\n3 < 4" and "Server: x" in about["block"] and "title: A" in about["block"]
    sha = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data.encode()).digest()).decode()
    for r in (text, about):
        h = r["headers"]
        assert h["WARC-Refers-To"] == "<urn:uuid:1>" and h["WARC-Source-Payload-Digest"] == sha(page)
        assert h["WARC-Block-Digest"] == sha(r["block"]) and int(h["Content-Length"]) == len(r["block"].encode())
        head, _, rest = bytes(r["bytes"]).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: ") and rest == r["block"].encode() + b"\r\n\r\n"
    assert by["<urn:uuid:2>", "conversion"]["block"] == "" and "WARC-Target-URI" not in by["<urn:uuid:2>", "conversion"]["headers"]


def test_token_totals_follow_changes(spark):
    ranks = token_rollup.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    kinds, draw = "doc_id long, text string, source string, lang string, tokens int", random.Random(9)
    rows = [(i, " ".join(["word"] * draw.randrange(20)), draw.choice(["a", "b", None]), "en", 0) for i in range(60)] + [(60, None, "a", None, 0)]
    count = lambda part, version="v1": token_rollup.count_tokens(spark.createDataFrame(part, kinds), ranks, version)
    store = work_path(spark, "token-totals-test", uuid.uuid4().hex)
    revised = [(i, (t or "") + " more", s, "fr", 0) for i, t, s, _, _ in rows[:20]]
    batches = [token_rollup.signed_changes(None, count(rows)), token_rollup.signed_changes(count(rows[:20]), count(revised)),
               token_rollup.signed_changes(count(rows[40:]), None), token_rollup.signed_changes(count(rows[20:30]), count(rows[20:30], "v2"))]
    for i in (0, 1, 1, 2, 0, 3, 3):  # batches that come again change nothing
        token_rollup.commit(batches[i], store, str(i))
    left = [(r, "v1") for r in revised + rows[30:40]] + [(r, "v2") for r in rows[20:30]]
    expected = {}
    for (_, text, source, lang, _), version in left:
        docs, tokens = expected.get((source, lang, version), (0, 0))
        expected[source, lang, version] = docs + 1, tokens + len(text.split())
    found = {(r["source"], r["lang"], r["tokenizer"]): (r["docs"], r["tokens"]) for r in token_rollup.totals(spark, store).collect()}
    assert found == expected
