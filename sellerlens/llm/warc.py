"""Metadata and plain-text records derived from archived web responses.

Each response gives two records of the web archive format: a ``metadata`` record with
facts about the response, and a ``conversion`` record with its text. Both name the
response they refer to, and carry its url, date and digest.
"""

from __future__ import annotations

import html
import re
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|head)\b", re.I)
#: Where hidden parts end. A page may leave out the end of its head.
ENDS = {name: re.compile(end, re.I) for name, end in {
    "": "-->", "head": r"</head\s*>|(?=<body\b)", **{n: rf"</{n}\s*>" for n in ("script", "style", "noscript", "template")}}.items()}
TITLE, TITLE_END = re.compile(r"<title\b", re.I), re.compile(r"</title\b", re.I)
BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|nav|header|footer|pre|blockquote|hr|main|body)\b[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
SPACES = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")


def visible(page: str) -> str:
    """A page without comments, scripts and the like, in one pass. What isn't closed goes on to the end, but for the head."""
    parts, at, scan, endless_head = [], 0, 0, False
    while found := HIDDEN.search(page, scan):
        name = (found[1] or "").lower()
        end = None if name == "head" and endless_head else ENDS[name].search(page, found.end())
        if end is None and name == "head":
            endless_head, scan = True, found.end()
            continue
        parts.append(page[at:found.start()])
        at = scan = end.end() if end else len(page)
    return " ".join([*parts, page[at:]])


def plain_text(page: str | None) -> str:
    """The visible text of a page, one line per block; null gives an empty text."""
    text = visible(page or "")
    last = text.rfind(">") + 1  # no tag ends after it, so none is looked for there
    text = TAG.sub("", BLOCK.sub("\n", text[:last])) + text[last:]
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(text))).strip()


def page_title(page: str | None) -> str:
    """The text of a page's title element on one line; empty without one."""
    page = page or ""
    found = TITLE.search(page)
    start = page.find(">", found.end()) + 1 if found else 0
    end = TITLE_END.search(page, start) if start else None
    return " ".join(page[start:end.start()].split()) if end else ""


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("title", StringType())]))
def texts(pages: pa.Array) -> pa.Array:
    pages = pages.to_pylist()
    return pa.StructArray.from_arrays([pa.array(map(f, pages), pa.string()) for f in (plain_text, page_title)], names=["text", "title"])


def digest(data: Column) -> Column:
    """``sha1:`` and the SHA-1 in base 32."""
    hexadecimal = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))


def record_id(*parts: Column) -> Column:
    """A record's urn, the same whenever it is built from the same values."""
    h = F.md5(F.concat_ws("\n", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]).cast("binary"))
    uuid = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("3"), F.substring(h, 14, 3)),
                       F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12))
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def derived_records(responses: DataFrame, created: str | None = None) -> DataFrame:
    """Two rows per row of (record_id, target_uri, date, headers, payload): its metadata and conversion records.

    ``payload`` is the page's text, ``headers`` a map of its source headers; they are
    kept in the metadata record. Columns: record_type, record_id, refers_to,
    target_uri, date, headers (the record's own), block (its content). Null payloads
    are empty; a null url leaves its header out. Records of responses without a date get
    the time ``created`` (as in ``2020-01-31T00:00:00Z``), or else the present one. Repeated responses give
    repeated records. Columns besides the five are ignored.
    """
    source = responses.select(
        "record_id", "target_uri", F.coalesce("date", F.lit(created or f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")).alias("date"),
        F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("source_headers"),
        F.coalesce("payload", F.lit("")).alias("payload"))
    facts = source.withColumn("payload_digest", digest(F.col("payload").cast("binary"))).withColumn("page", texts("payload")).select("*", "page.*")
    fields = F.concat_ws("\r\n", F.transform(F.array_sort(F.map_entries("source_headers")), lambda e: F.concat_ws(": ", e["key"], e["value"])))
    about = F.concat_ws("\r\n", F.when(fields != "", fields), F.concat(F.lit("title: "), "title"),
                        F.concat(F.lit("payload-length: "), F.octet_length("payload")),
                        F.concat(F.lit("text-length: "), F.octet_length("text")), F.lit(""))
    kinds = F.array(
        F.struct(F.lit("metadata").alias("record_type"), F.lit("application/warc-fields").alias("content_type"), about.alias("block")),
        F.struct(F.lit("conversion").alias("record_type"), F.lit("text/plain; charset=UTF-8").alias("content_type"), F.col("text").alias("block")))
    rows = facts.select("record_id", "target_uri", "date", "payload_digest", F.explode(kinds).alias("r")).select("*", "r.*")
    own_id = record_id(F.col("record_type"), F.col("record_id"))
    headers = {
        "WARC-Type": F.col("record_type"), "WARC-Record-ID": own_id, "WARC-Refers-To": F.col("record_id"),
        "WARC-Target-URI": F.col("target_uri"), "WARC-Date": F.col("date"), "WARC-Source-Payload-Digest": F.col("payload_digest"),
        "WARC-Block-Digest": digest(F.col("block").cast("binary")), "Content-Type": F.col("content_type"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    filled = F.map_filter(F.create_map(*[x for k, v in headers.items() for x in (F.lit(k), v)]), lambda k, v: v.isNotNull())
    return rows.select("record_type", own_id.alias("record_id"), F.col("record_id").alias("refers_to"), "target_uri", "date",
                       filled.alias("headers"), "block")


def record_bytes(headers: Column, block: Column) -> Column:
    """A record as it stands in an archive file."""
    lines = F.array_join(F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"])), "\r\n")
    return F.concat(F.lit("WARC/1.1\r\n"), lines, F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n")).cast("binary")
