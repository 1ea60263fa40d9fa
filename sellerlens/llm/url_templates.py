"""URL filter: explicit host and path rules, and path templates learned per host.

Urls that a rule decides are the labelled examples. The paths of a host form a tree
of segments. From the top down, a branch whose share of blocked urls or examples differs
from its siblings' by more than chance stays as it is, however small. Any other is
generalised into the wildcard ``*`` of its parent if it is rare there, as numbers and ids
are, or if its siblings are all without examples or have nothing else. A larger branch
stays apart where only some urls are examples, so that what is known of one section
isn't held against another. What is left are path templates. A template whose share of blocked examples, smoothed towards
the blocked share of all urls of the host, is high enough blocks the urls that no rule decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.common import look_up, stored

#: A branch with a smaller share of its parent's urls is generalised, unless its blocked share differs.
MIN_SHARE = 0.05
#: Standard errors by which a branch's blocked share must differ from its siblings', if it has just one.
MIN_DIFFERENCE = 3.0
#: Examples that the host's share counts for in a template's, and urls that a tenth blocked counts for in a host's.
PRIOR = 10.0
#: Smoothed blocked share from which a template blocks.
MAX_BLOCKED = 0.5

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, lower-cased, and the path; else both empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^?#]*", 0)
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    return F.translate(host, *_LOWER), F.substring(rest, F.length(host) + 1, F.length(rest))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path start -> verdict) that fits; null if none does."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the last to fit is the longest
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        chosen = F.when(fits, rule).otherwise(chosen)
    return chosen


def _fit(blocked: Column, n: Column) -> Column:
    """Log likelihood of ``blocked`` of ``n`` at their own share."""
    term = lambda x: F.when(x > 0, x * F.log(x / n)).otherwise(0.0)
    return term(blocked) + term(n - blocked)


def _differs(of: str) -> Column:
    """Whether a branch's blocked share of ``of`` differs from its siblings' by more than the most extreme of them would by chance."""
    blocked, n, all_blocked, all_n = (F.col(c) for c in ("_blocked", f"_{of}", "all_blocked", f"all_{of}"))
    ratio = 2 * (_fit(blocked, n) + _fit(all_blocked - blocked, all_n - n) - _fit(all_blocked, all_n))
    return ratio > MIN_DIFFERENCE ** 2 + 2 * F.log("siblings")


def templates(urls: DataFrame) -> DataFrame:
    """For (host, segments, n, examples, blocked) add ``template``, the generalised segments.

    One pass per level of the tree; each groups by host, template so far and segment.
    A path that is alone in its branch keeps the rest of its segments at once.
    """
    level, done = urls.withColumn("template", F.array().cast("array<string>")), []
    while True:
        level = level.withColumn("segment", F.get("segments", F.size("template")))
        done.append(level.filter("segment is null").drop("segment"))
        level = level.filter("segment is not null")
        sums = [F.sum(c).alias(f"_{c}") for c in ("n", "examples", "blocked")]
        branches = stored(level.groupBy("host", "template", "segment").agg(*sums, F.count("*").alias("_paths")), "branches")
        if branches.isEmpty():
            return reduce(DataFrame.union, done)
        parents = branches.groupBy("host", "template").agg(
            F.count("*").alias("siblings"), F.sum("_paths").alias("all_paths"), *[F.sum(f"_{c}").alias(f"all_{c}") for c in ("n", "examples", "blocked")])
        partly = (F.col("all_examples") > 0) & (F.col("all_examples") < F.col("all_n"))
        own = (_differs("n") | _differs("examples") | (F.col("siblings") == 1)
               | (partly & (F.col("_n") >= MIN_SHARE * F.col("all_n"))))
        kept = stored(look_up(branches, stored(parents, "parents"), ["host", "template"]).filter(own)
                      .select("host", "template", "segment", F.lit(True).alias("own"), (F.col("all_paths") == 1).alias("alone")), "kept_branches")
        step = F.when(F.col("alone"), F.slice("segments", F.size("template") + 1, F.size("segments"))).otherwise(
            F.array(F.when(F.col("own"), F.col("segment")).otherwise("*")))
        level = stored(look_up(level, kept, ["host", "template", "segment"])
                       .withColumn("template", F.concat("template", step)).drop("own", "alone", "segment"), "levels")


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per row of ``pages``: key, host, path, rule, verdict, template, blocked_share.

    ``verdict`` is the rule's, else ``block`` or ``allow`` by the url's template. A null
    url, or one without ``://``, has an empty host and path, and is judged like any other.
    """
    host, path = host_and_path(F.col(url))
    seen = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    seen = seen.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.element_at(F.create_map(*[F.lit(x) for r in rules.items() for x in r]), F.col("rule")) if rules else F.lit(None)
    seen = stored(seen.withColumn("ruled", verdict.cast("string")), "urls")
    paths = stored(seen.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("ruled").alias("examples"),
        F.sum((F.coalesce("ruled", F.lit("")) == "block").cast("long")).alias("blocked"))
        .withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != "")), "paths")
    found = templates(paths)
    hosts = stored(found.groupBy("host").agg(F.sum("blocked").alias("host_blocked"), F.sum("n").alias("host_n")), "hosts")
    purity = (F.col("blocked") + PRIOR * (F.col("host_blocked") + 1) / (F.col("host_n") + PRIOR)) / (F.col("examples") + PRIOR)
    shares = look_up(found.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("examples").alias("examples")),
                     hosts, ["host"]).select("host", "template", purity.alias("blocked_share"))
    by_path = look_up(found.select("host", "path", "template"), stored(shares, "shares"), ["host", "template"])
    by_path = stored(by_path.select("host", "path", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
                                    "blocked_share"), "path_shares")
    return look_up(seen, by_path, ["host", "path"]).select(
        key, "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("blocked_share") >= MAX_BLOCKED, "block").otherwise("allow")).alias("verdict"),
        "template", "blocked_share")
