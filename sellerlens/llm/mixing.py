"""Mix sources to target weights by dealing equal blocks of words.

Each source has a target number of words. Blocks of BLOCK_WORDS words go to the
sources, and within a source to its shards, by the Sainte-Laguë rule: the next
block goes where target / (2 * blocks so far + 1) is highest. In a shard the
documents lie end to end in a seeded random order and the shard takes its quota
of blocks from the start, more than once around if the quota exceeds the shard.

Windows only ever span the summary of sources, the shards of one source or the
documents of one shard, so a source that holds most of the corpus is spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.common import look_up, stored, unused_name

BLOCK_WORDS = 32
#: A source is split into shards of about this many words, at most MAX_SHARDS.
SHARD_WORDS = 50_000
MAX_SHARDS = 4096
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1),
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per (source, source_size).

    Sources in code point order, null last, weigh ``weights`` over and over. They
    share the words of all sources by weight, but none gets more than
    ``max_repeats`` times its size; what is above goes to the others by weight.
    Sorted by size per weight, the sources that hit their limit come first: a
    source is limited if the words left for it and all later ones, shared by
    weight, exceed its limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = max_repeats * F.col("source_size")
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sources.withColumn("place", place).withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("share", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
                        / F.sum("weight").over(after))
            .withColumn("full", F.col("share") * F.col("weight") >= F.col("limit"))
            # what a unit of weight gets, set by the first source below its limit
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("share"))).over(everything))
            .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight"))
                        .cast("double"))
            .drop("place", "weight", "limit", "share", "full", "level"))


def apportion(parts: DataFrame, group: list[str], share: str, seats: str, tie: list[str], out: str) -> DataFrame:
    """Add ``out``: how many of the group's ``seats`` each row wins by the Sainte-Laguë rule.

    ``share`` is the row's claim, ``seats`` holds the same number in all rows of
    a group, and equal quotients go by ``tie``, which tells rows apart. With n rows
    and the divisor total / (seats - n / 2), rounding hands out at most ``seats``
    and leaves at most n, so only about 3 n further quotients have to be ranked.
    """
    whole = Window.partitionBy(*group)
    n, total = F.count("*").over(whole), F.sum(share).over(whole)
    sure = F.when((F.col("_total") > 0) & (F.col(seats) > F.col("_n") / 2),
                  F.floor(F.col(share) * (F.col(seats) - F.col("_n") / 2) / F.col("_total") + 0.5)).otherwise(0)
    # without a sure part, a row may win every seat of the few there are
    more = F.when(F.col("_total") > 0, F.ceil(F.col(share) * F.least(F.col("_n"), F.col(seats) + F.col("_n") / 2)
                                              / F.col("_total")) + 1).otherwise(0)
    based = (parts.withColumn("_n", n).withColumn("_total", total).withColumn("_sure", sure.cast("long"))
             .withColumn("_left", (F.col(seats) - F.sum("_sure").over(whole)).cast("long")).withColumn("_more", more))
    quotients = (based.withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_more").cast("int"))))
                 .withColumn("_quotient", F.when(F.col("_step") > 0, F.col(share) / (2 * (F.col("_sure") + F.col("_step")) - 1))))
    best = Window.partitionBy(*group).orderBy(F.col("_quotient").desc_nulls_last(), *tie, "_step")
    won = (F.col("_quotient") > 0) & (F.col("_rank") <= F.col("_left"))
    return (quotients.withColumn("_rank", F.row_number().over(best))
            .groupBy(*parts.columns).agg((F.max("_sure") + F.count(F.when(won, 1))).alias(out)))


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
        weights: tuple[int, ...] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: key, source, size, source_size, target, taken.

    ``taken`` counts the words that the mix takes from the document, repeats
    included; it is at most MAX_REPEATS times the size, and the same in every run.
    A null text has no words, a null source is a source of its own, repeated rows
    are told apart by nothing and take as much together. No rows give no rows.
    """
    sizes = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                               word_count(F.col(text)).alias("size")), "sizes")
    targets = (source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
               .withColumn("n_shards", F.least(F.lit(MAX_SHARDS), F.ceil(F.col("source_size") / SHARD_WORDS)))
               .withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS)))
    targets = stored(apportion(targets, [], "target", "blocks", ["source"], "quota"), "targets")
    dealt = (look_up(sizes, targets.select("source", "source_size", "target", "n_shards", "quota"), ["source"])
             .withColumn("order", F.xxhash64(F.lit(seed), "key"))
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "key"), F.greatest("n_shards", F.lit(1)))))
    shards = dealt.groupBy("source", "quota", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = stored(apportion(shards, ["source"], "shard_size", "quota", ["shard"], "shard_quota"), "quotas")
    laid = Window.partitionBy("source", "shard").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    words = F.least(F.col("shard_quota") * BLOCK_WORDS, MAX_REPEATS * F.col("shard_size"))
    rest, end = F.col("words") % F.col("shard_size"), F.sum("size").over(laid)
    taken = (F.floor(F.col("words") / F.col("shard_size")) * F.col("size")
             + F.greatest(F.lit(0), F.least(F.col("end"), rest) - F.col("end") + F.col("size")))
    return (look_up(dealt, quotas.select("source", "shard", "shard_size", "shard_quota"), ["source", "shard"])
            .withColumn("words", words).withColumn("end", end)
            .select(F.col("key").alias(key), "source", "size", "source_size", "target",
                    F.when(F.col("shard_size") > 0, taken).otherwise(0).cast("long").alias("taken")))


def take_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes its words, rounded half up."""
    times = unused_name(docs, "times")
    plan = mix(docs.select(key, source, text), key, source, text)
    plan = (plan.groupBy(key).agg(F.max(F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int").alias(times))
            .filter(F.col(times) > 0))
    return (docs.join(plan, key).withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
            .select(*docs.columns))
