"""Token totals by source, language and tokenizer version, kept up by signed changes.

The store holds batches of signed counts. A batch brings inserted documents (+),
deleted ones (-) and revised ones (- the old count, + the new one), summed by group;
the totals are the sum of all batches. A batch has an id and its own folder, so
committing it again replaces it and changes nothing.
"""

from __future__ import annotations

import base64

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sellerlens.sources.sinks import path_exists

#: How byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]


def load_ranks(rank_file: str) -> dict[bytes, int]:
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], tokenizer: str, key: str = "doc_id", text: str = "text",
                 source: str = "source", lang: str = "lang") -> DataFrame:
    """One row per row of ``docs``: doc_id, source, lang, tokenizer, tokens. A null text has none."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    encoders: list[tiktoken.Encoding] = []

    @F.arrow_udf(LongType())
    def tokens(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(tiktoken.Encoding(tokenizer, pat_str=PATTERN, mergeable_ranks=sent.value, special_tokens={}))
        return pa.array([len(encoders[0].encode_ordinary(t)) if t else 0 for t in texts.to_pylist()], pa.int64())

    return docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), F.col(lang).alias("lang"),
                       F.lit(tokenizer).alias("tokenizer"), tokens(F.col(text)).alias("tokens"))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Totals to add to each group when documents counted as ``before`` become those counted as ``after``.

    Insert with ``before`` None, delete with ``after`` None, revise with both. Groups
    whose changes cancel out are left out. Null sources and languages are groups.
    """
    signed = [df.select(*GROUP, F.lit(sign).cast("long").alias("docs"), (sign * F.col("tokens")).alias("tokens"))
              for df, sign in ((before, -1), (after, 1)) if df is not None]
    changes = signed[0] if len(signed) == 1 else signed[0].union(signed[1])
    return changes.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).filter("docs != 0 or tokens != 0")


def commit(changes: DataFrame, store: str, batch: str) -> None:
    """Add a batch to the store. A batch that is there already stays as it is."""
    path = f"{store}/batch={batch}"
    if not path_exists(changes.sparkSession, f"{path}/_SUCCESS"):
        changes.write.mode("overwrite").parquet(path)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """docs and tokens of each group, over all batches; groups without documents are left out."""
    batches = spark.read.schema("source string, lang string, tokenizer string, docs long, tokens long, batch string").parquet(store)
    return batches.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).filter("docs != 0 or tokens != 0")
