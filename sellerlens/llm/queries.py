"""The corpus queries: each reads its tables from a folder and returns its full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm import (hard_negatives, host_quality, katz, mixing, segmentations, simhash, token_files,
                            toxicity, url_templates, vector_search, warc, whitening)
from sellerlens.llm.common import read
from sellerlens.session import work_path

#: Hosts and path starts with a fixed verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes from every document."""
    return mixing.mix(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it and its host pass."""
    judged = host_quality.judge(read(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_rate", "host_rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels takes no part in training."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    hidden = toxicity.held_out(F.col("doc_id"))
    scored = toxicity.score_documents(docs, toxicity.train(docs, labels.filter(~hidden)))
    return scored.select("doc_id", hidden.alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the documents takes no part in training."""
    docs = read(spark, data_dir, "documents")
    hidden = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = katz.score(docs, katz.fit(docs.filter(~hidden).select("text")))
    return scored.select("doc_id", hidden.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, without replacement, and whether they decode to the text."""
    vocabulary = segmentations.load_vocabulary(_tokenizer_file("piece_bpe_32k.model"))
    return segmentations.encode(read(spark, data_dir, "documents"), vocabulary)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by what its path template is like."""
    return url_templates.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def archive_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text archive records of every page."""
    pages = read(spark, data_dir, "pages")
    return warc.derived_records(pages.select(
        warc.record_id(F.lit("response"), F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"),
        F.lit(None).cast("string").alias("date"), F.create_map(F.lit("page-id"), F.col("page_id").cast("string")).alias("headers"),
        F.col("html").alias("payload")))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the 32 directions in which all vary most, scaled to variance one.

    Vectors are rounded to 64ths first, so that sums are exact. ``deviation`` is null where it outgrows a long.
    """
    levels = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("long") + 1_000_000)
    rows = read(spark, data_dir, "embeddings").filter(whitening.finite(F.col("embedding"), 2.0 ** 40)).select("vec_id", levels.alias("levels"))
    model = whitening.fit(rows, "levels")
    squares = F.transform(F.arrays_zip("levels", F.array(*map(F.lit, model.sums)).cast("array<bigint>").alias("sums")),
                          lambda x: F.try_subtract(F.try_multiply(F.lit(model.n).cast("long"), x["levels"]), x["sums"]))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.values]).cast("array<double>")
    return (whitening.whiten(rows, model, "vec_id", "levels")
            .select("vec_id", F.aggregate(squares, F.lit(0).cast("long"), lambda s, x: F.try_add(s, F.try_multiply(x, x))).alias("deviation"),
                    F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "place").alias("explained"), F.lit(whitening.identity_error(rows, model, "levels")).alias("identity_error")))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for the five nearest rows of every fiftieth vector. Every seventh row has a wrong label on purpose."""
    rows = read(spark, data_dir, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.mine(rows, F.col("vec_id") % 50 == 0)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files that hold them."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = work_path(spark, "llm", f"token_files-{uuid.uuid4().hex}")
    token_files.write_files(read(spark, data_dir, "documents"), tokenizer, folder, end_id=2)
    return token_files.read_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
