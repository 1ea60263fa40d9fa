"""Quality rules judged per document and per host.

A document fails a rule on its own text. The failures are then summed by host
(the ``source`` a document came from), and each host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to the hosts themselves,
so that a host with three documents isn't judged on three documents alone.
Documents of a host whose shrunk rate is too high are rejected with it.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sellerlens.llm.common import look_up, stored, unused_name

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
#: Largest share of words, in percent, that may lie in repeated three-word windows.
MAX_REPEAT_PERCENT = 50
#: Largest number of symbols per word.
MAX_SYMBOLS = 0.1
#: Largest share of lines that repeat an earlier line.
MAX_DUP_LINES = 0.5
#: Shrunk failure rate from which a host is rejected.
MAX_HOST_RATE = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def measure(text: str | None) -> tuple[int, ...]:
    """The MEASURES of one whole text; a null text counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split at ASCII white space only
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, inside = Counter(windows), bytearray(len(words))
        for i, window in enumerate(windows):
            if counts[window] > 1:
                inside[i:i + 3] = b"\1\1\1"
        repeated = sum(inside)
    return (len(words), len(text) - len(data) + len(data.translate(None, WHITE_SPACE)),
            len(data) - len(data.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated)


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measures(text: pa.Array) -> pa.Array:
    columns = list(zip(*map(measure, text.to_pylist()))) or [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=MEASURES)


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def rule_failed(m: Column) -> Column:
    """Whether a document fails any rule by itself."""
    return (base_failed(m) | (m["n_symbols"] > MAX_SYMBOLS * m["n_words"])
            | (m["n_dup_lines"] > MAX_DUP_LINES * m["n_lines"]))


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per ``host`` of (host, failed): n_docs, n_failed, host_rate, host_rejected.

    The prior is a beta distribution with the mean rate of all documents. Hosts' rates
    spread by chance alone, small hosts' most; only what they spread beyond that makes the
    prior lighter. It weighs as much as 1 to 1,000 documents, and most where nothing is left.
    """
    hosts = stored(judged.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")), "hosts")
    n = F.col("n_docs").cast("double")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum("n_failed").alias("k"),
                      F.sum(F.col("n_failed") * F.col("n_failed") / n).alias("squares"), F.sum(n * n).alias("sizes")).first()
    mean = total["k"] / total["n"] if total["n"] else 0.0
    weight, by_chance = 1000.0, total["hosts"] - 1
    if 0 < mean < 1 and by_chance:
        spread = (total["squares"] - total["n"] * mean * mean) / (mean * (1 - mean))
        room = total["n"] - total["sizes"] / total["n"] - by_chance
        likeness = (spread - by_chance) / room if room > 0 else 0.0  # correlation of two documents of one host
        weight = min(1000.0, max(1.0, 1 / likeness - 1)) if likeness > 1e-3 else 1000.0
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_rejected", shrunk > max_rate)


def judge(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, MEASURES, base_failed, host_rate, host_rejected, kept.

    A null text is empty and so fails; a null host is a host of its own; repeated
    rows are judged alike; no rows give no rows. Other columns are ignored.
    """
    judged = stored(
        docs.select(F.col(key), F.col(host).alias("host"), measures(F.col(text)).alias("m"))
        .select(key, "host", "m", base_failed(F.col("m")).alias("base_failed"),
                rule_failed(F.col("m")).alias("failed")), "judged")
    return (look_up(judged, host_verdicts(judged).select("host", "host_rate", "host_rejected"), ["host"])
            .select(key, "m.*", "base_failed", "host_rate", "host_rejected",
                    (~F.col("failed") & ~F.col("host_rejected")).alias("kept")))


def keep_good(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns; texts are never shuffled."""
    m, failed = unused_name(docs, "measured"), unused_name(docs, "failed")
    hosts = host_verdicts(docs.select(F.col(host).alias("host"), rule_failed(measures(F.col(text))).alias("failed")))
    bad = hosts.filter("host_rejected").select(F.col("host").alias(host), F.lit(True).alias(failed))
    return (look_up(docs, bad, [host]).withColumn(m, measures(F.col(text)))
            .filter(F.col(failed).isNull() & ~rule_failed(F.col(m))).select(*[docs[c] for c in docs.columns]))
