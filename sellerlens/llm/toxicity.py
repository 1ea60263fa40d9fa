"""Toxicity of texts whose words may be disguised.

Writers hide words behind look-alike characters, spaces and repeated letters. A
disguised word is read as a lattice of the characters it may stand for, and the
path that a character language model finds likeliest is the restored word. The
language model counts character trigrams over the whole corpus. Restored words are
then scored by word and word-start features learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sellerlens.llm.common import stored, unused_name

THRESHOLD = 0.3
#: The classifier learns from at most this many labelled documents.
TRAIN_DOCS = 20_000
#: Score of every text when there is nothing to learn from.
BASE_SCORE = 0.01
#: Length of the word starts that count as features.
STARTS = range(3, 9)
#: How many distinct words of a text share a feature, in steps.
LEVELS = (1, 2, 3, 5)
#: A spaced-out word has at most this many pieces.
WORD_PIECES = 30
#: Pieces of text that a task remembers the words of.
MEMORY = 200_000

#: Characters and the letters they may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
SYMBOL_RUN = re.compile(r"([^\w\s])\1\1+")
LETTER_RUN = re.compile(r"(.)\1\1")
#: Three or more pieces of one or two characters in a row, which may be one word or several.
SPACED = re.compile(r"(?<!\S)(?:[^\s._-]{1,2}[ ._-]){2,}[^\s._-]{1,2}(?!\S)")
GAPS = " ._-"
EDGES = ".,;:!?\"'()[]{}<>…|*%&#-_~`^=/\\"

LETTERS = 64
_CODES = np.zeros(0x250, np.int64)
_CODES[0x61:0x7B] = range(1, 27)
_CODES[0xDF:0x100] = range(27, 60)
_OTHER = 60


def letter_codes(text: str) -> np.ndarray:
    """0 for what is no letter, 1 to 59 for a-z and accented letters, 60 for other alphabets."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < len(_CODES), _CODES[np.minimum(points, len(_CODES) - 1)], _OTHER)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, piece = np.zeros(LETTERS ** 3, np.int64), 1_000_000
    for batch in batches:
        for text in batch.column(0).to_pylist():
            text = f" {text or ''} ".lower()
            for start in range(0, len(text), piece):
                c = letter_codes(text[start:start + piece + 2])
                counts += np.bincount(c[:-2] * LETTERS ** 2 + c[1:-1] * LETTERS + c[2:], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["trigram", "n"])


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log probability of each letter after two others, from all texts of the one column.

    Trigram, bigram and single-letter shares are mixed 6:3:1. Only the counts of
    at most 64³ trigrams come to the driver.
    """
    rows = texts.mapInArrow(_count_trigrams, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LETTERS ** 3)
    counts[[r["trigram"] for r in rows]] = [r["n"] for r in rows]
    three = counts.reshape(LETTERS, LETTERS, LETTERS)
    shares = lambda n: (n + 1e-3) / (n + 1e-3).sum(axis=-1, keepdims=True)
    return np.log(0.6 * shares(three) + 0.3 * shares(three.sum(axis=0)) + 0.1 * shares(three.sum(axis=(0, 1)))).astype(np.float32)


def readings(word: str, spaced: bool = False) -> list[tuple[str, ...]]:
    """The lattice of a lower-case word: for each run of equal characters what it may stand for.

    Letters stand for themselves, three or more of one letter for one or two of it;
    look-alikes for their letters; other characters for nothing. Gaps of ``spaced`` text
    are slots without letters.
    """
    slots = []
    for c, run in groupby(word):
        n = len(list(run))
        letters = c if c.isalpha() else LOOK_ALIKES.get(c, "")
        if letters:
            slots.append(tuple(x * k for x in letters for k in ((n,) if n < 3 else (1, 2))))
        elif spaced and c in GAPS:
            slots.append(("",))
    return slots


@lru_cache(maxsize=100_000)
def _codes_of(reading: str) -> tuple[int, ...]:
    return tuple(letter_codes(reading).tolist())


def restore(word: str, model: np.ndarray, spaced: bool = False) -> str:
    """The likeliest path through the word's lattice under the letter model (Viterbi).

    Gaps of ``spaced`` text are spaces in the result, but the letter model reads across them.
    """
    best: dict[tuple[int, int], tuple] = {(0, 0): (0.0, None)}
    for slot in (*readings(word, spaced), ("\n",)):
        after: dict[tuple[int, int], tuple] = {}
        for (a, b), (score, path) in best.items():
            for reading in slot:
                x, y, total = a, b, score
                for c in _codes_of(reading):
                    total += float(model[x, y, c])
                    x, y = y, c
                if (x, y) not in after or total > after[x, y][0]:
                    after[x, y] = total, (path, reading)
        best = after
    path, parts = max(best.values(), key=lambda end: end[0])[1], []
    while path:
        path, reading = path
        parts.append(reading or " ")
    return "".join(reversed(parts)).strip()


def clean_words(piece: str, model: np.ndarray) -> list[str]:
    """The words of a piece from pieces_of(), without punctuation around them, restored if they look disguised.

    In spaced-out text a word may start at any gap. Where it ends needs no answer, as the
    starts of words are features too.
    """
    if SPACED.fullmatch(piece):
        parts = restore(piece, model, spaced=True).split() if any(map(str.isalpha, piece)) else []
        return ["".join(parts[i:i + WORD_PIECES]) for i in range(len(parts) - 1)]
    word = SYMBOL_RUN.sub("", piece).strip(EDGES)
    plain = (word.isalpha() and not LETTER_RUN.search(word)) or not any(map(str.isalpha, word))
    return [word if plain else restore(word, model)]


def pieces_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a whole text, and what may be spaced-out words."""
    text = (text or "").lower()
    return {*text.split(), *SPACED.findall(text)}


def features(word: str) -> list[str]:
    """The word itself and its starts."""
    return [f"={word}", *(word[:n] for n in STARTS if n <= len(word))] if word else []


def reached(counts: Counter) -> list[str]:
    """A feature for each level that a count of distinct words reaches."""
    return [f"{level} {f}" for f, n in counts.items() for level in LEVELS if n >= level]


@dataclass(frozen=True)
class ToxicityModel:
    letters: np.ndarray
    bias: float
    weights: dict[str, float]


def _count_features(letters):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {w for piece in pieces_of(text) for w in clean_words(piece, letters.value)}
                counts[toxic].update(reached(Counter(f for w in words for f in features(w))))
        names = [*(counts[0].keys() | counts[1].keys())]
        for start in range(0, len(names), 100_000):
            part = names[start:start + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.string()), *(pa.array([c[f] for f in part], pa.int64()) for c in counts)],
                names=["feature", "clean", "toxic"])
    return count


def _finder(letters, known):
    """A function from a text to those of its features that ``known()`` has."""
    memory: dict[str, tuple[str, ...]] = {}
    starts: set[str] = set()

    def find(text: str | None) -> list[str]:
        if not starts:
            starts.update(f.split(" ", 1)[1] for f in known())
        if len(memory) > MEMORY:
            memory.clear()
        words: set[str] = set()
        for piece in pieces_of(text):
            found = memory.get(piece)
            if found is None:
                found = memory[piece] = tuple(w for w in clean_words(piece, letters()) if any(f in starts for f in features(w)))
            if found:
                words.update(found)
        counts = Counter(f for w in words for f in features(w) if f in starts)
        return [f for f in reached(counts) if f in known()] if counts else []
    return find


def _selected(marked: DataFrame, letters, share: float) -> list[str]:
    """Features whose share of toxic documents exceeds ``share`` by more than chance gives.

    The log likelihood ratio must pass what the best of as many useless features
    would reach.
    """
    counted = (marked.mapInArrow(_count_features(letters), "feature string, clean long, toxic long")
               .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    counted = stored(counted.filter("toxic > 0"), "features")
    n = F.col("clean") + F.col("toxic")
    term = lambda c, p: F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (n * p))).otherwise(0.0)
    ratio = 2 * (term("toxic", share) + term("clean", max(1 - share, 1e-9)))
    rows = (counted.withColumn("ratio", ratio)
            .filter((F.col("ratio") > 2 * math.log(max(2, counted.count()))) & (F.col("toxic") > share * n))
            .orderBy(F.desc("ratio"), "feature").select("feature").collect())
    return [r["feature"] for r in rows]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          max_docs: int = TRAIN_DOCS) -> ToxicityModel:
    """Learn from the documents that ``labels`` (key, label 0 or 1) marks, at most ``max_docs`` of them.

    The letter model counts over all documents; the weights come from a logistic
    regression on the selected features of the labelled ones. Null labels are
    skipped; unless both labels occur there are no features.
    """
    spark = docs.sparkSession
    letters = letter_model(docs.select(text))
    chosen = (labels.select(F.col(key), F.col(label).cast("int").alias("_label")).filter("_label in (0, 1)")
              .dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(max_docs))
    marked = stored(docs.select(key, text).join(F.broadcast(chosen), key).select(text, "_label"), "labelled")
    n, toxic = marked.agg(F.count("*"), F.sum("_label")).first()
    if not toxic or toxic == n:
        return ToxicityModel(letters, -math.log(1 / BASE_SCORE - 1), {})
    sent = spark.sparkContext.broadcast(letters)
    place = {f: i for i, f in enumerate(_selected(marked, sent, toxic / n))}
    if not place:
        return ToxicityModel(letters, -math.log(n / toxic - 1), {})
    find = _finder(lambda: sent.value, lambda: place)
    vector = F.udf(lambda x: Vectors.sparse(len(place), {place[f]: 1.0 for f in find(x)}), VectorUDT())
    points = stored(marked.select(F.col("_label").alias("label"), vector(text).alias("features")).coalesce(8), "points")
    fitted = LogisticRegression(regParam=1e-3, standardization=False, maxIter=50).fit(points)
    return ToxicityModel(letters, fitted.intercept, dict(zip(place, fitted.coefficients.toArray().tolist())))


def scorer(docs: DataFrame, model: ToxicityModel):
    """A function from a text column to its score, from 0 to 1; null and empty texts have no features."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    find = _finder(lambda: sent.value.letters, lambda: sent.value.weights)

    @F.arrow_udf(DoubleType())
    def scores(text: pa.Array) -> pa.Array:
        weights, bias = sent.value.weights, sent.value.bias
        sums = [bias + math.fsum(weights[f] for f in find(x)) for x in text.to_pylist()]
        return pa.array([1 / (1 + math.exp(min(700.0, -x))) for x in sums], pa.float64())
    return scores


def score_documents(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key and score. Other columns are ignored; no rows give no rows."""
    return docs.select(F.col(key), scorer(docs, model)(F.col(text)).alias("score"))


def keep_civil(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with their columns."""
    score = unused_name(docs, "score")
    return docs.withColumn(score, scorer(docs, model)(F.col(text))).filter(F.col(score) < threshold).select(*docs.columns)


def held_out(key: Column) -> Column:
    """Whether a document's label is kept from training: a quarter, by checksum of the key."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2
