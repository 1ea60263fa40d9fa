"""Word n-gram language model with Katz backoff.

Counts of words and word pairs are discounted by Good-Turing, and what the pairs
after a word leave goes to the words not seen there, in proportion to their own
probability, with a weight that makes each distribution sum to one:

    P(w | h) = r*(h, w) / (c(h) + 1)    if the pair (h, w) was seen
             = weight(h) * P(w)         if not
    P(w)     = scale * r*(w) / N        if w was seen
             = n1 / N                   for all unseen words together

r* is the discounted count. The end of a text is a token, and also what comes
before the next text's first word.

Every pair of words counts, however rare. Counts of all words and pairs are stored
tables that grow with the corpus. At most 1 / SHARE words, the vocabulary, and as many
pairs can make up SHARE of the tokens each: these few go to every executor, at any size
of the corpus. The rest is looked up. For that, the log probability of a text is written
as a sum over its words, as if no pair were seen, and over its seen pairs. Each word of a
text, with its end, comes before another once, so a word brings its weight along:

    log P(text) = sum of log P(w) + log weight(w) + gain(h, w)
    gain(h, w)  = log P(w | h) - log weight(h) - log P(w), or 0 for unseen pairs

There are almost as many pairs as tokens, so they travel and rest in blocks: thousands of
rows of one bucket, packed into compressed columns. Buckets are dealt by a hash of the pair
and their number grows with the corpus, so that one of them always fits a task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sellerlens.llm.common import stored

#: Least share of the tokens for a word or pair that every executor holds.
SHARE = 2e-7
#: Counts up to this are discounted.
MAX_DISCOUNTED = 5
#: The token that ends a text. No word has this hash on purpose.
END = np.int64(0x5851F42D4C957F2D)
#: Stands in for the second word where a correction is for one word.
NO_WORD = np.int64(np.iinfo(np.int64).max)
#: Tokens that a task gathers before it adds them up or looks them up.
CHUNK = 500_000
#: Rows that leave a block together.
TOGETHER = 1 << 16
#: Tokens of the corpus for each bucket of pairs, the least number of buckets, and the parts in which the pairs of one are added up.
BUCKET_TOKENS, MIN_BUCKETS, PARTS = 4_000_000, 32, 4
#: Bytes of a text that are hashed together.
PIECE = 1 << 16
#: Smoothing of the plain word model that scores are compared with.
PLAIN = 0.1

def _mixed(x: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits, each of which depends on all bits of one in ``x``."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_BASE = 0x9E3779B97F4A7C15
_BASES = _BASE, pow(_BASE, -1, 1 << 64)
_SPACE = re.compile(rb"[ \t-\r]")
_IS_SPACE = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])
_BYTE = np.where(_IS_SPACE, 0, _mixed(np.array([ord(chr(c).lower()) if c < 128 else c for c in range(256)], np.uint64) + np.uint64(1))).astype(np.uint64)
_PIECE_POWERS = [_powers(base, 2 * PIECE) for base in _BASES]


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes (63 bits) of a text's lower-case words, and END.

    A word's hash is a polynomial of its bytes, taken for all words of a piece from
    running sums. Pieces end at the space after PIECE bytes.
    """
    data, found, start = (text or "").encode("utf-8", "surrogatepass"), [], 0
    while start < len(data):
        cut = _SPACE.search(data, start + PIECE)
        end = cut.start() if cut else len(data)
        piece = np.frombuffer(data, np.uint8, end - start, start)
        up, down = _PIECE_POWERS if len(piece) <= 2 * PIECE else [_powers(base, len(piece)) for base in _BASES]
        space, sums = np.ones(len(piece) + 2, bool), np.zeros(len(piece) + 1, np.uint64)
        space[1:-1] = _IS_SPACE[piece]
        edges = np.flatnonzero(space[1:] != space[:-1])  # where words start and end, by turns
        np.cumsum(_BYTE[piece] * up[:len(piece)], out=sums[1:])
        sums = sums[edges]
        found.append((_mixed((sums[1::2] - sums[::2]) * down[edges[::2]]) >> np.uint64(1)).view(np.int64))
        start = end
    return np.append(np.concatenate(found), END) if found else np.array([END])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], list]]:
    """The token hashes of the texts in the first column, and their keys if there is a second, in lists of about CHUNK tokens."""
    held, keys, n = [], [], 0
    for batch in batches:
        for row in range(len(batch)):
            text, *key = (c[row].as_py() for c in batch.columns)
            held.append(token_hashes(text))
            keys += key
            n += len(held[-1])
            if n >= CHUNK:
                yield held, keys
                held, keys, n = [], [], 0
    if held:
        yield held, keys


def packed(numbers: np.ndarray) -> bytes:
    """Eight-byte numbers, compressed byte by byte: first bytes together, then second ones, and so on."""
    rows, planes = np.ascontiguousarray(numbers).view(np.uint8), np.empty((8, len(numbers)), np.uint8)
    for place, plane in enumerate(planes):
        plane[:] = rows[place::8]
    return pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, n: int, kind: type = np.int64) -> np.ndarray:
    rows = np.empty(8 * n, np.uint8)
    for place, plane in enumerate(np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)):
        rows[place::8] = plane
    return rows.view(kind)


def dealt(ids: np.ndarray, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets that the ids fall into, each with the places of its ids in their order."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    bucket = (mixed % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    return zip(found.tolist(), np.split(order, starts[1:]))


def grouped(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the ids, equal ones as they come, and where in it each different id begins."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    return order, np.flatnonzero(np.append(np.ones(min(len(ids), 1), bool), ids[1:] != ids[:-1]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, _ in _chunks(batches):
        words, n = np.unique(np.concatenate(texts), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])


def places(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in ``sorted_keys``; -1 if it doesn't."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def word_codes(vocabulary: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The place of each token in the vocabulary, or else its hash with all bits turned, which is below zero."""
    at = places(vocabulary, tokens)
    return np.where(at < 0, ~tokens, at)


def pair_numbers(before: np.ndarray, word: np.ndarray, n_words: int) -> np.ndarray:
    """The number of each pair of word codes: exact within the vocabulary, else a hash above all of those."""
    mixed = before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(31)) >> np.uint64(2) | np.uint64(1 << 62)
    return np.where((before >= 0) & (word >= 0), before * n_words + word, mixed.astype(np.int64))


#: Pairs in blocks. Those with a word outside the vocabulary have blocks of their own.
PAIR_BLOCK = "bucket long, rare boolean, n long, before binary, word binary, c binary"


def _pair_blocks(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    kinds = [pa.int64(), pa.bool_(), pa.int64(), *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names=["bucket", "rare", "n", "before", "word", "c"])


def _pair_block(bucket: int, rare: bool, before: np.ndarray, word: np.ndarray, c: np.ndarray) -> tuple:
    return bucket, rare, len(c), packed(np.diff(before, prepend=0)), packed(word), packed(c)


def _pairs_in(n: int, before: bytes, word: bytes, c: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.cumsum(unpacked(before, n)), unpacked(word, n), unpacked(c, n)


def _count_pairs(vocabulary, n_buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, _ in _chunks(batches):
            at = word_codes(vocabulary.value, np.concatenate([[END], *texts]))
            n_words, rare = len(vocabulary.value), at < 0
            others, place = np.unique(at[rare], return_inverse=True)
            codes = np.concatenate([np.arange(n_words), others])
            at[rare] = n_words + place
            pairs, n = np.unique(at[:-1] * len(codes) + at[1:], return_counts=True)
            before, word = (codes[x] for x in np.divmod(pairs, len(codes)))
            ids, rows = ~pair_numbers(before, word, n_words), []
            for some_rare in (False, True):
                chosen = np.flatnonzero(((before < 0) | (word < 0)) == some_rare)
                rows += [_pair_block(bucket, some_rare, *(x[chosen[at]] for x in (before, word, n)))
                         for bucket, at in dealt(ids[chosen], n_buckets)]
            yield _pair_blocks(rows)
    return count


def _add_up_pairs(n_words: int):
    """One block for all that come with the same bucket, one after the other."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (bucket, rare), blocks in groupby(rows, key=lambda row: (row[0].as_py(), row[1].as_py())):
            before, word, c = map(np.concatenate, zip(*(_pairs_in(n.as_py(), *(x.as_buffer() for x in block)) for _, _, n, *block in blocks)))
            order, starts = grouped(pair_numbers(before, word, n_words))
            c, first = np.add.reduceat(c[order], starts), order[starts]
            by_before = np.argsort(before[first], kind="stable")  # small steps from one to the next take less room
            first = first[by_before]
            yield _pair_blocks([_pair_block(bucket, rare, before[first], word[first], c[by_before])])
    return add_up


def _unpack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in zip(*(c.to_pylist() for c in batch.columns[2:])):
            rows = pa.RecordBatch.from_arrays([*map(pa.array, _pairs_in(*block))], names=["before", "word", "c"])
            yield from (rows.slice(start, TOGETHER) for start in range(0, len(rows), TOGETHER))


def pair_rows(blocks: DataFrame) -> DataFrame:
    """(before, word, c): the codes of the words of each pair, and how often it was seen."""
    return blocks.mapInArrow(_unpack_pairs, "before long, word long, c long")


def discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """r*/r for r from 0 to MAX_DISCOUNTED (the first is unused), by Good-Turing.

    r* = (r + 1) n(r+1) / n(r). Where a count of counts is missing or the ratio is
    not below one and above zero, as in small corpora, r* = r - 0.5 n1 / (n1 + 2 n2),
    at least a little below r, takes its place.
    """
    n = lambda r: counts_of_counts.get(r, 0)
    spare = n(1) / (n(1) + 2 * n(2)) if n(1) else 0.5
    found = [1.0]
    for r in range(1, MAX_DISCOUNTED + 1):
        ratio = (r + 1) * n(r + 1) / (r * n(r)) if n(r) else 0.0
        found.append(ratio if 0.05 < ratio < 1 else 1 - min(max(spare, 0.05), 0.95) / (r + 1))
    return found


def discounted(counts: np.ndarray, ratios: list[float]) -> np.ndarray:
    return counts * np.where(counts <= MAX_DISCOUNTED, np.array(ratios)[np.minimum(counts, MAX_DISCOUNTED)], 1.0)


def _discounted(c, ratios: list[float]):
    """As discounted(), for a column."""
    ratio = F.element_at(F.array(*map(F.lit, ratios)), F.least(c, F.lit(MAX_DISCOUNTED)).cast("int") + 1)
    return c * F.when(c <= MAX_DISCOUNTED, ratio).otherwise(1.0)


@dataclass(frozen=True)
class Vocabulary:
    """Words as sorted hashes, with their counts and logs of P(w), of the plain model and of the backoff weight."""

    words: np.ndarray
    c: np.ndarray
    word_log: np.ndarray
    plain_log: np.ndarray
    weight_log: np.ndarray
    pair_ratios: list[float]

    def gains(self, before: np.ndarray, word: np.ndarray, c: np.ndarray) -> np.ndarray:
        """What each pair of word codes, seen c times, adds to the log probability of a text.

        What depends on a word outside the vocabulary is left out.
        """
        return (np.log10(discounted(c, self.pair_ratios))
                - np.where(before < 0, 0.0, np.log10(_take(self.c, before) + 1) + _take(self.weight_log, before))
                - np.where(word < 0, 0.0, _take(self.word_log, word)))


@dataclass(frozen=True)
class KatzModel:
    """The stored tables ``rare`` (word, c, weight_log) and ``pairs`` (in blocks), and what every executor holds.

    ``rare`` has the words outside the vocabulary. Tables name words by their codes.
    ``common`` has the numbers and gains of the pairs that make up SHARE of the tokens.
    """

    rare: DataFrame
    pairs: DataFrame
    n_tokens: int
    n_types: int
    ratios: list[float]
    scale: float
    unseen: float
    vocabulary: Vocabulary
    common: tuple[np.ndarray, np.ndarray]
    n_buckets: int

    def plain_log(self, c):
        return F.log10((c + PLAIN) / (self.n_tokens + PLAIN * (self.n_types + 1)))

    def word_log(self, c):
        """log10 P(w) of a word with the training count in column ``c``."""
        return F.when(c > 0, F.log10(_discounted(c, self.ratios) * self.scale / max(self.n_tokens, 1))).otherwise(math.log10(self.unseen))


def _arrays(df: DataFrame) -> list[np.ndarray]:
    return [c.to_numpy() for c in df.toArrow().columns]


def _counts_of_counts(table: DataFrame) -> dict[int, int]:
    return {r["c"]: r["count"] for r in table.filter(F.col("c") <= MAX_DISCOUNTED + 1).groupBy("c").count().collect()}


def _held_by_pairs(sent):
    """Per first word of the pairs: the sums of r* and of P(w) over the words of the vocabulary seen after it."""
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p_word, ratios = sent.value
        sums = np.zeros((2, len(p_word)))
        rows = lambda *columns: pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["before", "r", "p"])
        for batch in _unpack_pairs(batches):
            before, word, c = (x.to_numpy() for x in batch.columns)
            r, p, rare = discounted(c, ratios), np.where(word < 0, 0.0, _take(p_word, word)), before < 0
            np.add.at(sums[0], before[~rare], r[~rare])
            np.add.at(sums[1], before[~rare], p[~rare])
            yield rows(before[rare], r[rare], p[rare])
        found = np.flatnonzero(sums[0])
        yield rows(found, *sums[:, found])
    return held


def fit(texts: DataFrame, share: float = SHARE) -> KatzModel:
    """Count the words and pairs of all texts of the one column, and discount them.

    Null texts are empty: they have their end only. Without any text, every word is unseen.
    """
    send = texts.sparkSession.sparkContext.broadcast
    words = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("c")), "words")
    n_tokens, n_types = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    once = _counts_of_counts(words)
    ratios = discounts(once)
    unseen = min(max(once.get(1, 0), 0.5) / n_tokens, 0.5) if n_tokens else 1.0
    left = n_tokens - sum(r * once.get(r, 0) * (1 - ratios[r]) for r in range(1, MAX_DISCOUNTED + 1))
    scale = (1 - unseen) * n_tokens / left if n_tokens else 1.0
    known, c = _arrays(words.filter(F.col("c") >= share * n_tokens).orderBy("word"))
    n_buckets = max(MIN_BUCKETS, n_tokens // BUCKET_TOKENS)
    pairs = stored(texts.mapInArrow(_count_pairs(send(known), PARTS * n_buckets), PAIR_BLOCK).repartitionById(n_buckets, F.col("bucket").cast("int"))
                   .sortWithinPartitions("bucket", "rare").mapInArrow(_add_up_pairs(len(known)), PAIR_BLOCK), "pairs")
    pair_ratios = discounts(_counts_of_counts(pair_rows(pairs)))
    p_word = discounted(c, ratios) * scale / max(n_tokens, 1)
    rare = words.filter(F.col("c") < share * n_tokens).select(F.bitwise_not("word").alias("word"), "c")
    p_rare = rare.select("word", (_discounted(F.col("c"), ratios) * scale / max(n_tokens, 1)).alias("p"))
    held = (pairs.mapInArrow(_held_by_pairs(send((p_word, pair_ratios))), "before long, r double, p double")
            .union(pair_rows(pairs.filter("rare")).filter("word < 0").join(p_rare, "word").select("before", F.lit(0.0), "p"))
            .groupBy(F.col("before").alias("word")).agg(F.sum("r").alias("r"), F.sum("p").alias("p")))
    is_rare = F.col("word") < 0
    weights = stored(held.join(rare, "word", "left").select(
        "word", "c", F.when(is_rare, F.log10((1 - F.col("r") / (F.col("c") + 1)) / (1 - F.col("p")))).alias("weight_log"),
        *(F.when(~is_rare, F.col(x)).alias(x) for x in "rp")), "weights")
    rare = weights.filter(is_rare).select("word", "c", "weight_log")
    before, r, p = _arrays(weights.filter(~is_rare).select("word", "r", "p"))
    weight_log = np.zeros(len(known))
    weight_log[before] = np.log10((1 - r / (c[before] + 1)) / (1 - p))
    vocabulary = Vocabulary(known, c, np.log10(p_word), np.log10((c + PLAIN) / (n_tokens + PLAIN * (n_types + 1))),
                            weight_log, pair_ratios)
    before, word, common_c = _arrays(pair_rows(pairs.filter("not rare")).filter(F.col("c") >= share * n_tokens))
    common = pair_numbers(before, word, len(known))
    order = np.argsort(common)
    return KatzModel(rare, pairs, n_tokens, n_types, ratios, scale, unseen, vocabulary,
                     (common[order], vocabulary.gains(before, word, common_c)[order]), n_buckets)


#: What meets in a bucket, in this order: pairs, corrections of single ids, what texts ask for, and the texts' own sums.
PAIRS, CORRECTIONS, ASKED, OWN = range(4)


def _blocks(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    """Rows of bucket, part, n, keys and packed columns."""
    bucket, part, n, keys, columns = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int64()), pa.array(part, pa.int64()), pa.array(n, pa.int64()),
         pa.array(keys, pa.list_(kind)), pa.array(columns, pa.list_(pa.binary()))], names=["bucket", "part", "n", "keys", "columns"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= CHUNK:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _pack_corrections(n_words: int, n_buckets: int, kind: pa.DataType):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            before, word, *sums = (x.to_numpy() for x in table.columns)
            # a word alone has no word before it
            ids = np.where(word == NO_WORD, ~before, ~pair_numbers(before, word, n_words))
            order = np.argsort(ids)
            ids, *sums = (x[order] for x in (ids, *sums))
            rows = [(bucket, CORRECTIONS, len(at), None, [packed(np.diff(ids[at], prepend=0)), *(packed(x[at]) for x in sums)])
                    for bucket, at in dealt(ids, n_buckets)]
            if rows:
                yield _blocks(rows, kind)
    return pack


def corrections(model: KatzModel) -> DataFrame:
    """(before, word, whole, plain, known): what words outside the vocabulary add to scores, alone and within pairs.

    Texts count such words as unseen, and the gains of pairs leave them out.
    """
    pairs, rare, c, none = pair_rows(model.pairs.filter("rare")), model.rare, F.col("c"), F.lit(0.0)
    after = rare.select("word", (-model.word_log(c)).alias("whole"))
    before = rare.select(F.col("word").alias("before"), (-F.log10(c + 1) - F.col("weight_log")).alias("whole"))
    alone = rare.select(F.col("word").alias("before"), F.lit(int(NO_WORD)).alias("word"),
                        (model.word_log(c) + F.col("weight_log") - math.log10(model.unseen)).alias("whole"),
                        (model.plain_log(c) - model.plain_log(F.lit(0))).alias("plain"), F.lit(1.0).alias("known"))
    return (alone.union(pairs.filter("word < 0").drop("c").join(after, "word").select("before", "word", "whole", none, none))
            .union(pairs.filter("before < 0").drop("c").join(before, "before").select("before", "word", "whole", none, none)))


def _ask(sent, kind: pa.DataType):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums of what is known here for each text, and what is to be looked up in each bucket."""
        v, (common, gains), (unseen, plain_unseen), n_buckets = sent.value
        for texts, keys in _chunks(batches):
            lengths = np.array([len(t) for t in texts])
            doc, tokens = np.repeat(np.arange(len(texts)), lengths), np.concatenate(texts)
            codes = word_codes(v.words, np.concatenate([[END], tokens]))
            pairs = pair_numbers(codes[:-1], codes[1:], len(v.words))  # every text ends with END, and so the next begins after it
            at = codes[1:]
            pair, rare = places(common, pairs), at < 0
            whole = (np.where(rare, unseen, _take(v.word_log, at) + _take(v.weight_log, at))
                     + np.where(pair < 0, 0.0, _take(gains, pair)))
            plain = np.where(rare, plain_unseen, _take(v.plain_log, at))
            sums = [np.bincount(doc, x, len(texts)) for x in (whole, plain, ~rare)]
            rows = [(int(tokens[0] % n_buckets), OWN, len(texts), keys, [packed(x) for x in (lengths, *sums)])]
            ids, docs = np.concatenate([tokens[rare], ~pairs[pair < 0]]), np.concatenate([doc[rare], doc[pair < 0]])
            for bucket, at in dealt(ids, n_buckets):
                asking, place = np.unique(docs[at], return_inverse=True)
                rows.append((bucket, ASKED, len(at), [keys[i] for i in asking.tolist()], [packed(ids[at]), packed(np.diff(place, prepend=0))]))
            yield _blocks(rows, kind)
    return ask


def _added_up(parts: list[tuple]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different ids of all parts in order, and the sums of the columns beside them. Empties ``parts``."""
    ids, *columns = map(np.concatenate, zip(*parts))
    parts.clear()
    order, starts = grouped(ids)
    return ids[order[starts]], [np.add.reduceat(x[order], starts) for x in columns]


def _answer(sent, kind: pa.DataType):
    """Sums for the texts of each block, from the pairs and corrections that came before it in its bucket.

    Ids of pairs are below zero and those of words are not, so each kind has its own table with the columns it needs.
    Blocks are unpacked one at a time, and sums leave as soon as there are TOGETHER of them.
    """
    def sums(found: list[tuple]) -> pa.RecordBatch:
        keys, *columns = zip(*found)
        return pa.RecordBatch.from_arrays([pa.concat_arrays(keys).cast(kind), *(pa.array(np.concatenate(x)) for x in columns)],
                                          names=["key", "n_tokens", "whole", "plain", "known"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, at_bucket, found = sent.value[0], None, []
        for row in (row for batch in batches for row in zip(*batch.columns)):
            bucket, part, n = (x.as_py() for x in row[:3])
            keys, columns = row[3].values, [x.as_buffer() for x in row[4].values]
            if bucket != at_bucket:
                at_bucket, tables = bucket, None
                pairs, words = [(np.array([], np.int64), np.array([]))], [(np.array([], np.int64), *[np.array([])] * 3)]
            if part == PAIRS:
                before, word, c = _pairs_in(n, *columns)
                pairs.append((~pair_numbers(before, word, len(v.words)), v.gains(before, word, c)))
            elif part == CORRECTIONS:
                ids, *values = np.cumsum(unpacked(columns[0], n)), *(unpacked(x, n, np.float64) for x in columns[1:])
                pairs.append((ids[ids < 0], values[0][ids < 0]))
                words.append(tuple(x[ids >= 0] for x in (ids, *values)))
            elif part == OWN:
                found.append((keys, unpacked(columns[0], n), *(unpacked(x, n, np.float64) for x in columns[1:])))
            else:
                tables = tables or (_added_up(pairs), _added_up(words))
                ids, doc = unpacked(columns[0], n), np.cumsum(unpacked(columns[1], n))
                added = np.zeros((3, len(keys)))
                for (known, values), asked in zip(tables, (ids < 0, ids >= 0)):
                    at = places(known, ids[asked])
                    for total, x in zip(added, values):
                        total += np.bincount(doc[asked][at >= 0], x[at[at >= 0]], len(keys))
                found.append((keys, np.zeros(len(keys), np.int64), *added))
            if sum(len(some[0]) for some in found) >= TOGETHER:
                yield sums(found)
                found = []
        if found:
            yield sums(found)
    return answer


def _take(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return values[np.maximum(at, 0)] if len(values) else np.zeros(len(at))


def score(docs: DataFrame, model: KatzModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per key: n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    ``base_score`` is that of words alone with PLAIN added to each count. A null text
    is empty: it has its end only. Rows that repeat a key are added up in one row.
    """
    name, kind = docs.schema[key].dataType.simpleString(), to_arrow_type(docs.schema[key].dataType)
    unseen = math.log10(model.unseen), math.log10(PLAIN / (model.n_tokens + PLAIN * (model.n_types + 1)))
    sent = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.common, unseen, model.n_buckets))
    block = f"bucket long, part long, n long, keys array<{name}>, columns array<binary>"
    pairs = model.pairs.select(F.col("bucket") % model.n_buckets, F.lit(PAIRS).cast("long"), "n", F.lit(None).cast(f"array<{name}>"), F.array("before", "word", "c"))
    return (docs.select(text, key).mapInArrow(_ask(sent, kind), block).union(pairs)
            .union(corrections(model).mapInArrow(_pack_corrections(len(model.vocabulary.words), model.n_buckets, kind), block))
            .repartitionById(model.n_buckets, F.col("bucket").cast("int")).sortWithinPartitions("bucket", "part")
            .mapInArrow(_answer(sent, kind), f"key {name}, n_tokens long, whole double, plain double, known double")
            .groupBy("key").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("known").cast("long").alias("n_known"),
                                F.sum("plain").alias("base_score"), F.sum("whole").alias("score"))
            .select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))
